"""Near-duplicate documents by MinHash, confirmed on their whole sets of shingles.

A document is the set of its word shingles.  ``BANDS * ROWS`` universal hash
functions each give the least value that they take on the set; two sets agree
on a minimum as often as they are similar.  Sets that agree on all minima of a
band meet in a bucket, which two sets of similarity 0.8 miss with a chance of
one in ten million.  Candidates are verified by one byte of each minimum, then
on their full sets.  Links form components by alternating large and small
stars.

Equal sets are one node.  No bucket lists its pairs.  First every member is
tried with the least one, which joins large groups of near copies.  Then the
minima tell which components may still be similar, and these form clusters.
Only clusters of several components are compared set by set, in shards of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneqc.llm.graph import components
from laneqc.llm.simhash import NO_ID, whole_groups
from laneqc.llm.words import Words, mix, span_hashes, split_words
from laneqc.session import new_output_dir

BANDS, ROWS = 40, 5
SCREEN_CELLS = 1 << 18  # of 64 bits
_random = np.random.default_rng(0)
FACTORS = _random.integers(0, 1 << 64, BANDS * ROWS, np.uint64) | np.uint64(1)
SHIFTS = _random.integers(0, 1 << 64, BANDS * ROWS, np.uint64)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of all texts of a slice, and each text's bounds among them.

    Letters A-Z count as a-z.  A text of fewer words is one shingle, one without words has none.
    """
    hashes, counts = words.hashes(lower=True), words.counts
    found, at = words.grams(hashes, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = span_hashes(hashes, words.bounds[short], words.bounds[short + 1])
    doc = np.concatenate([words.doc()[at], short])
    found = np.concatenate([found, whole])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


def sketches(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that name each set, and rows of bytes: the keys of its bands, then one byte of every minimum."""
    size = np.diff(bounds)
    full = np.flatnonzero(size)
    name = np.zeros(len(size), np.uint64)
    out = np.zeros((len(size), BANDS * (8 + ROWS)), np.uint8)
    if len(full):
        starts = bounds[:-1][full]
        name[full] = mix(np.add.reduceat(mix(found), starts) + size[full].astype(np.uint64))
        minima = np.stack([np.minimum.reduceat(found * a + b, starts) for a, b in zip(FACTORS, SHIFTS, strict=True)], axis=1)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), axis=0)
        for row in range(ROWS):
            keys = mix(keys * np.uint64(31) + minima[:, row::ROWS])
        out[full, : 8 * BANDS] = keys.view(np.uint8)
        out[full, 8 * BANDS :] = (mix(minima) >> np.uint64(56)).astype(np.uint8)
    return name, out


def as_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long binary values as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def sketched(df: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Rows ``(doc, tag, n, node, sketch)``; ``tag`` is a hash of the text, ``node`` names its set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2)):
                found, bounds = shingle_sets(words, size)
                name, sketch = sketches(found, bounds)
                rows = words.rows
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[rows], batch.column(1)[rows], pa.array(np.diff(bounds)), pa.array(name.view(np.int64)),
                    pa.array([x.tobytes() for x in sketch], pa.binary()),
                ], ["doc", "tag", "n", "node", "sketch"])

    return own_rows(df, id_col, text_col).mapInArrow(run, "doc long, tag long, n long, node long, sketch binary")


def own_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(f"`{text_col}`")
    return df.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("tag"), text.alias("text"))


def band_keys(nodes: DataFrame) -> DataFrame:
    """A row ``(key, node)`` for each band of each node; copies of a node in one batch count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                node, first = np.unique(batch.column(0).to_numpy(), return_index=True)
                keys = as_rows(batch.column(1).take(pa.array(first)))[:, : 8 * BANDS].copy().view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(node, BANDS))], ["key", "node"])

    return nodes.select("node", "sketch").mapInArrow(run, "key long, node long")


def buckets(nodes: DataFrame) -> DataFrame:
    """Rows ``(key, least, node)`` of the keys that several nodes share, with the least of these; keys are shuffled once."""
    bucket = Window.partitionBy("key")
    keyed = band_keys(nodes).select("key", F.min("node").over(bucket).alias("least"), "node", F.max("node").over(bucket).alias("most"))
    return keyed.where("least < most").select("key", "least", "node").distinct()


def screened(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """All ``rows`` whose ``keys`` are in ``wanted``, and few others.

    A join with ``wanted`` then shuffles little else.  The bitmap that is
    broadcast has one size for all corpora; a fuller one lets more rows pass.
    """
    place = F.xxhash64(*keys)
    cell, bit = F.shiftrightunsigned(place, 6).bitwiseAND(F.lit(SCREEN_CELLS - 1)), place.bitwiseAND(F.lit(63)).cast("int")
    bitmap = wanted.select(cell.alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    bitmap = bitmap.groupBy("cell").agg(F.bit_or("bit").alias("bits"))
    found = rows.withColumns({"cell": cell, "bit": bit}).join(F.broadcast(bitmap), "cell")
    return found.where(F.getbit("bits", F.col("bit")) == 1).select(*rows.columns)


def agreeing(similarity: float) -> int:
    """How many minima two sets of that similarity share at least, but for a chance of one in a billion."""
    n = BANDS * ROWS
    return int(n * similarity - 6 * np.sqrt(n * similarity * (1 - similarity)))


def verified(pairs: DataFrame, minima: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose minima agree often enough for the similarity."""
    least = agreeing(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                same = np.count_nonzero(as_rows(batch.column(2)) == as_rows(batch.column(3)), axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(same >= least))

    out = pairs.join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")
    return out.select("a", "b", "minima_a", "minima_b").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets of shingles are similar enough, found on ``texts(node, text)``."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for words in split_words(column):
            found, bounds = shingle_sets(words, size)
            yield from np.split(found, bounds[1:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    out = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return out.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def join_up(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, which names the least row of each group of joined rows, after also joining rows ``a`` with ``b``."""
    while np.any(differ := label[a] != label[b]):
        a, b = a[differ], b[differ]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while np.any((up := label[label]) != label):
            label = up
    return label


def sharded(rows: DataFrame, group: str, size: int) -> DataFrame:
    """``rows(node, root)`` of groups with several roots, dealt to shards in which all pairs of different roots meet.

    Groups over ``size`` rows are split.  Each part of the largest root meets
    the parts of all others, but not its own kind, so a large group mostly of
    one root costs little more than its rows.
    """
    sizes = rows.groupBy(group, "root").agg(F.count("*").alias("n")).groupBy(group).agg(
        F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("roots")).where("roots > 1")
    parts = lambda n: F.ceil(F.expr(n) / size).cast("int")
    sizes = sizes.select(group, F.col("main.root").alias("main"), "n", parts("main.n").alias("p"), parts("n - main.n").alias("q"))
    own = F.expr("if(root = main, pmod(hash(node), p), p + pmod(hash(node), q))")
    meets = F.expr("if(root = main, sequence(p, p + q - 1), sequence(0, p + q - 1))")
    shard = F.transform(meets, lambda x: F.least(x, "own") * (1 << 31) + F.greatest(x, "own"))
    out = rows.join(sizes, group).withColumn("own", own.cast("long"))
    return out.withColumn("shard", F.explode(F.when(F.col("n") <= size, F.array(F.lit(0).cast("long"))).otherwise(shard))).select(
        group, "shard", *rows.drop(group).columns)


def possible_links(keyed: DataFrame, minima: DataFrame, roots: DataFrame, similarity: float, shard_size: int) -> DataFrame:
    """Pairs of roots ``(a, b)`` that connect whatever components similar minima connect."""
    least = agreeing(similarity)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, shard, root, minima), bounds in whole_groups(batches, 2):
            if not len(key):
                continue
            minima = np.frombuffer(b"".join(minima), np.uint8).reshape(len(key), -1)
            group = np.searchsorted(bounds, np.arange(len(key)), "right")
            order = np.lexsort((root, group))
            same = (root[order][1:] == root[order][:-1]) & (group[order][1:] == group[order][:-1])
            label = join_up(np.arange(len(key)), order[1:][same], order[:-1][same])
            at, step = np.arange(len(key)), 1
            while len(at := at[at + step < len(key)]) and len(at := at[group[at] == group[at + step]]):
                a = at[label[at] != label[at + step]]
                for part in np.array_split(a, len(a) // 50000 + 1):
                    hit = part[np.count_nonzero(minima[part] == minima[part + step], axis=1) >= least]
                    label = join_up(label, hit, hit + step)
                step += 1
            joined = root != root[label]
            yield pa.RecordBatch.from_arrays([pa.array(root[joined]), pa.array(root[label][joined])], ["a", "b"])

    rows = keyed.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    rows = sharded(rows, "key", shard_size).join(minima, "node")
    rows = rows.select("key", "shard", "root", "minima").repartition("key", "shard").sortWithinPartitions("key", "shard")
    return rows.mapInArrow(search, "a long, b long").distinct()


def similar_rows(found: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For all pairs of sets, whether they are similar; hashes that only one set has are counted, not compared."""
    size = np.diff(bounds)
    values, column, count = np.unique(found, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(size)), size)
    shared = count[column] > 1
    column, owner = (np.cumsum(count > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(size), len(size)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(size), min(4096, int(column[b - 1]) + 1 - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part @ part.T
    return 100 * both >= percent * (size[:, None] + size[None] - both)


def exact_links(members: DataFrame, texts: DataFrame, size: int, percent: int, shard_size: int) -> DataFrame:
    """Pairs of roots ``(a, b)`` of one cluster that connect whatever components similar sets connect."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, root, text), bounds in whole_groups(batches, 2):
            for first, last in zip(bounds.tolist(), [*bounds[1:].tolist(), len(root)], strict=True):
                if first == last:
                    continue
                sets = [shingle_sets(words, size) for words in split_words(pa.array(text[first:last], pa.large_string()))]
                found = np.concatenate([found for found, _ in sets])
                lengths = np.concatenate([np.diff(ends) for _, ends in sets])
                own = root[first:last]
                a, b = np.nonzero(similar_rows(found, np.append(0, np.cumsum(lengths)), percent) & (own[:, None] != own[None]))
                label = join_up(np.arange(len(own)), a, b)
                joined = own != own[label]
                yield pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[label][joined])], ["a", "b"])

    rows = sharded(members, "cluster", shard_size).join(screened(texts, members, "node"), "node").select("cluster", "shard", "root", "text")
    return rows.repartition("cluster", "shard").sortWithinPartitions("cluster", "shard").mapInArrow(search, "a long, b long").distinct()


def one_each(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with one row for each node; only tables with repeated rows have more, and only these are shuffled."""
    return rows if rows.count() == nodes.count() else rows.dropDuplicates(["node"])


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80,
    shard_size: int = 256,
) -> DataFrame:
    """For every row of ``df``: ``(doc, tag, n, lead)``, its number of shingles and the first ``(doc, tag)`` of its component.

    ``tag`` is a hash of the text, which tells rows of equal id apart.  Rows
    are linked if at least ``percent`` of the shingles that either has are in
    both.  A null or empty text, or one of white space, has no shingles and is
    linked with nothing, not even its like.  A row without an id has ``doc``
    2**63 - 1 and so leads only rows of that kind.
    """
    folder, similarity = new_output_dir(df.sparkSession, "minhash"), percent / 100

    def saved(name: str, table: DataFrame) -> DataFrame:
        """``table`` written and read again: its size is known then, so that Spark broadcasts it only if it is small."""
        table.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")

    rows = saved("rows", sketched(df, id_col, text_col, shingle_words))
    full = rows.where("n > 0")
    nodes = saved("nodes", full.groupBy("node").agg(F.min(F.struct("doc", "tag")).alias("lead")).select("node", "lead.*"))

    keyed = saved("buckets", buckets(full))
    stars = keyed.where("node != least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    # From here on, only sets that share a bucket with another one are needed.
    wanted = saved("wanted", keyed.select("node").distinct().join(nodes, "node"))
    minima = F.expr(f"substring(sketch, {8 * BANDS + 1}, {BANDS * ROWS})").alias("minima")
    minima, texts = (
        one_each(saved(name, screened(table, wanted, "doc", "tag").join(wanted, ["doc", "tag"]).select("node", name)), wanted)
        for name, table in (("minima", full.select("doc", "tag", minima)), ("text", own_rows(df, id_col, text_col))))

    links = confirmed(saved("stars", verified(stars, minima, similarity)), texts, shingle_words, percent)
    links = saved("links", links)
    roots = saved("roots", components(links))

    possible = saved("possible", possible_links(keyed.select("key", "node"), minima, roots, similarity, shard_size))
    clusters = saved("clusters", components(possible)).toDF("root", "cluster")
    members = wanted.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    members = saved("members", members.join(clusters, "root").select("cluster", "node", "root"))
    exact = saved("exact", exact_links(members, texts, shingle_words, percent, shard_size))
    roots = components(links.unionByName(exact))

    linked = nodes.join(roots, "node").select("node", "root", F.struct("doc", "tag").alias("lead"))
    first = linked.groupBy("root").agg(F.min("lead").alias("first"))
    linked = linked.join(first, "root").select("node", "first")
    leads = nodes.join(linked, "node", "left").select("node", F.coalesce("first", F.struct("doc", "tag")).alias("lead"))
    own = F.when(F.col("n") == 0, F.struct("doc", "tag")).otherwise(F.col("lead"))
    return rows.select("doc", "tag", "n", "node").join(leads, "node", "left").select("doc", "tag", "n", own.alias("lead"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its distinct pairs of words, the least id of its near-duplicates, and whether it stays."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=2)
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return found.select(
        known("doc").alias("doc_id"), F.col("n").alias("n_shingles"), known("lead.doc").alias("component_id"),
        (F.col("doc") == F.col("lead.doc")).alias("kept"),
    )
