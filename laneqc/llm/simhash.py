"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of a document's word shingles.  Documents whose fingerprints differ in
at most ``radius`` bits are linked, and linked documents form components.

Cut into ``radius + 2`` blocks, two linked fingerprints agree on at least two
blocks.  So every distinct fingerprint goes to one shard for each pair of
blocks, keyed by the bits in them, and a shard holds a BK-tree: the children of
a node are keyed by their distance to it, and a search follows only edges
within the radius of the distance it has measured.  Shards over ``shard_size``
fingerprints are split, and each part is searched with every other one, so a
group of any size spreads over tasks.  A shard reports a spanning set of its
links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneqc.llm.graph import components
from laneqc.llm.words import LOWER, Words, split_words
from laneqc.session import shared_dir

NO_ID = (1 << 63) - 1
SEED = 42


def fingerprints(words: Words, size: int) -> np.ndarray:
    """The fingerprint of each text of a slice; a text without words has fingerprint zero."""
    length = words.last - words.first + 1
    place = np.append(0, np.cumsum(length))
    source = np.repeat(words.first - place[:-1], length) + np.arange(place[-1])
    source[place[1:] - 1] = 0
    joined = LOWER[words.data[source]]
    joined[place[1:] - 1] = 0x20
    joined = joined.tobytes()
    n = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    ends = np.append(0, np.cumsum(n))
    start = np.arange(ends[-1]) + np.repeat(words.bounds[:-1] - ends[:-1], n)
    stop = np.minimum(start + size, np.repeat(words.bounds[1:], n))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(place[start].tolist(), (place[stop] - 1).tolist(), strict=True)),
        np.uint64, len(start),
    )
    out = np.zeros(len(n), np.uint64)
    full = np.flatnonzero(n)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, ends[:-1][full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > n[full, None], axis=1).view(">u8").ravel()
    return out


class BKTree:
    """Integers under Hamming distance."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (distance := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        found, open_ = [], [self.root] if self.root else []
        while open_:
            other, children = open_.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                found.append(other)
            open_ += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        return found


def shard_links(tree: list[int], queries: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever the tree's own members and the queries against it connect."""
    parent = {x: x for x in (*tree, *queries)}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    shard, links = BKTree(), []
    for own, values in ((True, tree), (False, queries)):
        for value in values:
            for other in shard.within(value, radius):
                a, b = top(value), top(other)
                if a != b:
                    parent[a] = b
                    links.append((value, other))
            if own:
                shard.add(value)
    return links


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns of sorted rows with the bounds of their groups (equal in the first ``keys`` columns), never cut."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns, strict=True)]
        if len(columns[0]):
            new = np.ones(len(columns[0]), bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns[:keys]], axis=0)
            bounds = np.flatnonzero(new)
            yield [c[: bounds[-1]] for c in columns], bounds
            rest = [c[bounds[-1] :] for c in columns]
    if rest is not None:
        yield rest, np.array([0, len(rest[0])])


def links(prints: DataFrame, radius: int, shard_size: int = 2048) -> DataFrame:
    """Links between the distinct fingerprints of ``prints(fingerprint)``, enough to connect each component."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [np.uint64(a | b).astype(np.int64) for a, b in combinations(blocks, 2)]
    parts = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(int(m))) for m in masks])
    keyed = prints.select("fingerprint", F.posexplode(parts).alias("pair", "part"))
    sizes = keyed.groupBy("pair", "part").agg(F.count("*").alias("n")).where("n > 1")
    shards = (
        keyed.join(sizes, ["pair", "part"])
        .withColumn("shards", F.ceil(F.col("n") / shard_size).cast("int"))
        .withColumn("own", F.expr("pmod(hash(fingerprint), shards)"))
        .withColumn("other", F.explode(F.expr("sequence(0, shards - 1)")))
        .select("pair", "part", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("asks"),
                (F.col("own") <= F.col("other")).alias("member"), "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, member, value), bounds in whole_groups(batches, 4):
            found: list[tuple[int, int]] = []
            unsigned = value.view(np.uint64).tolist()
            for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
                own = member[a:b]
                group = unsigned[a:b]
                found += shard_links(
                    [x for x, y in zip(group, own, strict=True) if y],
                    [x for x, y in zip(group, own, strict=True) if not y], radius,
                )
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    keys = ["pair", "part", "tree", "asks"]
    return shards.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """The fingerprint and the component of every row of ``df``.

    Returns ``doc`` (the id), ``tag`` (a hash of the text, which tells rows of
    equal id apart), ``fingerprint`` (long) and ``lead``, the first
    ``(doc, tag)`` of the component.  Letters A-Z count as a-z.  A text of fewer
    words than a shingle is one shingle; a null or empty text, or one of white
    space, has fingerprint zero and is linked like any other.  A row without an
    id has ``doc`` 2**63 - 1 and so leads only rows of that kind.
    """
    shared_dir(df.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(words, shingle_words) for words in split_words(batch.column(2))]
            value = np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(value)], ["doc", "tag", "fingerprint"])

    rows = df.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text_col).alias("tag"),
        F.col(text_col).alias("text"),
    ).mapInArrow(hashed, "doc long, tag long, fingerprint long").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min(F.struct("doc", "tag")).alias("lead"))
    roots = components(links(prints.select("fingerprint"), radius))
    linked = prints.join(roots, prints.fingerprint == roots.node).select("fingerprint", "root", "lead")
    leads = linked.groupBy("root").agg(F.min("lead").alias("first"))
    linked = linked.join(leads, "root").select("fingerprint", "first")
    leads = prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first", "lead").alias("lead"))
    return rows.join(leads, "fingerprint").select("doc", "tag", "fingerprint", "lead")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``df`` without those of a near-duplicate group except its first (smallest id)."""
    first = near_duplicates(df, id_col, text_col, **options).where("lead.doc = doc and lead.tag = tag")
    first = first.select(F.col("doc").alias("lead_doc"), F.col("tag").alias("lead_tag")).distinct()
    doc, tag = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), F.xxhash64(text_col)
    rows = df.select(doc.alias("lead_doc"), tag.alias("lead_tag"), F.struct(*[f"`{c}`" for c in df.columns]).alias("row"))
    kept = rows.join(first, ["lead_doc", "lead_tag"]).dropDuplicates(["lead_doc", "lead_tag"])
    return kept.select(*[F.col(f"row.`{c}`") for c in df.columns])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its fingerprint in hexadecimal, and the smallest id of its near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return found.select(
        known("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        known("lead.doc").alias("component_id"),
    )
