"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed is a fixed mask over consecutive words that ignores some
positions, so a passage is still hit when a word at an ignored position was
replaced.  The masked hashes of all benchmark items are joined with those of
every document; around each hit the item and the document are compared word by
word, and the best stretch decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneqc.llm.rows import add_columns, with_text
from laneqc.llm.words import IS_BREAK, Words, mix, span_hashes, split_words

#: 1 marks a position that counts.  Any one word of eight may differ, and most pairs of words.
MASKS = ("11110000", "00001111", "11001100", "00110011", "10010110")
FILTER_BITS = 22
#: Seeds that more items share are looked up once for all places with the same words around.
SHARED = 32
#: Words compared at once.
CELLS = 1 << 20
OVERLAP = T.StructType().add("item", "long").add("start", "integer").add("n_words", "integer").add("matched", "integer")
OVERLAPS = T.StructType().add("overlaps", T.ArrayType(OVERLAP))
ARROW_OVERLAPS = pa.list_(pa.struct([("item", pa.int64()), ("start", pa.int32()), ("n_words", pa.int32()), ("matched", pa.int32())]))


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The masked hash that begins at each word (those that run over a text's end hit nothing of use)."""
    total = np.full(max(len(hashes) - len(mask) + 1, 0), len(mask) + int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total = mix(total + hashes[i : i + len(total)])
    return total


@dataclass
class Items:
    """The seeds of some benchmark items, sorted by hash, and the items' words."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    at: np.ndarray
    filter: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, texts: pa.Array, min_words: int) -> Items:
        parts = [(w.hashes(lower=True), w.counts) for w in split_words(texts, breaks=IS_BREAK)]
        words = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint64)])
        bounds = np.append(0, np.cumsum(np.concatenate([p[1] for p in parts] or [np.zeros(0, int)])))
        found, item, at = [], [], []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            for mask in MASKS if b - a >= min_words else ():
                own = seeds(words[a:b], mask)
                found.append(own)
                item.append(np.full(len(own), i))
                at.append(np.arange(len(own)))
        join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
        hashes, item, at = join(found, np.uint64), join(item, int), join(at, int)
        order = np.argsort(hashes, kind="stable")
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return cls(ids, words, bounds, hashes[order], item[order], at[order], bits)


def _best_stretches(same: np.ndarray, size: np.ndarray, similarity: float, min_words: int) -> tuple[np.ndarray, ...]:
    """Of each row's stretches of ``min_words`` or more, that which gains most if a match counts 1 - similarity and a miss -similarity.

    ``same`` says which words are equal; only the first ``size`` words of a row
    count.  Returns where the stretches begin, their words and their matches.
    A stretch of the similarity asked for gains 0 or more, so if there is any,
    the best is one.
    """
    rows = np.arange(len(same))
    total = np.zeros((len(same), same.shape[1] + 1))
    np.cumsum(same - similarity, axis=1, out=total[:, 1:])
    gain = total[:, min_words:] - np.minimum.accumulate(total[:, : total.shape[1] - min_words], axis=1)
    gain[np.arange(min_words, total.shape[1])[None] > size[:, None]] = -np.inf
    end = gain.argmax(axis=1) + min_words
    total[np.arange(total.shape[1])[None] > (end - min_words)[:, None]] = np.inf
    start = total.argmin(axis=1)
    matches = np.zeros(total.shape, np.int32)
    np.cumsum(same, axis=1, out=matches[:, 1:])
    return start, end - start, matches[rows, end] - matches[rows, start]


def _alignments(hashes: np.ndarray, words: Words, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where benchmark items may lie: text, item, and the place of the item's first word (which may be outside).

    A phrase that many items share may also stand in a text many times.  Each
    of its places with the same words around is tried once only: wherever more
    of an item follows, other words are around.
    """
    doc, found, longest = words.doc(), [], int(np.diff(items.bounds).max(initial=0))
    span = len(hashes) + 2 * longest + 1
    for mask in MASKS if len(items.seeds) else ():
        own = seeds(hashes, mask)
        near = np.flatnonzero(items.filter[own >> np.uint64(64 - FILTER_BITS)])
        a, b = np.searchsorted(items.seeds, own[near], "left"), np.searchsorted(items.seeds, own[near], "right")
        shared = np.flatnonzero(b - a > SHARED)
        first = np.maximum(near[shared] - len(mask), words.bounds[doc[near[shared]]])
        last = np.minimum(near[shared] + 2 * len(mask), words.bounds[doc[near[shared]] + 1])
        around = mix(span_hashes(hashes, first, last) + mix((near[shared] - first + doc[near[shared]] * 64).astype(np.uint64)))
        keep = b > a
        keep[shared] = False
        keep[shared[np.unique(around, return_index=True)[1]]] = True
        near, a, n = near[keep], a[keep], (b - a)[keep]
        entry = np.arange(n.sum()) + np.repeat(a - np.append(0, np.cumsum(n))[:-1], n)
        place = np.repeat(near, n)
        found.append((doc[place] * len(items.ids) + items.item[entry]) * span + place - items.at[entry] + longest)
    pairs, start = np.divmod(np.unique(np.concatenate(found or [np.zeros(0, int)])), span)
    return *np.divmod(pairs, max(len(items.ids), 1)), start - longest


def _overlaps(texts: pa.Array, items: Items, min_words: int, similarity: float) -> list[list[dict]]:
    out: list[list[dict]] = []
    for words in split_words(texts, breaks=IS_BREAK):
        hashes = words.hashes(lower=True)
        row, item, start = _alignments(hashes, words, items)
        lo = np.maximum(start, words.bounds[row])
        size = np.minimum(start + np.diff(items.bounds)[item], words.bounds[row + 1]) - lo
        enough = size >= min_words
        row, item, start, lo, size = (x[enough] for x in (row, item, start, lo, size))
        begin, n, matched = np.zeros((3, len(row)), int)
        order = np.argsort(size, kind="stable")
        while len(order):
            # Alignments of about equal length are compared at once, as many as fit into some megabytes.
            part = order[-max(CELLS // int(size[order[-1]]), 1) :]
            order = order[: -len(part)]
            at = np.minimum(np.arange(size[part[-1]])[None], size[part, None] - 1)
            same = hashes[lo[part, None] + at] == items.words[(items.bounds[item] + lo - start)[part, None] + at]
            begin[part], n[part], matched[part] = _best_stretches(same, size[part], similarity, min_words)
        good = np.flatnonzero(matched >= similarity * n)
        good = good[np.lexsort((start[good], -matched[good], item[good], row[good]))]
        first = np.ones(len(good), bool)
        first[1:] = (row[good][1:] != row[good][:-1]) | (item[good][1:] != item[good][:-1])
        good = good[first]
        rows: list[list[dict]] = [[] for _ in words.counts]
        columns = (row[good], items.ids[item[good]], (lo + begin - words.bounds[row])[good], n[good], matched[good])
        for text, *values in zip(*(c.tolist() for c in columns), strict=True):
            rows[text].append(dict(zip(OVERLAP.names, values, strict=True)))
        out += rows
    return out


def benchmark_overlaps(
    df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", min_words: int = 8,
    similarity: float = 0.8, block_words: int = 2_000_000,
) -> DataFrame:
    """``df`` with ``overlaps``: the benchmark items that each text holds, with place, length and equal words.

    An overlap is a stretch of at least ``min_words`` words, aligned with the
    item, of which a share of ``similarity`` or more are equal; words are
    compared without case and without ASCII punctuation.  Items of fewer words
    cannot be told from chance and are not searched.  Documents are read once
    for each ``block_words`` words of the benchmark, which bounds what is
    broadcast; one document's overlap with one item is reported once, at its
    best place.  Null or empty texts and an empty benchmark give empty lists;
    items without an id or text are left out.
    """
    items = benchmark.where(F.col(item_col).isNotNull() & F.col("text").isNotNull())
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // (4 * block_words) + 1
    out = df.withColumn("overlaps", F.lit(None).cast(T.ArrayType(OVERLAP)))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).distinct().toArrow()
        texts = pa.array(own.column("text").to_pylist(), pa.string())
        sent = df.sparkSession.sparkContext.broadcast(Items.build(own.column("item").to_numpy(), texts, min_words))

        def find(texts: pa.Array, before: pa.Array, sent=sent) -> list[pa.Array]:
            found = _overlaps(texts, sent.value, min_words, similarity)
            if before.null_count < len(before):
                found = [(a or []) + b for a, b in zip(before.to_pylist(), found, strict=True)]
            return [pa.array(found, ARROW_OVERLAPS)]

        out = add_columns(out, [text_col, "overlaps"], find, OVERLAPS)
    return out


def drop_contaminated(df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``df`` whose text holds no passage of the benchmark."""
    clean = benchmark_overlaps(with_text(df), benchmark, **options)
    return clean.where(F.size("overlaps") == 0).select("own.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item whose passage it holds."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlaps(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", F.explode("overlaps").alias("o")).select(
        "doc_id", F.col("o.item").alias("item_id"), F.col("o.start").alias("start_word"), "o.n_words", "o.matched"
    )
