"""Substring de-duplication by sorted suffixes.

A suffix is a word position together with the words that follow it in its
document, here cut after ``min_words`` words.  Suffixes that are equal up to
there form a node, as they would at that depth of a suffix tree; every one of
them except the earliest marks words that an earlier place already holds.  No
tree is built, since longer common prefixes would not change what is removed.

1. *Screen.*  Any window of ``min_words`` words has an anchor, the smallest
   hash among its runs of ``min_words // 2`` words.  Equal windows have equal
   anchors, so a window whose anchor occurs once in the corpus repeats
   nothing.  Spark counts anchors and folds the repeated ones into a bitmap of
   fixed size; a false hit only sends a suffix on to the exact step.
2. *Partition.*  The remaining suffixes are range-partitioned by their leading
   words.  Spark picks the bounds from the data, so a partition covers
   prefixes of whatever length makes the partitions even.
3. *Nodes.*  Each partition holds its suffixes in order, so those of a node
   are neighbours.  They are read as a stream, so a node of any size needs no
   memory of its own.

A suffix carries four 32-bit hashes of consecutive blocks of its first
``min_words`` words, 128 bits in all, instead of the words.  Of equal windows
within one slice of input only the first is compared with other slices, so a
passage that a third of all documents share puts one suffix per slice into its
node and not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneqc.llm.words import Words, span_hashes, split_words

SLICE = 2 << 20
NO_ID = (1 << 63) - 1


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Windows:
    """All windows of ``size`` words in a slice of texts: where they begin, and their anchors."""

    def __init__(self, words: Words, size: int):
        self.size, self.doc, self.hashes = size, words.doc(), words.hashes()
        half = max(size // 2, 1)
        self.width = size - half + 1
        at = np.arange(max(len(self.hashes) - size + 1, 0))
        self.at = at[self.doc[at] == self.doc[at + size - 1]]
        runs = np.arange(len(at) + self.width - 1 if len(at) else 0)
        self.runs = span_hashes(self.hashes, runs, runs + half)
        self.anchors = _slide(self.runs, self.width, np.minimum) if len(at) else self.runs

    def anchor_places(self) -> np.ndarray:
        """Hashes of the runs that are the anchor of some window, one for each place in the texts."""
        if not len(self.at):
            return self.runs[:0]
        above = np.zeros(len(self.runs) + self.width - 1, np.uint64)
        above[self.at + self.width - 1] = self.anchors[self.at]
        return self.runs[_slide(above, self.width, np.maximum) == self.runs]

    def keys(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first ``size`` words after each position: four block hashes in two 64-bit numbers."""
        edges = [round(i * self.size / 4) for i in range(5)]
        a, b, c, d = (
            span_hashes(self.hashes, at + i, at + j) >> np.uint64(32) for i, j in zip(edges[:4], edges[1:], strict=True)
        )
        return (a << np.uint64(32) | b).view(np.int64), (c << np.uint64(32) | d).view(np.int64)


def repeated_anchors(texts: DataFrame, min_words: int, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` bits with those of all anchors that occur at two places or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(0), SLICE):
                found, n = np.unique(Windows(words, min_words).anchor_places(), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int8))], ["anchor", "n"]
                )

    cells = (
        texts.select("text").mapInArrow(count, "anchor long, n byte")
        .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
        .selectExpr(f"cast(shiftright(anchor & {(1 << bits) - 1}L, 6) as int) cell", "shiftleft(1L, cast(anchor & 63 as int)) mask")
        .groupBy("cell").agg(F.bit_or("mask").alias("mask"))
    ).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[cells.column("cell").to_numpy()] = cells.column("mask").to_numpy()
    return bitmap.view(np.uint64)


def _hit(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def later_in_node(hi, lo, doc, at, before: tuple | None = None) -> np.ndarray:
    """In suffixes sorted by words and place: whether the deep node of each one holds an earlier place.

    ``before`` is the first suffix of the node in which the previous batch ended.
    """
    if not len(hi):
        return np.zeros(0, bool)
    new = np.ones(len(hi), bool)
    new[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
    lead = np.maximum.accumulate(np.where(new, np.arange(len(hi)), 0))
    later = (doc != doc[lead]) | (at != at[lead])
    if before and before[:2] == (hi[0], lo[0]):
        first = lead == 0
        later[first] = (doc[first] != before[2]) | (at[first] != before[3])
    return later


def suffixes(texts: DataFrame, min_words: int, bitmap) -> DataFrame:
    """Suffixes that may repeat, with ``known`` 0.

    Windows that an earlier one of the same slice equals need no comparison:
    a row with ``known`` n stands for n consecutive windows of that kind.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for words in split_words(batch.column(2), SLICE):
                windows = Windows(words, min_words)
                at = windows.at[_hit(bitmap.value, windows.anchors[windows.at])]
                hi, lo = windows.keys(at)
                doc, start = ids[words.rows][windows.doc[at]], at - words.bounds[windows.doc[at]]
                order = np.lexsort((start, doc, lo, hi))
                later = np.zeros(len(at), bool)
                later[order] = later_in_node(hi[order], lo[order], doc[order], start[order])
                # Runs of known repeats, and every other suffix by itself.
                begins = np.ones(len(at), bool)
                begins[1:] = ~later[1:] | ~later[:-1] | (at[1:] != at[:-1] + 1) | (start[1:] == 0)
                lead = np.flatnonzero(begins)
                known = np.where(later[lead], np.diff(np.append(lead, len(at))), 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hi[lead]), pa.array(lo[lead]), pa.array(doc[lead]),
                    pa.array(tags[words.rows][windows.doc[at[lead]]]),
                    pa.array(start[lead].astype(np.int32)), pa.array(known.astype(np.int32)),
                ], ["hi", "lo", "doc", "tag", "at", "known"])

    return texts.select("doc", "tag", "text").mapInArrow(find, "hi long, lo long, doc long, tag int, at int, known int")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted suffixes and give the runs of windows that an earlier place holds."""
    before = None
    for batch in batches:
        hi, lo, doc, tag, at, known = (batch.column(i).to_numpy() for i in range(6))
        told, open_ = known > 0, np.flatnonzero(known == 0)
        if len(open_):
            own = [x[open_] for x in (hi, lo, doc, at)]
            told[open_] = later_in_node(*own, before)
            end = (own[0][-1], own[1][-1])
            if not (before and before[:2] == end):
                i = int(np.argmax((own[0] == end[0]) & (own[1] == end[1])))
                before = (*end, own[2][i], own[3][i])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[told]) for x in (doc, tag, at, np.maximum(known, 1))], ["doc", "tag", "at", "n"]
        )


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Remove the words that repeated windows cover, each with the white space after it."""
    for batch in batches:
        texts, repeats = batch.column("text"), batch.column("repeats")
        kept, counts, removed = [], [np.zeros(0, int)], [np.zeros(0, int)]
        for words in split_words(texts):
            found = repeats.slice(words.row, len(words.counts))
            runs = found.flatten()
            at = runs.field("at").to_numpy() + np.repeat(words.bounds[:-1], pc.fill_null(found.value_lengths(), 0).to_numpy())
            size = len(words.first) + 1
            opened = np.bincount(at, minlength=size)
            closed = np.bincount(at + runs.field("n").to_numpy() + min_words - 1, minlength=size)
            gone = np.cumsum(opened - closed)[:-1] > 0
            total = np.append(0, np.cumsum(gone))
            counts.append(words.counts)
            removed.append(np.diff(total[words.bounds]))
            ends = np.minimum(np.append(words.first[1:], len(words.data)), words.offsets[1:][words.doc()])
            edge = np.zeros(len(words.data) + 1, np.int8)
            edge[words.first[gone]] += 1
            edge[ends[gone]] -= 1
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            offsets = np.append(0, np.cumsum(keep))[words.offsets]
            kept.append(pa.LargeStringArray.from_buffers(
                len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])
            ))
        text = pa.concat_arrays(kept).cast(pa.string()) if kept else texts.cast(pa.string())
        text = pc.if_else(texts.is_valid(), text, pa.scalar(None, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), text, pa.array(np.concatenate(counts)), pa.array(np.concatenate(removed))],
            ["rest", "text", "n_words", "n_removed"],
        )


def remove_repeats(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, screen_bits: int = 26
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also begins earlier in the corpus.

    Earlier means in a document of smaller id, or before in the same one;
    windows are judged on the input.  Returns the rows and columns of ``df``
    with the remaining text, and the columns ``n_words`` and ``n_removed``
    (which replace columns of these names).

    A null text stays null and counts no words.  Rows without an id come after
    all others.  Rows of equal id and text get equal results: they are not
    repeats of each other, as neither is earlier.  An empty table gives an
    empty one.  ``2**screen_bits`` bits are broadcast; more of them keep the
    screen sharp on larger corpora, the result is the same for any number.
    """
    spark = df.sparkSession
    rest = [c for c in df.columns if c != text_col]
    texts = df.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text_col).alias("tag"),
        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"), F.col(text_col).alias("text"),
    )
    bitmap = spark.sparkContext.broadcast(repeated_anchors(texts, min_words, screen_bits))
    repeats = (
        suffixes(texts, min_words, bitmap)
        .repartitionByRange("hi", "lo").sortWithinPartitions("hi", "lo", "doc", "at")
        .mapInArrow(_walk, "doc long, tag int, at int, n int")
        .groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "n")).alias("repeats"))
    )
    schema = T.StructType([texts.schema["rest"], T.StructField("text", T.StringType())])
    schema = schema.add("n_words", T.LongType()).add("n_removed", T.LongType())
    cut = (
        texts.join(repeats, ["doc", "tag"], "left").select("rest", "text", "repeats")
        .mapInArrow(lambda batches: _cut(batches, min_words), schema)
    )
    added = ["n_words", "n_removed"]
    kept = [F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in df.columns if c not in added]
    return cut.select(*kept, *added)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: words, removed words, and a digest of the words that remain."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    words = F.expr(r"trim(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' '))")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
