"""What each quality filter removes, in every order in which the filters could run.

Every filter has a sorted list of the documents that fail it, cut into ranges
of document ids.  Within a range the lists are merged by leaping: each id of a
list is sought in the others by a binary search that goes on from the place of
the last one.  That gives, for a filter and any set of filters before it, how
many documents it still removes.  These sizes add up over the ranges, so no
list is ever held whole, and the figures of all orders follow from the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneqc.llm.simhash import NO_ID, whole_groups
from laneqc.llm.words import Words, mix, split_words
from laneqc.session import shared_dir

#: The filters by the bit that a failing document has: few words, few different words, many capitals, symbols,
#: and a text that a document of smaller id has.
FILTERS = "ABCDE"
DOCUMENT, FIRST, GOOD, TOXIC = 32, 64, 128, 256

CAPITAL, SYMBOL, BEGINS = np.zeros(256, bool), np.zeros(256, bool), np.ones(256, bool)
CAPITAL[65:91] = True
SYMBOL[list(b"#$%&*|")] = True
BEGINS[0x80:0xC0] = False  # all other bytes of UTF-8 begin a character


def text_failures(words: Words) -> np.ndarray:
    """For every text, the bits of the first four filters that it fails."""

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[words.data])])[words.offsets])

    doc, n = words.doc(), words.counts
    _, at = np.unique(mix(words.hashes() + mix(doc.astype(np.uint64) + np.uint64(1))), return_index=True)
    different = np.bincount(doc[at], minlength=len(n))
    failed = [n < 200, 100 * different < 50 * n, 100 * count(CAPITAL) > 3 * count(BEGINS), count(SYMBOL) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed)).astype(np.int32)


def failing_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Rows ``(id, part, bits)``: which filters each document fails, and ``FIRST`` for the first one with its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_failures(words) for words in split_words(batch.column(3))]
            bits = np.concatenate([np.zeros(0, np.int32), *bits]) | DOCUMENT
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(bits, pa.int32())], ["id", "part", "digest", "bits"])

    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    ).mapInArrow(run, "id long, part string, digest binary, bits int").checkpoint()
    first = rows.groupBy("digest").agg(F.min("id").alias("id"))
    return rows.select("id", "part", "bits").unionByName(first.select("id", F.lit("").alias("part"), F.lit(FIRST).alias("bits")))


def found(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted list ``among``."""
    if not len(among):
        return np.zeros(len(ids), bool)
    return among[np.minimum(np.searchsorted(among, ids), len(among) - 1)] == ids


def removals(entries: DataFrame) -> DataFrame:
    """Rows ``(part, filter, before, n, good, toxic)``, to be summed: documents that ``filter`` removes after others.

    ``before`` has the bits of the filters that ran before.  Rows with filter
    -1 count all documents.
    """

    def sizes(columns: list[np.ndarray]) -> Iterator[tuple]:
        ids, part, bits = columns
        places, place = np.unique(ids, return_inverse=True)
        doc = (bits & DOCUMENT) > 0
        names, code = np.unique(part[doc], return_inverse=True)
        key = code * len(places) + place[doc]

        def marked(bit: int) -> np.ndarray:
            return np.unique(place[(bits & bit) > 0])

        def tally(which: np.ndarray) -> np.ndarray:
            at = which % len(places)
            groups = [which, which[found(at, good)], which[found(at, toxic)]]
            return np.stack([np.bincount(g // len(places), minlength=len(names)) for g in groups], axis=1)

        good, toxic, every = marked(GOOD), marked(TOXIC), np.unique(key)
        lists = [np.unique(key[(bits[doc] & (1 << i)) > 0]) for i in range(len(FILTERS) - 1)]
        lists.append(every[~found(every % len(places), marked(FIRST))])
        yield from ((name, -1, 0, *row) for name, row in zip(names, tally(every).tolist(), strict=True))
        for i, failing in enumerate(lists):
            inside = [found(failing, other) for other in lists]
            for before in range(1 << len(FILTERS)):
                if not before >> i & 1:
                    gone = np.zeros(len(failing), bool)
                    for j in range(len(FILTERS)):
                        if before >> j & 1:
                            gone |= inside[j]
                    yield from (
                        (name, i, before, *row) for name, row in zip(names, tally(failing[~gone]).tolist(), strict=True) if row[0]
                    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, _ in whole_groups(batches, 1):
            if len(columns[0]):
                rows = list(sizes(columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows
                    else [pa.array([], t) for t in types], names)

    names, types = ["part", "filter", "before", "n", "good", "toxic"], [pa.string(), *[pa.int64()] * 5]
    schema = "part string, filter long, before long, n long, good long, toxic long"
    ranges = entries.repartitionByRange("id").sortWithinPartitions("id")
    return ranges.mapInArrow(run, schema).groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in names[3:]])


def every_order(sums: pa.Table) -> pa.Table:
    """The figures of each step of each order of the filters, from the sums of one part."""
    size = {(f, b): (n, g, t) for f, b, n, g, t in zip(*[sums[c].to_pylist() for c in sums.column_names[1:]], strict=True)}
    all_bits, rows = (1 << len(FILTERS)) - 1, []
    for order in permutations(range(len(FILTERS))):
        before, kept = 0, size[-1, 0][0]
        for step, i in enumerate(order, 1):
            removed, good, toxic = size.get((i, before), (0, 0, 0))
            kept -= removed
            fails, alone = (size.get((i, b), (0,))[0] for b in (0, all_bits & ~(1 << i)))
            rows.append(["".join(FILTERS[j] for j in order), step, kept, removed, fails - removed, alone, good, toxic])
            before |= 1 << i
    total = dict.fromkeys(FILTERS, 0)
    for row in rows:
        total[row[0][row[1] - 1]] += row[3]
    part = sums["part"][0].as_py()
    rows = [(part, *row, total[row[0][row[1] - 1]]) for row in rows]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ORDER_COLUMNS)


ORDER_COLUMNS = [
    "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
]


def filter_interactions(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """Per part of the corpus and order of the filters, what every step keeps, removes and loses.

    ``labels`` names documents of good quality and toxic ones.  ``redundant``
    documents fail the step's filter but are gone before it, ``unique_fails``
    fail no other, and ``shapley`` sums the filter's removals over all orders.
    Rows of equal id are one document: it fails a filter on a text if any of
    its texts does, and the last one if none of its texts is new.  Rows
    without an id are one document after all others.  A null text is an empty
    one, a null part is named by the empty string.  An empty table gives no rows.
    """
    marks = F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)
    marks = labels.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.lit("").alias("part"), marks.alias("bits"))
    sums = removals(failing_documents(docs, **columns).unionByName(marks))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in ORDER_COLUMNS[3:])
    return sums.groupBy("part").applyInArrow(every_order, schema)


def corpus_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The interactions of the five filters over the documents of a corpus, by language."""
    return filter_interactions(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
