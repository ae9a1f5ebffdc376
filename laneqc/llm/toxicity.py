"""Toxicity scores from an FTRL-proximal logistic regression over hashed words.

Features are the words of a text, their stems, its pairs of neighbours and its
pairs with one word between them, hashed to ``2**BITS`` places; each counts once
however often it occurs.  A stem is simply the beginning of a word, so forms of
a word that training has not seen are known by it.  FTRL-proximal gives every coordinate its own learning rate,
and its L1 term leaves most weights at exactly zero, so the fitted model is a
short list of places and weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneqc.llm.rows import add_columns, with_text
from laneqc.llm.words import BYTE_VALUES, IS_BREAK, LOWER, Words, mix, span_hashes, split_words

BITS = 20
#: At most so many labelled texts are fitted, those with the smallest hash of their id.
TRAINING_TEXTS = 16_000
#: Bytes of a word's beginning that stand for its inflected forms.
STEMS = (4, 5)
#: The sample is read so often.  The L1 term is as high: one step moves a coordinate by less than 1,
#: so a feature of a single text never gets a weight.
PASSES = 8
#: Texts with this score or more count as toxic.
THRESHOLD = 0.3
SCORE = T.StructType().add("score", "double")


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the place of every feature of a slice, repeats included."""
    hashes, doc = words.hashes(lower=True), words.doc()
    shift = np.uint64(64 - BITS)
    places, texts = [hashes >> shift], [doc]
    values = BYTE_VALUES[LOWER][words.data]
    for size in STEMS:
        stems = span_hashes(values, words.first, np.minimum(words.first + size, words.last))
        places.append(mix(stems + np.uint64(size)) >> shift)
        texts.append(doc)
    for gap in (1, 2):
        pairs = mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])
        inside = doc[:-gap] == doc[gap:]
        places.append(pairs[inside] >> shift)
        texts.append(doc[:-gap][inside])
    return np.concatenate(texts), np.concatenate(places).astype(np.int64)


@dataclass
class Ftrl:
    """State of the regression; coordinate 0 past the features is the intercept."""

    rate: float = 1.0
    smooth: float = 1.0
    l1: float = float(PASSES)
    l2: float = 1.0

    def __post_init__(self):
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == 1 << BITS, 0.0, self.l1)
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a text with the distinct features ``at``."""
        at = np.append(at, 1 << BITS)
        w = self.weights(at)
        step = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += step - (np.sqrt(n + step * step) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + step * step


def fit(labelled: DataFrame, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights fitted to ``labelled(text, label)``, a sample of bounded size.

    Spark computes the features; one task then reads them in a fixed order, as
    each step of the regression needs the one before.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        out = []
        for words in split_words(texts, breaks=IS_BREAK):
            text, place = features(words)
            found = np.unique(text << BITS | place)
            bounds = np.searchsorted(found, np.arange(len(words.counts) + 1) << BITS)
            out.append(pa.ListArray.from_arrays(bounds.astype(np.int32), (found & ((1 << BITS) - 1)).astype(np.int32)))
        return [pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [(int(y), x) for batch in batches for y, x in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), strict=True)]
        model = Ftrl()
        for _ in range(passes):
            for label, at in texts:
                model.learn(at, label)
        weights = model.weights(np.arange((1 << BITS) + 1))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])

    encoded = add_columns(labelled, ["text"], encode, T.StructType().add("places", T.ArrayType(T.IntegerType())), drop=("text",))
    ordered = encoded.select("label", "places").repartition(1).sortWithinPartitions(F.xxhash64("places"), "label")
    model = ordered.mapInArrow(learn, "at long, weight double").toArrow()
    return model.column("at").to_numpy(), model.column("weight").to_numpy()


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to the labelled ones of ``documents(id_col, text)``.

    An id that is labelled more than once counts as toxic if any label says
    so; rows without an id or label are left out.  Without labelled texts
    every score is 0.5.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_TEXTS)
    )
    # The sample has a fixed size, so it can be sent to the tasks that read the texts.
    return fit(documents.select(id_col, "text").join(F.broadcast(chosen), id_col).select("text", "label"))


def score(df: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``df`` with ``score``, the probability from 0 to 1 that a text is toxic.

    A null or empty text gets the score of the intercept alone.
    """
    at, weights = model
    sent = df.sparkSession.sparkContext.broadcast((at.astype(np.int32), weights.astype(np.float32)))

    def compute(texts: pa.Array) -> list[pa.Array]:
        at, weights = sent.value
        table = np.zeros((1 << BITS) + 1, np.float32)
        table[at] = weights
        out = []
        for words in split_words(texts, breaks=IS_BREAK):
            text, place = features(words)
            used = table[place] != 0
            found = np.unique(text[used] << BITS | place[used])
            total = np.bincount(found >> BITS, table[found & ((1 << BITS) - 1)], len(words.counts)) + table[1 << BITS]
            out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return [pa.array(np.concatenate(out or [np.zeros(0)]))]

    return add_columns(df, [text_col], compute, SCORE, drop=() if keep_text else (text_col,))


def drop_toxic(df: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` that score below ``threshold``."""
    return score(with_text(df), model).where(F.col("score") < threshold).select("own.*")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept back from training: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def train_on_corpus(spark: SparkSession, root: str) -> tuple[np.ndarray, np.ndarray]:
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return train(spark.read.parquet(f"{root}/documents.parquet"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its toxicity score, and 1 if it counts as toxic."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score(documents, train_on_corpus(spark, root), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
