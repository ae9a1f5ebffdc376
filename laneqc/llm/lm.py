"""Log-probabilities of texts from a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before, times
that of the word within its class.  Classes gather words whose endings follow
the same words, so they part languages and parts of speech.
The first factor is a softmax over weights of hashed features: the previous
word, the one before it, and the two as a pair.  The second
comes from counts over all training texts, with a share held back for words
that were never seen and spread over their estimated number.  Workers update the weights by gradient steps on their
own texts and Spark averages what they learned, round by round.

Counts of frequent words are broadcast; a word is frequent if it makes up at
least one part in ``FREQUENT`` of the corpus, so there are never more of them
than that.  All others are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneqc.llm.words import BYTE_VALUES, LOWER, Words, mix, span_hashes, split_words
from laneqc.session import shared_dir

CLASSES = 32
ENDINGS = 1 << 12
CONTEXTS = 1 << 8
PLACES = 1 << 14
FREQUENT = 1 << 19
ROUNDS = 2
BATCH = 4096
#: The token after the last word of a text; an ending and a class of its own.
END = np.uint64(0xE << 32 | ENDINGS - 1)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of a slice, each text followed by ``END``, and where each text begins.

    The lowest bits of an id stand for the word's ending, the others for the whole word.
    """
    values = BYTE_VALUES[LOWER][words.data]
    ending = span_hashes(values, np.maximum(words.last - 3, words.first), words.last)
    # A short word is not the ending of a longer one.
    ending = (ending >> np.uint64(8)) + (words.last - words.first > 3).astype(np.uint64)
    ids = span_hashes(values, words.first, words.last) & ~np.uint64(ENDINGS - 1) | ending % np.uint64(ENDINGS - 1)
    bounds = words.bounds + np.arange(len(words.bounds))
    out = np.full(bounds[-1], END, np.uint64)
    out[np.arange(len(ids)) + words.doc()] = ids
    return out, bounds


def words_before(ids: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each token the one before it and the one before that; 0 where the text has none."""
    since = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
    back = []
    for gap in (1, 2):
        word = np.zeros(len(ids), np.uint64)
        word[gap:] = ids[:-gap]
        word[since < gap] = 0
        back.append(word)
    return back


def features(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token the places of its features."""
    back = words_before(ids, bounds)
    hashed = [mix(word + np.uint64(gap)) for gap, word in enumerate(back, 1)]
    hashed.append(mix(hashed[0] * np.uint64(3) + hashed[1]))
    return np.stack([(h % np.uint64(PLACES)).astype(np.int64) for h in hashed], axis=1)


def class_logs(weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The natural logarithm of every class's probability at each token; the last row of weights counts always."""
    scores = weights[places[:, 0]] + weights[PLACES]
    for i in range(1, places.shape[1]):
        scores += weights[places[:, i]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores) @ np.ones((CLASSES, 1), np.float32))


def _learn(weights: np.ndarray, squares: np.ndarray, places: np.ndarray, classes: np.ndarray, rate: float = 0.2) -> None:
    """One step on a batch: a rate for every feature that falls with its past gradients."""
    step = np.exp(class_logs(weights, places))
    step[np.arange(len(classes)), classes] -= 1
    found = np.flatnonzero(np.bincount(places.ravel(), minlength=PLACES))
    row = np.zeros(PLACES, np.int64)
    row[found] = np.arange(len(found)) * CLASSES
    cells = row[places][:, :, None] + np.arange(CLASSES)
    total = np.bincount(cells.ravel(), np.broadcast_to(step[:, None], cells.shape).ravel(), len(found) * CLASSES)
    total = np.concatenate([total.reshape(-1, CLASSES).astype(np.float32), step.sum(axis=0, keepdims=True)])
    found = np.append(found, PLACES)
    squares[found] += (total * total).mean(axis=1)
    weights[found] -= rate * total / np.sqrt(squares[found] + 1e-6)[:, None]


def train_classes(texts: DataFrame, class_of: np.ndarray) -> np.ndarray:
    """Weights of the features for every class, after ``ROUNDS`` rounds that together use each text once."""
    weights = np.zeros((PLACES + 1, CLASSES), np.float32)
    columns = [f"w{i}" for i in range(CLASSES)]
    for turn in range(ROUNDS):
        sent = texts.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own, squares, seen = sent.value.copy(), np.ones(PLACES + 1, np.float32), np.zeros(PLACES + 1, np.int64)
            for batch in batches:
                for words in split_words(batch.column(0)):
                    ids, bounds = tokens(words)
                    places, classes = features(ids, bounds), class_of[ids % np.uint64(ENDINGS)]
                    seen += np.bincount(places.ravel(), minlength=PLACES + 1)
                    seen[PLACES] += len(ids)
                    for i in range(0, len(ids), BATCH):
                        _learn(own, squares, places[i : i + BATCH], classes[i : i + BATCH])
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at]), *(pa.array(x) for x in own[at].T.copy())], ["at", "seen", *columns])

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        learned = part.mapInArrow(learn, "at long, seen long, " + ", ".join(f"{c} float" for c in columns))
        mean = [(F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c) for c in columns]
        table = learned.groupBy("at").agg(*mean).toArrow()
        weights[table.column("at").to_numpy()] = np.stack([table.column(c).to_numpy() for c in columns], axis=1)
    return weights


def count_words(texts: DataFrame) -> DataFrame:
    """``(context, word, n)``: how often each token occurs, and how often each ending follows a context.

    ``context`` is false for tokens.  It is true for rows in which ``word`` is
    an ending times ``CONTEXTS`` plus the hash of one of the two words before.
    """

    def rows(context: bool, found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), context)), pa.array(found.view(np.int64)), pa.array(n)], ["context", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows = np.zeros(ENDINGS * CONTEXTS, np.int64)
        for batch in batches:
            for words in split_words(batch.column(0), 4 << 20):
                ids, bounds = tokens(words)
                yield rows(False, *np.unique(ids, return_counts=True))
                for word in words_before(ids, bounds):
                    cell = ids % np.uint64(ENDINGS) * np.uint64(CONTEXTS) + (word // np.uint64(ENDINGS)) % np.uint64(CONTEXTS)
                    follows += np.bincount(cell.astype(np.int64), minlength=len(follows))
        cells = np.flatnonzero(follows)
        yield rows(True, cells, follows[cells])

    counted = texts.select("text").mapInArrow(count, "context boolean, word long, n long")
    return counted.groupBy("context", "word").agg(F.sum("n").alias("n"))


def group_endings(follows: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The class of each ending: that whose members' contexts, ``follows[ending, context]``, make its own likeliest."""
    total = follows.sum(axis=1)
    share = follows / np.maximum(total, 1)[:, None]
    usual = follows.sum(axis=0) + 1.0
    usual *= 100 / usual.sum()
    centres = follows[np.argsort(-total, kind="stable")[: CLASSES - 1]].astype(float)
    for _ in range(rounds):
        smooth = centres + usual
        best = np.argmax(share @ np.log(smooth / smooth.sum(axis=1, keepdims=True)).T, axis=1)
        centres = np.stack([follows[best == i].sum(axis=0) for i in range(CLASSES - 1)]).astype(float)
    best[ENDINGS - 1] = CLASSES - 1
    return best


@dataclass
class Frequent:
    """Ids and counts of the frequent words, sorted by id."""

    ids: np.ndarray
    counts: np.ndarray

    def find(self, ids: np.ndarray) -> np.ndarray:
        """The count of each word; 0 if it is not frequent."""
        if not len(self.ids):
            return np.zeros(len(ids), np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, self.counts[at], 0)


def score(df: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text of ``df`` under a model of ``training(text)``.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in training), ``train_tokens``, ``base_score`` (the same from
    word frequencies with one added to each count) and ``score``.  A-Z count as
    a-z; a null text is an empty one.  Equal rows are scored one by one.
    Without training texts every token is unknown.
    """
    spark = df.sparkSession
    shared_dir(spark)
    training = training.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = count_words(training).checkpoint()
    cells = counted.where("context").toArrow()  # at most ENDINGS * CONTEXTS rows
    follows = np.zeros(ENDINGS * CONTEXTS, np.int64)
    follows[cells.column("word").to_numpy()] = cells.column("n").to_numpy()
    class_of = group_endings(follows.reshape(ENDINGS, CONTEXTS))
    counts = counted.where("not context").select("word", "n")
    totals = counts.groupBy(F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("types"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    ).toArrow().to_pandas()
    size, types = int(totals.n.sum()), int(totals.types.sum())
    # What is taken from every count goes to words that training has not seen.
    taken = float(np.clip(totals.once.sum() / max(totals.once.sum() + 2 * totals.twice.sum(), 1), 0.05, 0.95))
    of_class, types_of, once, twice = (
        np.bincount(class_of[totals.ending], totals[c], CLASSES) for c in ("n", "types", "once", "twice")
    )
    # Chao's estimate of how many words were not seen, from those seen once and twice.
    unseen = taken * np.maximum(types_of, 1) / np.maximum(once * (once - 1) / (2 * (twice + 1)), 1)
    of_class = np.maximum(of_class, 1)
    table = counts.where(F.col("n") * FREQUENT >= size).toArrow()
    ids = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(ids)
    frequent = Frequent(ids[order], table.column("n").to_numpy()[order])
    sent = spark.sparkContext.broadcast((train_classes(training, class_of), frequent))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, with what is known here, and one for each of its words to be looked up."""
        weights, frequent = sent.value
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for words in split_words(batch.column(2)):
                ids, bounds = tokens(words)
                doc, classes = np.repeat(np.arange(len(words.counts)), np.diff(bounds)), class_of[ids % np.uint64(ENDINGS)]
                logs = np.zeros(len(ids))
                places = features(ids, bounds)
                for i in range(0, len(ids), BATCH):
                    part = slice(i, i + BATCH)
                    logs[part] = class_logs(weights, places[part])[np.arange(len(ids[part])), classes[part]]
                logs /= np.log(10)
                n = frequent.find(ids)
                known = n > 0
                base = np.where(known, np.log10((n + 1) / (size + types + 1)), 0)
                logs[known] += np.log10((n[known] - taken) / of_class[classes[known]])
                texts = len(words.counts)
                sums = [np.bincount(doc, x, texts) for x in (np.ones(len(ids)), known, base, logs)]
                rare = np.flatnonzero(~known)
                rare = rare[np.lexsort((ids[rare], doc[rare]))]
                new = np.ones(len(rare), bool)
                new[1:] = (ids[rare[1:]] != ids[rare[:-1]]) | (doc[rare[1:]] != doc[rare[:-1]])
                lead = np.flatnonzero(new)
                own, none = rows[words.rows], np.zeros(len(lead))
                join = lambda a, b, kind: pa.array(np.concatenate([a, b]).astype(kind))
                names = batch.column(1)
                yield pa.RecordBatch.from_arrays([
                    join(own, own[doc[rare[lead]]], np.int64),
                    pa.concat_arrays([names.slice(words.row, texts), pa.nulls(len(lead), names.type)]),
                    join(mix(own.view(np.uint64)).view(np.int64), ids[rare[lead]].view(np.int64), np.int64),
                    join(np.zeros(texts), np.diff(np.append(lead, len(rare))), np.int32),
                    join(np.zeros(texts), classes[rare[lead]], np.int8),
                    join(sums[0], none, np.int64), join(sums[1], none, np.int64), join(sums[2], none, float), join(sums[3], none, float),
                ], schema.names)

    numbered = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", df.schema[id_col].dataType)])
    schema.add("word", "long").add("times", "integer").add("class", "byte").add("n_tokens", "long").add("n_known", "long").add("base", "double").add("score", "double")
    found = numbered.mapInArrow(read, schema)
    found = found.join(counts.where(F.col("n") * FREQUENT < size), "word", "left")
    lookup = lambda values: F.element_at(F.array(*[F.lit(float(x)) for x in values]), F.col("class") + 1)
    seen, known = F.coalesce("n", F.lit(0)), F.col("n").isNotNull()
    within = F.log10(F.when(known, F.col("n") - taken).otherwise(lookup(unseen)) / lookup(of_class))
    sums = found.groupBy("row").agg(
        F.max("id").alias(id_col),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(known, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10((seen + 1) / F.lit(float(size + types + 1)))).alias("base_score"),
        F.sum(F.col("score") + F.col("times") * within).alias("score"),
    )
    return sums.select(id_col, "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"), "base_score", "score")


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its log-probability, from a model of those that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
