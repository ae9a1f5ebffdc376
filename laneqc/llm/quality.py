"""Quality rules: repetition and length, then the perplexity of an n-gram model.

The model is a modified Kneser-Ney model over the bytes of words, with n-grams
of up to ``ORDER`` bytes.  Spark counts the n-grams of all texts that pass the
plain rules and gives every n-gram of the corpus its probability; none is left
out.  Tasks hold up to ``ENTRIES`` of the most used ones as sorted arrays; the
others, if there are any, are looked up by a join.  For each language, texts whose
perplexity lies outside a band around the language's median are rejected: too high is not
that language, too low says nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneqc.llm.rows import add_columns
from laneqc.llm.words import BYTE_VALUES, Words, mix, span_hashes, split_words
from laneqc.session import shared_dir

ORDER = 5
#: So many n-grams at most are sent to the tasks.
ENTRIES = 1 << 20
#: The band reaches so many standard deviations down and up from its middle, and at least so many decimal logarithms.
#: It reaches further up, as names, addresses and numbers make good texts harder to predict.
REACH_DOWN, REACH_UP, LEAST_REACH = 3.0, 4.5, 0.25
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: The rows of each language are dealt to so many tasks where they meet the language's band.
PARTS = 64
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(places, offsets))


def _seen_before(keys: np.ndarray) -> int | np.ndarray:
    """How often each key occurs."""
    _, place, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[place]


def rule_counts(words: Words) -> dict[str, np.ndarray]:
    """The figures of the plain rules for each text of a slice."""
    data, offsets, doc = words.data, words.offsets, words.doc()
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.first] += 1
    np.subtract.at(inside, words.last, 1)
    letters = np.flatnonzero((np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80))
    # Lines that hold a word, told apart by text and content.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(np.flatnonzero(cut), breaks + 1)
    starts = starts[starts <= len(data)]
    line = np.unique(np.searchsorted(starts, words.first, "right") - 1)
    begin, end = starts[line], np.append(starts[1:], len(data))[line]
    end = end - ((end > begin) & (data[np.maximum(end - 1, 0)] == 10))
    owner = np.searchsorted(offsets, begin, "right") - 1
    keys = mix(span_hashes(BYTE_VALUES[data], begin, end) + owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    texts = len(words.counts)
    repeated = np.bincount(owner, minlength=texts) - np.bincount(owner[first], minlength=texts)
    grams, at = words.grams(words.hashes(), 3)
    again = at[_seen_before(mix(grams + doc[at].astype(np.uint64))) > 1]
    covered = np.zeros(len(doc) + 3, bool)
    for i in range(3):
        covered[again + i] = True
    return {
        "n_words": words.counts, "word_chars": _per_text(letters, offsets),
        "n_symbols": _per_text(np.flatnonzero(SYMBOLS[data]), offsets), "n_dup_lines": repeated,
        "n_repeat_words": np.bincount(doc[covered[: len(doc)]], minlength=texts),
    }


def fails_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Under 50 words, or over half of them in repeated runs of three."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def byte_grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of the distinct words of a slice.

    Returns the n-gram that ends at each byte and at the space after a word,
    packed in an integer; where each distinct word begins among them; and for
    every word of the slice which distinct one it is.
    """
    _, example, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    first, size = words.first[example], words.last[example] - words.first[example]
    width = size + ORDER
    begin = np.append(0, np.cumsum(width))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], width) - (ORDER - 1)
    own = (at >= 0) & (at < np.repeat(size, width))
    text = np.full(begin[-1], 0x20, np.int64)
    text[own] = words.data[(np.repeat(first, width) + at)[own]]
    grams = text.copy()
    for i in range(1, ORDER):
        grams[i:] |= text[:-i] << (8 * i)
    return grams[at >= 0], np.append(0, np.cumsum(size + 1)), which


def _suffix(order: int) -> Column:
    """The last ``order`` bytes of an n-gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("gram")


@dataclass
class KneserNey:
    """The n-grams ``found(gram, n, uses)`` in the texts, and by order the counts ``(gram, n)`` with their discounts."""

    found: DataFrame
    orders: list[tuple[DataFrame, list[float]]]

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """The distinct ones of ``grams(gram)`` with their ``probability``.

        A context has at most 256 n-grams and an n-gram at most 256 longer ones, so no key gathers many rows.
        """
        shorter = None
        for order, (counts, discounts) in enumerate(self.orders, 1):
            discount = F.get(F.array(*[F.lit(x) for x in discounts]), F.least("n", F.lit(3)).cast("int"))
            context = F.shiftright("gram", 8).alias("context")
            contexts = counts.groupBy(context).agg(F.sum("n").alias("total"), F.sum(discount).alias("held_back"))
            rows = grams.select(_suffix(order)).distinct().select("gram", context, _suffix(order - 1).alias("ending"))
            rows = rows.join(contexts, "context", "left").join(counts, "gram", "left")
            rows = rows.join(shorter, "ending") if shorter is not None else rows.withColumn("lower", F.lit(1 / 256))
            share = F.coalesce((F.col("n") - discount) / F.col("total"), F.lit(0.0))
            rest = F.coalesce(F.col("held_back") / F.col("total"), F.lit(1.0))
            known = rows.select("gram", (share + rest * F.col("lower")).alias("probability")).checkpoint()
            shorter = known.toDF("ending", "lower")
        return known

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """The probabilities of a few n-grams."""
        wanted = self.found.sparkSession.createDataFrame([(int(gram),) for gram in grams], "gram long")
        known = dict(self.probabilities(wanted).collect())
        return np.array([known[int(gram)] for gram in grams])


def count_grams(texts: DataFrame) -> DataFrame:
    """``(gram, n, uses)``: the longest n-grams, how often they stand in texts that pass the plain rules, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(0)):
                grams, bounds, which = byte_grams(words)
                found, place = np.unique(grams, return_inverse=True)
                passed = ~fails_rules(rule_counts(words))[words.doc()]
                columns = [pa.array(found)]
                for some in (which[passed], which):
                    times = np.repeat(np.bincount(some, minlength=len(bounds) - 1), np.diff(bounds))
                    columns.append(pa.array(np.bincount(place, times, len(found)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["gram", "n", "uses"])

    counts = texts.mapInArrow(count, "gram long, n long, uses long")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def fit(texts: DataFrame) -> KneserNey:
    """The model of ``texts(text)``.  Shorter n-grams count the different bytes before them, as Kneser-Ney has it."""
    shared_dir(texts.sparkSession)
    found = count_grams(texts).checkpoint()
    counts, orders = found.where("n > 0").select("gram", "n"), []
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            counts = counts.groupBy(_suffix(order)).agg(F.count("*").alias("n")).checkpoint()
        n = counts.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
        base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        discounts = [0.0] + [min(max(i - (i + 1) * base * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] else 0.5 for i in (1, 2, 3)]
        orders.append((counts, discounts))
    return KneserNey(found, orders[::-1])


def measure(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without its texts, with the counts of the plain rules, ``base_failed`` and ``log_perplexity``.

    ``log_perplexity`` is the decimal logarithm of the perplexity per word; it
    is null for a text without words, such as a null one.
    """
    model = fit(df.select(F.col(f"`{text_col}`").alias("text")))
    costs = model.found.select("gram", "uses").join(model.probabilities(model.found), "gram")
    costs = costs.select("gram", "uses", (-F.log10("probability")).alias("cost")).checkpoint()
    sizes = costs.agg(*[F.count_if(F.col("uses") >= 1 << i) for i in range(48)]).first()
    least = 1 << next(i for i, size in enumerate(sizes) if size <= ENTRIES)
    table = costs.where(F.col("uses") >= least).select("gram", "cost").toArrow().sort_by("gram")
    sent = df.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("gram", "cost")))

    def compute(texts: pa.Array) -> list[pa.Array]:
        keys, values = sent.value
        columns: dict[str, list] = {c: [np.zeros(0)] for c in (*COUNTS, "base_failed", "text_cost", "n_rare")}
        rare = [np.zeros(0, np.int64)]
        for words in split_words(texts):
            grams, bounds, which = byte_grams(words)
            at = np.searchsorted(keys, grams)
            known = np.append(keys, -1)[at] == grams
            cost = np.append(0, np.cumsum(np.where(known, np.append(values, 0)[at], 0)))
            doc, size = words.doc(), len(words.counts)
            counts = rule_counts(words)
            # The n-grams that are not at hand, for each word of the texts.
            others = grams[~known]
            begin = np.append(0, np.cumsum(~known))[bounds]
            n = np.diff(begin)[which]
            rare.append(others[np.repeat(begin[which] - np.cumsum(n) + n, n) + np.arange(n.sum())])
            counts |= {
                "base_failed": fails_rules(counts), "text_cost": np.bincount(doc, np.diff(cost[bounds])[which], size),
                "n_rare": np.bincount(doc, n, size),
            }
            for name, values_of in counts.items():
                columns[name].append(values_of)
        joined = {name: np.concatenate(values_of) for name, values_of in columns.items()}
        ends = np.append(0, np.cumsum(joined["n_rare"])).astype(np.int32)
        return [
            *(pa.array(joined[c].astype(np.int64)) for c in COUNTS), pa.array(joined["base_failed"].astype(bool)),
            pa.array(joined["text_cost"].astype(float)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare))),
        ]

    added = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    added = added.add("base_failed", "boolean").add("text_cost", "double").add("rare_grams", T.ArrayType(T.LongType()))
    rows = add_columns(df, [text_col], compute, added, drop=(text_col,))
    cost = F.col("text_cost")
    if least > 1:
        rows = rows.withColumn("text_row", F.monotonically_increasing_id()).checkpoint()
        others = rows.select("text_row", F.explode("rare_grams").alias("gram")).join(costs.where(F.col("uses") < least), "gram")
        rows = rows.join(others.groupBy("text_row").agg(F.sum("cost").alias("rare_cost")), "text_row", "left")
        cost = cost + F.coalesce("rare_cost", F.lit(0.0))
    rows = rows.withColumn("log_perplexity", F.when(F.col("n_words") > 0, cost / F.col("n_words")))
    return rows.drop("text_cost", "rare_grams", "text_row", "rare_cost")


def _beside(rows: DataFrame, bands: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the figures of their language; no language gathers in one task."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    return rows.join(bands.withColumn("part", parts), ["language", "part"], how)


def judge(df: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``df`` without its texts, with the columns of ``measure`` and the verdict ``kept``.

    A text is kept if it passes the plain rules and its language's perplexity
    band, from ``lowest`` to ``highest``.  A band's middle is the median of all
    texts of the language that pass the plain rules.  Its width follows the
    spread of these texts and shrinks with the square root of a text's words,
    as the mean of few words says less.  Texts without a language form one of
    their own.  Columns of ``df`` with the name of an added one are replaced.
    """
    added = [*COUNTS, "base_failed", "log_perplexity", "lowest", "highest", "kept"]
    own = {f"own_{i}": c for i, c in enumerate(df.columns) if c != text_col and c.lower() not in added}
    texts = df.select(
        *[F.col(f"`{c}`").alias(name) for name, c in own.items()], F.col(f"`{text_col}`").alias("text"),
        F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("")).alias("language"),
    )
    rows = measure(texts).withColumn("part", F.monotonically_increasing_id() % PARTS).checkpoint()
    usual = rows.where("not base_failed")
    middles = usual.groupBy("language").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    distance = F.abs(F.col("log_perplexity") - F.col("middle")) * F.sqrt("n_words")
    # Half of a normal distribution lies within 0.6745 standard deviations.
    spread = F.percentile_approx(distance, 0.5, 10_000) / 0.6745
    # Parts are summed up first, so a language sends one summary for each task and not its rows.
    bands = _beside(usual, middles).groupBy("language").agg(F.max("middle").alias("middle"), spread.alias("spread"))
    reach = lambda n: F.greatest(F.lit(LEAST_REACH), F.col("spread") * n / F.sqrt(F.greatest("n_words", F.lit(1))))
    lowest, highest = F.col("middle") - reach(REACH_DOWN), F.col("middle") + reach(REACH_UP)
    inside = F.coalesce(F.col("log_perplexity").between(lowest, highest), F.lit(False))
    judged = _beside(rows, bands, "left").withColumns({"lowest": lowest, "highest": highest, "kept": ~F.col("base_failed") & inside})
    return judged.select(*[F.col(name).alias(c) for name, c in own.items()], *added)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: the figures of the quality rules and whether it is kept."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "log_perplexity", "lowest", "highest")
