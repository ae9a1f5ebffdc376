"""Why reads stay undetermined: unknown barcodes explained by the sample indexes of their folder.

Sample sheets often list an index in the wrong orientation or on the wrong
side, and its reads then turn up under an unknown barcode.  Every sample index
is written in all the forms that such mistakes give, and one join on folder and
barcode finds them, so lanes and causes need no join of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.functions.numbers import sum0
from laneqc.functions.sequence import reverse_complement
from laneqc.operators import stats as st

#: Causes in the order in which they are tried.
LISTED, LISTED_ELSEWHERE = "listed", "other lane"
CAUSES = (LISTED, "i5 reversed", "i7 reversed", "both reversed", "swapped", LISTED_ELSEWHERE, "no signal", "unexplained")


def index_sides(barcode: str, separator: str) -> list[F.Column]:
    """First and second side of a barcode; a missing second side is ''."""
    first = F.substring_index(barcode, separator, 1)
    return [first.alias("i7"), F.expr(f"substring({barcode}, length(substring_index({barcode}, '{separator}', 1)) + 2)").alias("i5")]


def unknown_barcodes(stats: DataFrame, unknown: DataFrame) -> DataFrame:
    """Reads per folder, lane and unknown barcode ``(i7, i5)`` of both software generations."""
    older = st.extract_unknown(stats.withColumn("RunId", F.col("run_folder"))).select(
        F.col("RunId").alias("run_folder"), "Lane", *index_sides("Barcode", "+"), "Reads")
    newer = unknown.dropDuplicates().select(
        "run_folder", "Lane", F.col("index").alias("i7"), F.coalesce("index2", F.lit("")).alias("i5"), F.col("NumReads").alias("Reads"))
    return older.unionByName(newer).groupBy("run_folder", "Lane", "i7", "i5").agg(sum0("Reads").alias("Reads"))


def listed_indexes(stats: DataFrame, demux: DataFrame) -> DataFrame:
    """Distinct sample indexes ``(i7, i5)`` per folder and lane of both software generations."""
    older = st.sample_indexes(stats.withColumn("RunId", F.col("run_folder"))).where("Index_seq != ''").select(
        F.col("RunId").alias("run_folder"), "Lane", *index_sides("Index_seq", "+"))
    newer = demux.where("IndexSequence != ''").select("run_folder", "Lane", *index_sides("IndexSequence", "-"))
    return older.unionByName(newer).distinct()


def undetermined_diagnosis(barcodes: DataFrame, indexes: DataFrame) -> DataFrame:
    """Barcodes and reads per folder, lane and cause.

    ``barcodes`` and ``indexes`` come from ``unknown_barcodes`` and
    ``listed_indexes``.  A barcode has the first cause of ``CAUSES`` that
    holds for any sample.  The forms of a folder's indexes are gathered per
    barcode, each with the lanes it occurs on; a folder has few lanes.
    """
    i7, i5 = F.col("i7"), F.col("i5")
    r7, r5 = reverse_complement("i7"), reverse_complement("i5")
    forms = [(i7, i5), (i7, r5), (r7, i5), (r7, r5), (i5, i7)]
    forms = F.array(*[F.struct(F.lit(k).alias("cause"), a.alias("i7"), b.alias("i5")) for k, (a, b) in enumerate(forms)])
    lane = F.coalesce("Lane", F.lit(-1)).alias("on")  # lanes without a number belong together
    known = (
        indexes.select("run_folder", lane, F.explode(forms).alias("f"))
        .groupBy("run_folder", "f.i7", "f.i5", "on").agg(F.min("f.cause").alias("cause"))
        .groupBy("run_folder", "i7", "i5").agg(F.map_from_entries(F.collect_list(F.struct("on", "cause"))).alias("lanes"))
    )
    letters = F.concat("i7", "i5")
    cause = F.coalesce(
        F.try_element_at("lanes", F.coalesce("Lane", F.lit(-1))),
        F.when(F.exists(F.map_values("lanes"), lambda c: c == 0), CAUSES.index(LISTED_ELSEWHERE)),
        F.when(letters.rlike("^(G+|N+)$"), CAUSES.index("no signal")),
        F.lit(CAUSES.index("unexplained")),
    )
    name = F.element_at(F.array(*[F.lit(c) for c in CAUSES]), cause + 1)
    return (
        barcodes.join(known, ["run_folder", "i7", "i5"], "left")
        .groupBy("run_folder", "Lane", name.alias("Cause"))
        .agg(F.count(F.lit(1)).alias("N_barcodes"), sum0("Reads").alias("Reads"))
    )
