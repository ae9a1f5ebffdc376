"""Runs of an instrument in the order in which it made them, over both software generations.

A run name reads 'YYMMDD_INSTRUMENT_NNNN_FLOWCELL', so names of one instrument
sort by time.  An instrument makes a few runs a week: its list of runs is small,
whatever the size of the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneqc.functions.numbers import percent, sum0
from laneqc.operators import stats as st
from laneqc.operators.bclconvert import quality_metrics_combined
from laneqc.operators.facility import run_of_folder
from laneqc.operators.lane_versions import newest_folders


def _instrument() -> F.Column:
    return F.get(F.split("Run", "_"), 1).alias("Instrument")


def run_quality(stats: DataFrame, quality: DataFrame) -> DataFrame:
    """Q30 share per run found in either table; index reads do not count, and a run without yield has null."""
    nothing = [F.lit(0).cast("long").alias("y"), F.lit(0).cast("long").alias("q")]
    older = st.sample_yields(stats).select(F.col("RunId").alias("Run"), F.col("Yield").alias("y"), F.col("Yield_q30").alias("q"))
    reads = quality_metrics_combined(quality).where("ReadNumber NOT LIKE 'I%'")
    newer = reads.select(run_of_folder("run_folder").alias("Run"), F.col("Yield").alias("y"), F.col("YieldQ30").alias("q"))
    listed = stats.select(F.col("RunId").alias("Run"), *nothing).unionByName(
        quality.select("run_folder").distinct().select(run_of_folder("run_folder").alias("Run"), *nothing))
    sums = older.unionByName(newer).unionByName(listed).groupBy("Run").agg(sum0("y").alias("y"), sum0("q").alias("q"))
    return sums.select("Run", _instrument(), percent("q", "y").alias("Pct_q30"))


def instrument_drift(runs: DataFrame, span: int = 20, least: int = 3) -> DataFrame:
    """Each run's Q30 share against the last ``span`` runs with one before it on the same instrument.

    ``Deviation`` counts their standard deviations; it is null with fewer than
    ``least`` runs before, or if these are all equal.
    """
    earlier = Window.partitionBy("Instrument").orderBy("Run").rowsBetween(Window.unboundedPreceding, -1)
    # Runs are numbered by the shares before them, so a range of numbers passes over runs without a share.
    numbered = runs.withColumn("n", F.count("Pct_q30").over(earlier))
    last = Window.partitionBy("Instrument").orderBy("n").rangeBetween(-span, -1)
    share = F.col("Pct_q30")
    compared = numbered.select(
        "*", F.count(share).over(last).cast("int").alias("N_before"), F.avg(share).over(last).alias("Baseline"),
        F.stddev_samp(share).over(last).alias("sd"), (F.min(share).over(last) < F.max(share).over(last)).alias("varies"))
    deviation = F.when((F.col("N_before") >= least) & F.col("varies"), (share - F.col("Baseline")) / F.col("sd"))
    return compared.select("Run", "Instrument", "Pct_q30", "N_before", "Baseline", deviation.alias("Deviation"))


def run_carryover(folders: DataFrame, barcodes: DataFrame, indexes: DataFrame) -> DataFrame:
    """Unknown barcodes of each run that were sample indexes of the run before on its instrument, and not of its own.

    ``folders`` comes from ``lane_versions.lane_folders``; only the newest
    folder of a lane counts.  A control used in both runs is never carried over.
    """
    counted = newest_folders(folders)
    in_run = lambda rows: rows.join(counted, ["run_folder", "Lane"])
    in_order = Window.partitionBy("Instrument").orderBy("Run")
    runs = counted.select("Run", _instrument()).distinct().withColumn("Previous_run", F.lag("Run").over(in_order)).where("Previous_run IS NOT NULL")
    key = ["Run", "i7", "i5"]
    own = in_run(indexes).select(*key).distinct()
    before = own.withColumnRenamed("Run", "Previous_run").join(runs, "Previous_run").select(*key)
    left_over = before.join(own, key, "left_anti").withColumn("carried", F.lit(True))
    found = in_run(barcodes).groupBy(*key).agg(F.sum("Reads").alias("Reads")).join(left_over, key, "left")
    totals = found.groupBy("Run").agg(
        F.count("carried").alias("N_barcodes"), sum0(F.when(F.col("carried"), F.col("Reads"))).alias("Reads"), sum0("Reads").alias("Unknown_reads"))
    return runs.join(totals, "Run", "left").na.fill(0, ["N_barcodes", "Reads", "Unknown_reads"])
