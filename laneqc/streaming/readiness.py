"""Start the report of each output folder once, as soon as all files it needs have arrived.

Every input table is read as a stream.  The state store keeps, per folder, when
each input came first; a micro-batch gives the folders that changed.  It writes
them as version ``v=<batch>`` of the state table, and those that became ready
as the same version of the start table, less the folders of earlier versions.
A batch that is repeated after a crash writes the same versions again, so a
start entry is neither lost nor repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneqc.plans.bronze import complete_versions

#: What a report needs, by software generation.
NEEDED = {
    "older": ("stats_files", "sample_sheets"),
    "newer": ("demux_stats", "quality_metrics", "top_unknown_barcodes", "sample_sheets", "index_summary"),
}
INPUTS = tuple(dict.fromkeys(name for names in NEEDED.values() for name in names))


def first_arrivals(inputs: dict[str, DataFrame]) -> DataFrame:
    """Per folder, the time at which each input came first (null while it has not); takes streams and tables."""
    rows = [df.select("run_folder", F.lit(name).alias("input"), "file_mtime") for name, df in inputs.items()]
    came = [F.min(F.when(F.col("input") == name, F.col("file_mtime"))).alias(name) for name in INPUTS]
    return reduce(DataFrame.unionByName, rows).groupBy("run_folder").agg(*came)


def readiness(arrivals: DataFrame) -> DataFrame:
    """Missing inputs per folder, and when the last one came; a folder with only a sample sheet gives no row."""
    older = F.col("stats_files").isNotNull()
    missing = lambda names: F.array_compact(F.array(*[F.when(F.col(n).isNull(), n) for n in names]))
    latest = lambda names: F.greatest(*names)
    either = lambda f: F.when(older, f(NEEDED["older"])).otherwise(f(NEEDED["newer"]))
    known = F.coalesce(*[n for n in INPUTS if n != "sample_sheets"]).isNotNull()
    rows = arrivals.where(known).select(
        "run_folder", F.when(older, "older").otherwise("newer").alias("Software"), either(missing).alias("Missing"), either(latest).alias("last"))
    return rows.select("run_folder", "Software", "Missing", F.when(F.size("Missing") == 0, F.col("last")).alias("Ready_at"))


def _versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """All complete versions of a table, or those below ``before``, with their number ``v``."""
    found = [v for v in complete_versions(spark, table) if before is None or v < before]
    return spark.read.option("basePath", table).parquet(*[f"{table}/v={v}" for v in found]) if found else None


def _record(folder: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{folder}/state/v={batch_id}")
        ready = readiness(spark.read.parquet(f"{folder}/state/v={batch_id}")).where("Ready_at IS NOT NULL")
        started = _versions(spark, f"{folder}/starts", before=batch_id)
        if started is not None:
            ready = ready.join(started, "run_folder", "left_anti")
        ready.select("run_folder", "Software", "Ready_at").write.mode("overwrite").parquet(f"{folder}/starts/v={batch_id}")

    return apply


def start_watching(streams: dict[str, DataFrame], folder: str, available_now: bool = True):
    """Start the stream that keeps state and start entries below ``folder``; returns the ``StreamingQuery``."""
    writer = first_arrivals(streams).writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.foreachBatch(_record(folder))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_entries(spark: SparkSession, folder: str) -> DataFrame | None:
    """All start entries so far, or None before the first batch."""
    return _versions(spark, f"{folder}/starts")


def current_readiness(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest state of every folder, or None before the first batch."""
    states = _versions(spark, f"{folder}/state")
    if states is None:
        return None
    newest = states.groupBy("run_folder").agg(F.max_by(F.struct(*INPUTS), "v").alias("s"))
    return readiness(newest.select("run_folder", "s.*"))
