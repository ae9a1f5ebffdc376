"""Streaming lane totals: statistics files arrive over time, per-run lane totals stay current.

The stream counts every file once: the file source records processed files
in the checkpoint, and the running sums per (RunId, Lane) live in the state
store of the same checkpoint.  Each micro-batch emits only the changed keys
(update mode) and ``foreachBatch`` upserts them into a versioned Parquet
table: version ``v=<batch>`` is the previous version with the changed keys
replaced.  Re-running a batch after a crash rewrites the same version from
the same inputs, so a restart neither loses nor recounts files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneqc.operators import stats as st
from laneqc.plans.bronze import complete_versions

KEYS = ["RunId", "Lane"]
COLUMNS = ["RunId", "Lane", "Total_cluster_raw", "Total_cluster_pf", "Total_yield"]


def running_lane_totals(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of lane totals per run over statistics documents."""
    return st.lane_summary(st.numbered_lanes(stream))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of the lane-totals table, or None before the first batch."""
    versions = complete_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir}/v={versions[-1]}")


def _upsert(table_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = [v for v in complete_versions(spark, table_dir) if v < batch_id]
        changed = batch.select(*COLUMNS)
        if previous:
            base = spark.read.parquet(f"{table_dir}/v={previous[-1]}").select(*COLUMNS)
            changed = base.join(changed.select(*KEYS), KEYS, "left_anti").unionByName(changed)
        changed.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")

    return apply


def start_lane_totals(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start the streaming upsert of lane totals; returns the ``StreamingQuery``."""
    writer = (
        running_lane_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert(table_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stats_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Statistics rows arriving as Parquet files in ``source_dir`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stats_json_stream(spark: SparkSession, landing_dir: str, schema) -> DataFrame:
    """Statistics documents arriving as JSON files in ``landing_dir`` (one document per file)."""
    return (
        spark.readStream.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(landing_dir)
        .withColumn("file_path", F.input_file_name())
    )
