"""Lanes that were demultiplexed more than once, over both software generations.

A run may have several output folders, and each holds some of its lanes.  The
folders of a lane are ordered by the time of their report, then by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.functions.numbers import sum0
from laneqc.operators import stats as st
from laneqc.operators.bclconvert import UNDETERMINED, demux_stats_combined
from laneqc.operators.facility import run_of_folder

LANE = ["Run", "Lane"]


def lane_folders(stats: DataFrame, demux: DataFrame) -> DataFrame:
    """Every folder that holds a lane: ``(Run, Lane, run_folder, file_mtime)``."""
    older = st.numbered_lanes(stats, "run_folder", "file_mtime").select(F.col("RunId").alias("Run"), "Lane", "run_folder", "file_mtime")
    newer = demux.select(run_of_folder("run_folder").alias("Run"), "Lane", "run_folder", "file_mtime")
    both = older.unionByName(newer).where("Run IS NOT NULL AND Lane IS NOT NULL")
    return both.groupBy(*LANE, "run_folder").agg(F.max("file_mtime").alias("file_mtime"))


def lane_samples(stats: DataFrame, demux: DataFrame) -> DataFrame:
    """Reads per folder, lane and sample id; undetermined reads of either generation are a sample of that name."""
    by_folder = stats.select(F.col("run_folder").alias("RunId"), "file_path", "ConversionResults")
    older = st.sample_elements(by_folder).select(
        F.col("RunId").alias("run_folder"), "Lane", F.col("d.SampleId").alias("Sample_ID"), F.col("d.NumberReads").alias("Reads"))
    lanes = stats.select("run_folder", F.explode("ConversionResults").alias("c")).where("c.Undetermined IS NOT NULL")
    rest = lanes.select("run_folder", F.col("c.LaneNumber").alias("Lane"), F.lit(UNDETERMINED).alias("Sample_ID"),
                        F.col("c.Undetermined.NumberReads").alias("Reads"))
    newer = demux_stats_combined(demux).select("run_folder", "Lane", F.col("SampleID").alias("Sample_ID"), "Reads")
    rows = older.unionByName(rest).unionByName(newer).where("Lane IS NOT NULL AND Sample_ID IS NOT NULL")
    return rows.groupBy("run_folder", "Lane", "Sample_ID").agg(sum0("Reads").alias("Reads"))


def redemux_comparison(folders: DataFrame, samples: DataFrame) -> DataFrame:
    """Reads per sample in the first and in the newest folder of every lane that two or more folders hold.

    A sample that one of the two folders lacks has null there, one without reads has 0.
    """
    version = F.struct("file_mtime", "run_folder")
    ends = folders.groupBy(*LANE).agg(F.min(version).alias("a"), F.max(version).alias("b")).where("a.run_folder <> b.run_folder")
    ends = ends.select(*LANE, F.col("a.run_folder").alias("First_folder"), F.col("b.run_folder").alias("Last_folder"))
    sides = ends.withColumn("run_folder", F.explode(F.array("First_folder", "Last_folder")))
    reads = lambda side: F.sum(F.when(F.col("run_folder") == F.col(f"{side}_folder"), F.col("Reads"))).alias(f"Reads_{side.lower()}")
    rows = sides.join(samples, ["run_folder", "Lane"])
    return rows.groupBy(*LANE, "Sample_ID", "First_folder", "Last_folder").agg(reads("First"), reads("Last"))


def newest_folders(folders: DataFrame) -> DataFrame:
    """The one folder that counts for each lane: the newest, the larger name on a tie."""
    return folders.groupBy(*LANE).agg(F.max(F.struct("file_mtime", "run_folder")).alias("v")).select(*LANE, "v.run_folder")


def project_delivery(folders: DataFrame, samples: DataFrame, projects: DataFrame, low_reads: int = 500) -> DataFrame:
    """Per project: runs, samples, reads, and samples whose reads add up to ``low_reads`` or fewer.

    Only the newest folder of each lane counts.  ``projects`` says which
    projects a folder's sheet gives a sample; it counts fully in each, and
    under 'UNKNOWN' without any.  Sums are made per run and sample first, so a
    control sample of all runs does not gather in one task.
    """
    known = samples.where(F.col("Sample_ID") != UNDETERMINED)
    rows = newest_folders(folders).join(known, ["run_folder", "Lane"]).join(projects, ["run_folder", "Sample_ID"], "left")
    project = F.coalesce("Sample_Project", F.lit("UNKNOWN")).alias("Sample_Project")
    per_run = rows.groupBy(project, "Run", "Sample_ID").agg(F.sum("Reads").alias("Reads"))
    per_sample = per_run.groupBy("Sample_Project", "Sample_ID").agg(F.sum("Reads").alias("Reads"))
    totals = per_sample.groupBy("Sample_Project").agg(
        F.count(F.lit(1)).alias("N_samples"), F.sum("Reads").alias("Reads"), F.count_if(F.col("Reads") <= low_reads).alias("Low_samples"))
    runs = per_run.select("Sample_Project", "Run").distinct().groupBy("Sample_Project").agg(F.count(F.lit(1)).alias("N_runs"))
    return totals.join(runs, "Sample_Project").select("Sample_Project", "N_runs", "N_samples", "Reads", "Low_samples")
