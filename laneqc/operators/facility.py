"""Facility-wide checks and trends across runs of both software generations."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneqc.functions.numbers import percent, ratio, sum0
from laneqc.functions.sequence import reverse_complement

UNDETERMINED = "Undetermined"


# Folder below which the facility keeps one folder per sequencing run.
SEQDATA_ROOT = "/facility/seqdata/"


def run_of_folder(folder, seqdata_root: str = SEQDATA_ROOT) -> F.Column:
    """Run name of an output folder: the path segment right after ``seqdata_root``."""
    c = F.col(folder) if isinstance(folder, str) else folder
    return F.regexp_extract(c, re.escape(seqdata_root) + r"([^/]+)", 1)


def sample_project_conflicts(sheet_rows: DataFrame) -> DataFrame:
    """Samples a run folder's sheets list under two or more distinct projects."""
    rows = sheet_rows.filter(
        F.col("Sample_ID").isNotNull() & (F.col("Sample_ID") != "") & F.col("Sample_Project").isNotNull()
    )
    per = (
        rows.select("run_folder", "Sample_ID", "Sample_Project")
        .distinct()
        .groupBy("run_folder", "Sample_ID")
        .agg(F.array_sort(F.collect_list("Sample_Project")).alias("projects"))
    )
    return per.filter(F.size("projects") >= 2).select(
        "run_folder", "Sample_ID", "projects", F.size("projects").cast("int").alias("n_projects")
    )


def sheet_stats_reconciliation(stats_samples: DataFrame, run_sheet_samples: DataFrame) -> DataFrame:
    """Per run, sample ids found only in the statistics or only in the sheets.

    Both inputs have (RunId, Sample_ID); a full outer join keyed by run
    keeps the comparison distributed.
    """
    s = stats_samples.select("RunId", "Sample_ID").distinct().withColumn("In_stats", F.lit(True))
    h = run_sheet_samples.select("RunId", "Sample_ID").distinct().withColumn("In_sheet", F.lit(True))
    both = s.join(h, ["RunId", "Sample_ID"], "full_outer")
    return both.select(
        "RunId",
        "Sample_ID",
        F.coalesce("In_stats", F.lit(False)).alias("In_stats"),
        F.coalesce("In_sheet", F.lit(False)).alias("In_sheet"),
    ).filter(F.col("In_stats") != F.col("In_sheet"))


def index_orientation_check(samples: DataFrame, unknown_sums: DataFrame) -> DataFrame:
    """Unknown barcodes equal to a sample's index pair with one side reverse complemented.

    Each dual-index sample yields two candidate forms; they meet the unknown
    barcodes by an equi-join on (RunId, Lane, Barcode).
    """
    dual = samples.filter(F.col("Index_seq").rlike(r"^[^+]+\+.+$")).select(
        "RunId", "Lane", "Sample_ID",
        F.substring_index("Index_seq", "+", 1).alias("i7"),
        F.expr("substring(Index_seq, instr(Index_seq, '+') + 1)").alias("i5"),
    ).distinct()
    forms = dual.select(
        "RunId", "Lane", "Sample_ID",
        F.explode(
            F.array(
                F.struct(F.lit("i5").alias("Side"), F.concat("i7", F.lit("+"), reverse_complement("i5")).alias("Barcode")),
                F.struct(F.lit("i7").alias("Side"), F.concat(reverse_complement("i7"), F.lit("+"), "i5").alias("Barcode")),
            )
        ).alias("f"),
    ).select("RunId", "Lane", "Sample_ID", "f.Side", "f.Barcode")
    return forms.join(unknown_sums, ["RunId", "Lane", "Barcode"]).select(
        "RunId", "Lane", "Sample_ID", "Side", "Barcode", "Reads"
    )


def unknown_barcode_recurrence(occurrences: DataFrame, min_runs: int = 2) -> DataFrame:
    """Barcodes seen in at least ``min_runs`` runs, with run count and total reads.

    ``occurrences`` has (Barcode, run, Reads).  A hot barcode (poly-G) is
    aggregated partially per task before the shuffle; distinct runs per
    barcode are counted after a (Barcode, run) pre-aggregation.
    """
    per_run = occurrences.groupBy("Barcode", "run").agg(sum0("Reads").alias("Reads"))
    per_barcode = per_run.groupBy("Barcode").agg(
        F.count(F.lit(1)).alias("N_runs"), sum0("Reads").alias("Reads")
    )
    return per_barcode.filter(F.col("N_runs") >= min_runs)


def sample_history(occurrences: DataFrame) -> DataFrame:
    """Per sample id: distinct runs, distinct (run, folder or file, lane) occurrences, total reads.

    ``occurrences`` has (Sample_ID, run, place, Lane, Reads).  Counting uses
    pre-aggregation on the distinct keys, so a sample present in every lane
    of every run (a control) is summed in parallel.
    """
    per_lane = occurrences.groupBy("Sample_ID", "run", "place", "Lane").agg(sum0("Reads").alias("Reads"))
    per_run = per_lane.groupBy("Sample_ID", "run").agg(
        F.count(F.lit(1)).alias("lanes"), sum0("Reads").alias("Reads")
    )
    return per_run.groupBy("Sample_ID").agg(
        F.count(F.lit(1)).alias("N_runs"),
        sum0("lanes").alias("N_lanes"),
        sum0("Reads").alias("Reads"),
    )


def control_trend_stats(summary: DataFrame, control: str) -> DataFrame:
    """Control sample reads and lane share of older runs (share = percent of lane / 100)."""
    return summary.filter(F.col("Sample_ID") == control).select(
        F.col("RunId").alias("Run"), "Lane", F.col("PF_clusters").alias("Reads"),
        (F.col("Pct_of_lane") / F.lit(100.0)).alias("Share"),
    )


def control_trend_bcl(demux_combined: DataFrame, control: str) -> DataFrame:
    """Control sample reads and share of all reads of its folder and lane (newer runs)."""
    lane_total = demux_combined.groupBy("run_folder", "Lane").agg(sum0("Reads").alias("lane_reads"))
    ctrl = demux_combined.filter(F.col("SampleID") == control).select("run_folder", "Lane", "Reads")
    return ctrl.join(lane_total, ["run_folder", "Lane"]).select(
        F.col("run_folder").alias("Run"), "Lane", "Reads", ratio("Reads", "lane_reads").alias("Share")
    )


def instrument_monthly_qc(lanes_summary: DataFrame, samples: DataFrame) -> DataFrame:
    """Per instrument and month: runs, PF clusters and Q30 share of older-software runs.

    RunId reads 'YYMMDD_INSTRUMENT_NNNN_FLOWCELL'.
    """
    def tag(df):
        return df.withColumn("Instrument", F.split("RunId", "_").getItem(1)).withColumn(
            "Month", F.concat(F.lit("20"), F.substring("RunId", 1, 2), F.lit("-"), F.substring("RunId", 3, 2))
        )

    runs = tag(lanes_summary).groupBy("Instrument", "Month").agg(
        F.count_distinct("RunId").alias("N_runs"), sum0("Total_cluster_pf").alias("Total_cluster_pf")
    )
    quality = tag(samples).groupBy("Instrument", "Month").agg(
        sum0("Yield_q30").alias("q"), sum0("Yield").alias("y")
    )
    return runs.join(quality, ["Instrument", "Month"], "left").select(
        "Instrument", "Month", "N_runs", "Total_cluster_pf", percent("q", "y").alias("Pct_q30")
    )


def run_overview_stats(stats: DataFrame) -> DataFrame:
    """Per statistics file folder: lanes, samples, PF clusters and undetermined reads.

    Each document is summed up inside its row; one aggregation then joins the
    documents of a folder, whose lanes and samples fit in an array.
    """
    total = lambda field: F.expr(
        f"aggregate(coalesce(ConversionResults.{field}, array()), 0L, (a, n) -> a + coalesce(n, 0L))"
    )
    samples = F.expr("flatten(transform(filter(ConversionResults.DemuxResults, d -> d IS NOT NULL), d -> d.SampleId))")
    per_file = stats.select(
        "run_folder",
        F.array_distinct(F.array_compact("ConversionResults.LaneNumber")).alias("lanes"),
        F.array_distinct(F.array_compact(samples)).alias("samples"),
        total("TotalClustersPF").alias("pf"),
        total("Undetermined.NumberReads").alias("undetermined"),
    )
    distinct = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("bigint")
    return per_file.groupBy(F.col("run_folder").alias("Folder")).agg(
        distinct("lanes").alias("N_lanes"), distinct("samples").alias("N_samples"),
        sum0("pf").alias("Total_pf"), sum0("undetermined").alias("Undetermined"),
    )


def run_overview_bcl(demux_combined: DataFrame) -> DataFrame:
    """Per report folder: lanes, samples (Undetermined excluded), total and undetermined reads."""
    und = F.col("SampleID") == UNDETERMINED
    return demux_combined.groupBy("run_folder").agg(
        F.count_distinct("Lane").alias("N_lanes"),
        F.count_distinct(F.when(~und, F.col("SampleID"))).alias("N_samples"),
        sum0("Reads").alias("Total_pf"),
        F.coalesce(F.sum(F.when(und, F.col("Reads"))), F.lit(0)).cast("bigint").alias("Undetermined"),
    ).withColumnRenamed("run_folder", "Folder")


def with_undetermined_share(overview: DataFrame) -> DataFrame:
    return overview.withColumn("Pct_undetermined", percent("Undetermined", "Total_pf"))


def heavy_hitters(unknown: DataFrame, phi: float = 0.001) -> DataFrame:
    """Barcodes holding at least ``phi`` of all unknown reads, with their read totals.

    Exact: a partial-aggregated sum per barcode, filtered against the grand
    total, which runs once as a scalar subquery (one number, no join).  It
    meets any error bound an approximate sketch would be allowed.
    """
    per_barcode = unknown.groupBy("Barcode").agg(sum0("Reads").alias("Reads"))
    total = unknown.agg(sum0("Reads").alias("T")).scalar()
    return per_barcode.filter(F.col("Reads").cast("double") >= F.lit(phi) * total.cast("double"))


def distinct_unknown_approx(unknown: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run, a HyperLogLog++ estimate of distinct unknown barcodes (relative error ``rsd``)."""
    return unknown.groupBy("RunId").agg(
        F.approx_count_distinct("Barcode", rsd).cast("bigint").alias("N_barcodes")
    )


def pooling_balance(summary: DataFrame, control: str, low_fraction: float = 0.1) -> DataFrame:
    """Per run and lane: how evenly the pooled samples were sequenced.

    Over sample summary rows except the spike-in ``control``: sample count,
    smallest, median (exact, interpolated) and largest reads, the
    coefficient of variation of reads (population standard deviation over
    mean) and how many samples got less than ``low_fraction`` of the lane
    median.  The median is a window over the lane's samples, so the count
    that follows reuses the same partitioning; a lane's sample list is
    bounded by the indexes one lane can tell apart.
    """
    rows = summary.filter(F.col("Sample_ID") != F.lit(control)).select("RunId", "Lane", "PF_clusters")
    lane = Window.partitionBy("RunId", "Lane")
    with_median = rows.withColumn("median", F.median("PF_clusters").over(lane))
    per_lane = with_median.groupBy("RunId", "Lane").agg(
        F.count(F.lit(1)).alias("N_samples"),
        F.min("PF_clusters").alias("Min_reads"),
        F.max("median").alias("Median_reads"),
        F.max("PF_clusters").alias("Max_reads"),
        F.try_divide(F.stddev_pop("PF_clusters"), F.avg("PF_clusters")).alias("Cv_reads"),
        F.sum(F.when(F.col("PF_clusters") < F.lit(low_fraction) * F.col("median"), 1).otherwise(0)).alias("N_low"),
    )
    return per_lane.select(
        "RunId", "Lane", "N_samples", "Min_reads", F.col("Median_reads").cast("double"), "Max_reads", "Cv_reads",
        F.col("N_low").cast("bigint"),
    )
