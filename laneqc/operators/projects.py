"""Project attachment, project tables and per-lane chart/table payloads (older runs).

Sample-sheet rows reach a run through the sheet's output folder: a sheet
belongs to every RunId that has a statistics file in the same folder.  All
joins are equi-joins keyed by ``RunId`` (never by sample id alone across the
facility), so a sample id that recurs in every run, such as a spike-in
control, stays spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.functions.numbers import fixed2, parse_thousands, sum0, thousands, thousands2

SUMMARY_COLUMNS = [
    "RunId", "Lane", "Sample_ID", "Sample_Name", "Index_seq", "PF_clusters", "Pct_of_lane",
    "Pct_perfect_barcode", "Yield_mbases", "Pct_q30", "Mean_quality",
]

JOINED_COLUMNS = [
    "RunId", "Lane", "Sample_ID", "Sample_Name", "Sample_Project", "Index_seq", "PF_clusters",
    "Pct_of_lane", "Pct_perfect_barcode", "Yield_mbases", "Pct_q30", "Mean_quality",
]

# Column titles of the per-lane sample table in the report.
LANE_TABLE_HEADER = [
    "Lane", "Sample_ID", "Sample_Name", "Sample_Project", "Barcode sequence", "PF Clusters",
    "% of the lane", "% Perfect barcode", "Yield (Mbases)", "% >= Q30 bases", "Mean Quality Score",
]


def format_summary(summary: DataFrame) -> DataFrame:
    """Sample summary as display text: thousands separators, two decimals, nulls as ''."""
    return summary.select(
        "RunId", "Lane", "Sample_ID", "Sample_Name", "Index_seq",
        thousands("PF_clusters").alias("PF_clusters"),
        fixed2("Pct_of_lane").alias("Pct_of_lane"),
        fixed2("Pct_perfect_barcode").alias("Pct_perfect_barcode"),
        thousands2("Yield_mbases").alias("Yield_mbases"),
        fixed2("Pct_q30").alias("Pct_q30"),
        fixed2("Mean_quality").alias("Mean_quality"),
    )


def parse_formatted_counts(formatted: DataFrame) -> DataFrame:
    """Formatted read counts back to integers (',' removed; empty text gives null)."""
    return formatted.select("RunId", "Lane", "Sample_ID", parse_thousands("PF_clusters").alias("PF_clusters"))


def run_projects(sheet_rows: DataFrame, run_folders: DataFrame) -> DataFrame:
    """Distinct (RunId, Sample_ID, Sample_Project) from the sheets of each run's folders.

    ``sheet_rows`` holds parsed sheet rows with ``run_folder``;
    ``run_folders`` maps ``RunId`` to the folders of its statistics files.
    """
    folders = run_folders.select("RunId", "run_folder").distinct()
    return (
        sheet_rows.select("run_folder", "Sample_ID", "Sample_Project")
        .join(folders, "run_folder")
        .select("RunId", "Sample_ID", "Sample_Project")
        .distinct()
    )


def sample_projects(sheet_rows: DataFrame) -> DataFrame:
    """Distinct non-empty projects that the sheets of an output folder give each sample id."""
    rows = sheet_rows.where("Sample_ID <> '' AND Sample_Project <> ''")
    return rows.select("run_folder", "Sample_ID", "Sample_Project").distinct()


def join_project(summary: DataFrame, projects: DataFrame) -> DataFrame:
    """Attach each sample's project(s); a sample under two projects gives two rows, no match one null row."""
    return summary.join(projects, ["RunId", "Sample_ID"], "left").select(*JOINED_COLUMNS)


def project_count(joined: DataFrame) -> DataFrame:
    """Number of samples per run, lane and project (null projects left out)."""
    return (
        joined.filter(F.col("Sample_Project").isNotNull())
        .groupBy("RunId", "Lane", "Sample_Project")
        .agg(F.count(F.lit(1)).alias("Sample_count"))
    )


def project_reads(joined: DataFrame) -> DataFrame:
    """Reads per run, lane and project, summed over the project's samples."""
    return (
        joined.filter(F.col("Sample_Project").isNotNull())
        .groupBy("RunId", "Lane", "Sample_Project")
        .agg(sum0("PF_clusters").alias("Reads"))
    )


def project_undetermined(reads: DataFrame, lanes_summary: DataFrame) -> DataFrame:
    """Project reads of each lane plus an 'undetermined' row: PF clusters not assigned to a project."""
    assigned = reads.groupBy("RunId", "Lane").agg(F.sum("Reads").alias("assigned"))
    remainder = lanes_summary.join(assigned, ["RunId", "Lane"], "left").select(
        "RunId",
        "Lane",
        F.lit("undetermined").alias("Sample_Project"),
        (F.col("Total_cluster_pf") - F.coalesce("assigned", F.lit(0))).cast("bigint").alias("Reads"),
    )
    return reads.select("RunId", "Lane", "Sample_Project", "Reads").unionByName(remainder)


def project_pivot(reads: DataFrame, keys=("RunId", "Lane")) -> DataFrame:
    """One row per lane with a project-to-reads map (any number of projects, no pivot job)."""
    return reads.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("Sample_Project", "Reads"))).alias("projects")
    )


def aligned_distribution(rows: DataFrame, keys: list[str], sample: str, value: str) -> DataFrame:
    """Per lane and project, values per sample aligned to the lane's sorted sample list.

    ``rows`` has ``keys`` (lane keys), ``Sample_Project``, ``sample`` and
    ``value``.  No dense lane x project grid is joined: each project keeps a
    sparse sample-to-value map, and the dense vector is read off the lane's
    sample list with zeros where the project has no entry.
    """
    lane_samples = (
        rows.select(*keys, sample)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set(sample)).alias("samples"))
    )
    sparse = (
        rows.groupBy(*keys, "Sample_Project", sample)
        .agg(sum0(value).alias("v"))
        .groupBy(*keys, "Sample_Project")
        .agg(F.map_from_entries(F.collect_list(F.struct(sample, "v"))).alias("m"))
    )
    return sparse.join(lane_samples, keys).select(
        *keys,
        "Sample_Project",
        "samples",
        F.expr("transform(samples, s -> coalesce(m[s], CAST(0 AS BIGINT)))").alias("reads"),
    )


def sample_distribution(joined: DataFrame) -> DataFrame:
    """Reads per sample for each lane and project, aligned to the lane's full sample list."""
    rows = joined.filter(F.col("Sample_Project").isNotNull())
    return aligned_distribution(rows, ["RunId", "Lane"], "Sample_ID", "PF_clusters")


def export_lane_table(joined: DataFrame) -> DataFrame:
    """Per-lane report table: fixed header plus formatted rows ordered by sample then project."""
    row = F.array(
        F.coalesce(F.col("Lane").cast("string"), F.lit("")),
        F.coalesce("Sample_ID", F.lit("")),
        F.coalesce("Sample_Name", F.lit("")),
        F.coalesce("Sample_Project", F.lit("")),
        F.coalesce("Index_seq", F.lit("")),
        thousands("PF_clusters"),
        fixed2("Pct_of_lane"),
        fixed2("Pct_perfect_barcode"),
        thousands2("Yield_mbases"),
        fixed2("Pct_q30"),
        fixed2("Mean_quality"),
    )
    keyed = joined.select(
        "RunId", "Lane",
        F.struct(
            F.col("Sample_ID").alias("k1"), F.col("Sample_Project").alias("k2"), row.alias("r")
        ).alias("e"),
    )
    grouped = keyed.groupBy("RunId", "Lane").agg(F.array_sort(F.collect_list("e")).alias("es"))
    return grouped.select(
        "RunId",
        "Lane",
        F.array(*[F.lit(h) for h in LANE_TABLE_HEADER]).alias("header"),
        F.expr("transform(es, x -> x.r)").alias("rows"),
    )


def export_lane_table_db(lane_tables: DataFrame) -> DataFrame:
    """Per-lane table as a typed table object (JSON text) with every column typed string."""
    cols = ", ".join(
        f"named_struct('id', '{h}', 'label', '{h}', 'type', 'string')" for h in LANE_TABLE_HEADER
    )
    table = F.expr(
        f"to_json(named_struct('cols', array({cols}), "
        f"'rows', transform(rows, r -> named_struct('c', transform(r, v -> named_struct('v', v))))))"
    )
    return lane_tables.select("RunId", "Lane", table.alias("table"))
