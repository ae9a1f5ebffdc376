"""Whole report jobs: inputs in, every report table written, the main table returned.

* ``stats_report`` — older runs: manifests of statistics files and sample
  sheets select the inputs; the per-lane sample table with projects and
  the report's other tables are written as Parquet.
* ``stats_run_documents`` — the same payloads folded into one JSON document
  per run, never overwriting a document that already exists.
* ``validate_sheets`` — sample sheets before demultiplexing: the rows of sound
  sheets are written, sheets with problems are set aside.
* ``bclconvert_report`` — newer runs: the four CSV reports, sample sheet and
  index summary of every output folder in; the known-sample table and the
  other report tables out.

Every written table is read back by the returned DataFrame, so callers work
from the written data and not from a re-computation of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneqc.operators import bclconvert as bcl
from laneqc.operators import hamming as ham
from laneqc.operators import projects as proj
from laneqc.operators import stats as st
from laneqc.operators.sheet_checks import sheet_problems
from laneqc.plans.frames import ReportFrames, StatsFrames
from laneqc.schemas import (
    DEMUX_STATS_COLUMNS,
    INDEX_HOPPING_COLUMNS,
    QUALITY_METRICS_COLUMNS,
    TOP_UNKNOWN_COLUMNS,
)
from laneqc.session import new_output_dir
from laneqc.sources.samplesheet import parse_sheets_v2, sheet_columns
from laneqc.sources.tables import require_columns
from laneqc.sources.text_reports import check_manifest_paths, manifest_lines


class MissingInputError(FileNotFoundError):
    """A listed or required input file is absent."""


def _fail_on_missing(missing: DataFrame, what: str, column: str) -> None:
    # Only a handful of names are fetched, for the error message.
    sample = [r[column] for r in missing.select(column).limit(20).collect()]
    if sample:
        raise MissingInputError(f"{what}: {sample}")


def _write(df: DataFrame, path: str, cluster_by: list[str] | None = None, order: tuple = ()) -> None:
    """Write ``df`` as Parquet; with ``cluster_by``, rows of one run sit together in few files, in the given order.

    Range partitioning and sorting on the run keys give files of a useful
    size whose min/max statistics let readers skip other runs, instead of
    one directory of tiny files per run, which grows with the number of
    runs.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by, *order)
    df.write.mode("errorifexists").parquet(path)


def select_by_manifests(manifests: DataFrame, table: DataFrame, path_column: str) -> DataFrame:
    """Rows of ``table`` whose path is listed in ``manifests``; a listed path without row fails.

    ``manifests`` holds the chosen manifest rows (``manifest_path``,
    ``content``).  The paths they list stay a DataFrame: selection is a
    semi-join, so any number of listed files is handled on the executors.
    """
    lines = manifest_lines(manifests)
    checked = check_manifest_paths(lines, table.select(F.col(path_column).alias("path")))
    _fail_on_missing(checked.filter(~F.col("found")), "listed files not found", "path")
    listed = lines.select(F.col("path").alias(path_column)).distinct()
    return table.join(listed, path_column, "left_semi")


def stats_report(
    spark: SparkSession,
    stats_manifests: DataFrame,
    sheet_manifests: DataFrame,
    stats_table: DataFrame,
    sheets_table: DataFrame,
    out_dir: str,
    barcode_limit: int = 20,
) -> DataFrame:
    """Run the legacy report job; returns the per-lane sample table with projects.

    ``stats_manifests`` and ``sheet_manifests`` are manifest rows
    (``manifest_path``, ``content``) listing statistics files and sample
    sheets; only the listed files contribute, also to the lane totals.

    Writes below ``out_dir``: ``lane_summary``, ``project_count``,
    ``project_undetermined``, ``undetermined_top``, ``undetermined_chart``,
    ``flowcell_clusters``, ``sample_distribution``, ``lane_tables`` and ``sample_table`` (the returned rows).
    """
    stats = select_by_manifests(stats_manifests, stats_table, "file_path")
    sheets = select_by_manifests(sheet_manifests, sheets_table, "sheet_path")
    return _write_stats_report(spark, stats, sheets, out_dir, barcode_limit, lambda df: df)


def _write_stats_report(spark, stats, sheets, out_dir: str, barcode_limit: int, finish) -> DataFrame:
    """Write all tables of the legacy report; ``finish`` gives each one its final columns."""
    write = lambda df, name: _write(finish(df), f"{out_dir}/{name}")
    f = StatsFrames(stats, sheets)
    _write(f.lane_summary, f"{out_dir}/_lane_summary")
    lanes = spark.read.parquet(f"{out_dir}/_lane_summary")
    write(lanes, "lane_summary")
    _write(proj.join_project(st.sample_summary(f.samples, lanes), f.projects), f"{out_dir}/_sample_table", ["RunId"])
    joined = spark.read.parquet(f"{out_dir}/_sample_table").select(*proj.JOINED_COLUMNS)
    _write(finish(joined), f"{out_dir}/sample_table", ["RunId"])
    topn = f.unknown_topn(barcode_limit)
    write(proj.project_count(joined), "project_count")
    write(proj.project_undetermined(proj.project_reads(joined), lanes), "project_undetermined")
    write(st.unknown_topn_rc(topn), "undetermined_top")
    write(st.chart_unknown(topn), "undetermined_chart")
    write(st.flowcell_clusters(lanes), "flowcell_clusters")
    write(proj.sample_distribution(joined), "sample_distribution")
    write(proj.export_lane_table(joined), "lane_tables")
    return spark.read.parquet(f"{out_dir}/sample_table")


def stats_reports(
    spark: SparkSession, manifests: DataFrame, stats_table: DataFrame, sheets_table: DataFrame, out_dir: str,
    barcode_limit: int = 20,
) -> DataFrame:
    """Run the legacy report for every pair of manifests at once; returns the sample tables with ``Batch``.

    Manifests whose paths are equal up to ``_stats.txt`` and ``_sheets.txt``
    are a pair, and what they have in common is the batch.  A batch with a
    listed path that has no file, or without one of its manifests, gives no
    rows; ``failed_batches`` below ``out_dir`` names it and its missing paths.
    Files count only in the batches that list them.
    """
    ending = r"_(stats|sheets)\.txt$"
    named = manifests.filter(F.col("manifest_path").rlike(ending))
    batch, kind = F.regexp_replace("manifest_path", ending, ""), F.regexp_extract("manifest_path", ending, 1)
    paths = stats_table.select(F.lit("stats").alias("kind"), F.col("file_path").alias("path")).unionByName(
        sheets_table.select(F.lit("sheets").alias("kind"), F.col("sheet_path").alias("path"))
    ).distinct().withColumn("found", F.lit(True))
    listed = manifest_lines(named).select(batch.alias("Batch"), kind.alias("kind"), "path").distinct()
    missing = listed.join(paths, ["kind", "path"], "left").filter("found IS NULL").groupBy("Batch").agg(
        F.sort_array(F.collect_set("path")).alias("missing")
    )
    halves = named.groupBy(batch.alias("Batch")).agg(F.count_distinct(kind).alias("halves"))
    state = halves.join(missing, "Batch", "left")
    _write(state.filter("halves < 2 OR missing IS NOT NULL").select("Batch", "missing"), f"{out_dir}/failed_batches")
    failed = spark.read.schema("Batch string, missing array<string>").parquet(f"{out_dir}/failed_batches")
    listed = listed.join(failed, "Batch", "left_anti")

    # With the batch in front of its runs, folders and files, the report keeps batches apart.
    def of_batches(table: DataFrame, kind: str, path: str, keys: list[str]) -> DataFrame:
        own = listed.filter(F.col("kind") == kind).select("Batch", F.col("path").alias(path))
        marked = table.join(own, path)
        return marked.select(*[F.concat("Batch", F.lit("\n"), c).alias(c) if c in keys else F.col(c) for c in table.columns])

    def finish(df: DataFrame) -> DataFrame:
        parts = F.split("RunId", "\n")
        return df.select(parts[0].alias("Batch"), *[parts[1].alias(c) if c == "RunId" else F.col(c) for c in df.columns])

    stats = of_batches(stats_table, "stats", "file_path", ["file_path", "run_folder", "RunId"])
    sheets = of_batches(sheets_table, "sheets", "sheet_path", ["sheet_path", "run_folder"])
    return _write_stats_report(spark, stats, sheets, out_dir, barcode_limit, finish)


def _per_run(df: DataFrame, name: str, sort_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Fold rows into one ordered array per run (bounded by the run's lanes and samples)."""
    entry = F.struct(*[F.col(c) for c in sort_cols + value_cols])
    return df.groupBy("RunId").agg(F.array_sort(F.collect_list(entry)).alias(name))


def stats_run_documents(
    spark: SparkSession,
    stats_table: DataFrame,
    sheets_table: DataFrame,
    out_dir: str,
    samplesheet_tag: str = "samplesheet",
    barcode_limit: int = 20,
) -> DataFrame:
    """One JSON document per run with nine payloads; runs that already have one under the same tag are skipped.

    Documents are appended to ``out_dir`` clustered by ``run_name``; an
    existing document is never rewritten.  Returns (run_name, samplesheet_tag, document).
    """
    f = StatsFrames(stats_table, sheets_table)
    # Most payloads come from these two tables, which are computed once.
    parts = new_output_dir(spark, "run_document_parts")
    _write(f.lane_summary, f"{parts}/lanes")
    lanes = spark.read.parquet(f"{parts}/lanes")
    _write(proj.join_project(st.sample_summary(f.samples, lanes), f.projects), f"{parts}/samples")
    joined = spark.read.parquet(f"{parts}/samples").na.fill(0).na.fill("0")
    reads = proj.project_reads(joined)
    flow = _per_run(st.flowcell_clusters(lanes), "flowcell_cluster_plot", ["Lane"],
                    ["Label", "Half_raw", "Total_cluster_pf", "Total_yield"])
    ptable = _per_run(proj.project_count(joined), "project_summary_table", ["Lane", "Sample_Project"],
                      ["Sample_count"])
    pplot = _per_run(proj.project_undetermined(reads, lanes), "project_summary_plot",
                     ["Lane", "Sample_Project"], ["Reads"])
    stable = _per_run(proj.export_lane_table_db(proj.export_lane_table(joined)), "sample_table", ["Lane"],
                      ["table"])
    splot = _per_run(proj.sample_distribution(joined), "sample_plot", ["Lane", "Sample_Project"],
                     ["samples", "reads"])
    topn = f.unknown_topn(barcode_limit)
    utable = _per_run(st.unknown_topn_rc(topn), "undetermined_table", ["Lane", "Rank"],
                      ["Barcode", "Reads", "Barcode_I1_RC", "Barcode_I2_RC"])
    uplot = _per_run(st.chart_unknown(topn), "undetermined_plot", ["Lane"], ["labels", "reads"])
    runs = f.stats.select("RunId").distinct()
    docs = runs
    for part in (flow, ptable, pplot, stable, splot, utable, uplot):
        docs = docs.join(part, "RunId", "left")
    docs = docs.select(
        F.col("RunId").alias("run_name"),
        F.lit(samplesheet_tag).alias("samplesheet_tag"),
        F.to_json(
            F.struct(
                F.col("RunId").alias("run_name"),
                F.lit(samplesheet_tag).alias("samplesheet_tag"),
                "flowcell_cluster_plot", "project_summary_table", "project_summary_plot",
                "sample_table", "sample_plot", "undetermined_table", "undetermined_plot",
            )
        ).alias("document"),
    )
    try:
        existing = spark.read.parquet(out_dir).select("run_name", "samplesheet_tag").distinct()
        new_docs = docs.join(existing, ["run_name", "samplesheet_tag"], "left_anti")
    except Exception as exc:  # no documents written yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        new_docs = docs
    # Appended files clustered by run; a document is never written again.
    new_docs.repartitionByRange("run_name").sortWithinPartitions("run_name").write.mode("append").parquet(out_dir)
    return spark.read.parquet(out_dir).select("run_name", "samplesheet_tag", "document")


def validate_sheets(spark: SparkSession, sheets: DataFrame, out_dir: str) -> DataFrame:
    """Check every sample sheet; returns the problems found.

    Writes them as ``problems``, the data rows of sheets without any as
    ``accepted_rows``, and the whole text of all others as ``held_back``.
    """
    rows = parse_sheets_v2(sheets)
    _write(sheet_problems(rows), f"{out_dir}/problems")
    problems = spark.read.parquet(f"{out_dir}/problems")
    bad = problems.select("sheet_path").distinct()
    _write(sheet_columns(rows).join(bad, "sheet_path", "left_anti"), f"{out_dir}/accepted_rows", ["sheet_path"], ("row_no",))
    _write(sheets.join(bad, "sheet_path", "left_semi"), f"{out_dir}/held_back")
    return problems


def write_sheets(spark: SparkSession, sheets: DataFrame, out_dir: str) -> DataFrame:
    """Write changed sample sheets below the new folder ``out_dir`` and return them; the original files stay as they are.

    ``texts`` has one text file per sheet, in a folder named for the sheet's
    path; a text file always ends with a line break.  ``sheets`` is the same as a table.
    """
    sheets.write.parquet(f"{out_dir}/sheets")
    written = spark.read.parquet(f"{out_dir}/sheets")
    lines = written.select("sheet_path", F.regexp_replace("content", r"\n\z", "").alias("value"))
    lines.repartition("sheet_path").write.partitionBy("sheet_path").text(f"{out_dir}/texts")
    return written


def bclconvert_report(
    spark: SparkSession,
    frames: ReportFrames,
    out_dir: str,
    hop_threshold: float = 0.05,
    low_reads_cut: int = 500,
) -> DataFrame:
    """Run the newer-software report job over every output folder; returns the known-sample table.

    Fails when a folder of the demultiplexing report has no sample sheet or
    no index summary.  Folders without index-hopping rows get an empty
    hopping table.  Writes ``known_samples`` (by lane, project and falling reads),
    ``flowcell_reads``, ``project_reads``, ``project_count``, ``low_reads``,
    ``sample_distribution``, ``undetermined_table`` (by lane and falling reads),
    ``undetermined_chart``, ``index_hopping``, ``hop_matrix``, ``hop_chart``
    and ``min_hamming`` below ``out_dir``.
    """
    for df, spec, what in (
        (frames.demux, DEMUX_STATS_COLUMNS, "demultiplexing report"),
        (frames.quality, QUALITY_METRICS_COLUMNS, "quality report"),
        (frames.unknown, TOP_UNKNOWN_COLUMNS, "unknown-barcode report"),
        (frames.hopping, INDEX_HOPPING_COLUMNS, "index-hopping report"),
    ):
        require_columns(df, [*spec, "run_folder"], what)
    folders = frames.demux.select("run_folder").distinct()
    no_sheet = folders.join(frames.sheets.select("run_folder"), "run_folder", "left_anti")
    _fail_on_missing(no_sheet, "folders without sample sheet", "run_folder")
    no_summary = folders.join(frames.summaries.select("run_folder"), "run_folder", "left_anti")
    _fail_on_missing(no_summary, "folders without index summary", "run_folder")

    _write(frames.merged, f"{out_dir}/known_samples", ["run_folder"], ("Lane", "Sample_Project", F.desc("Reads"), "SampleID"))
    merged = spark.read.parquet(f"{out_dir}/known_samples").select(*frames.merged.columns)
    _write(bcl.flowcell_reads(frames.blocks), f"{out_dir}/flowcell_reads")
    _write(bcl.bcl_project_reads(merged), f"{out_dir}/project_reads")
    _write(bcl.bcl_project_count(merged), f"{out_dir}/project_count")
    _write(bcl.flag_low_reads(merged, low_reads_cut), f"{out_dir}/low_reads")
    samples = proj.aligned_distribution(bcl.known_only(merged), ["run_folder", "Lane"], "SampleID", "Reads")
    _write(samples, f"{out_dir}/sample_distribution")
    _write(bcl.undetermined_table(frames.top_unknown()), f"{out_dir}/undetermined_table", ["run_folder"], ("Lane", "Rank"))
    top = spark.read.parquet(f"{out_dir}/undetermined_table")
    _write(bcl.chart_undetermined_index(top), f"{out_dir}/undetermined_chart")
    hopped = bcl.index_hopping(frames.hopping, hop_threshold)
    _write(hopped, f"{out_dir}/index_hopping")
    hops = bcl.hop_matrix(spark.read.parquet(f"{out_dir}/index_hopping"))
    _write(hops, f"{out_dir}/hop_matrix")
    _write(bcl.hop_pivot(hops), f"{out_dir}/hop_chart")
    _write(ham.min_hamming(frames.sheet_rows), f"{out_dir}/min_hamming")
    return merged
