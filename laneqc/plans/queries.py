"""Named queries over a facility catalog folder.

Every function takes a session and the catalog root folder (holding
``<table>.parquet`` per input kind) and returns a lazy DataFrame over the
whole tables.  Jobs that write tables put their output below the session's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneqc.operators import bclconvert as bcl
from laneqc.operators import facility as fac
from laneqc.operators import instruments, lane_versions, mismatches
from laneqc.operators import projects as proj
from laneqc.operators import sheet_corrections
from laneqc.operators import stats as st
from laneqc.operators import undetermined
from laneqc.functions.sequence import dual_barcode, reverse_complement
from laneqc.plans import reports
from laneqc.plans.frames import ReportFrames, StatsFrames
from laneqc.session import job_dir, new_output_dir, session_with
from laneqc.sources.samplesheet import header_check, parse_sheets_v1, parse_sheets_v2, sheet_columns
from laneqc.sources.tables import Catalog
from laneqc.sources.text_reports import check_manifest_paths, manifest_lines

CONTROL_SAMPLE = "CTRL_SPIKE"


# Fields of the statistics documents that the lane, sample-summary and unknown-barcode frames use;
# per-read numbers, trimmed bases, the undetermined block and read layouts are never read for them.
SUMMARY_FIELDS = [
    "file_path", "run_folder", "RunId", "UnknownBarcodes",
    "ConversionResults.LaneNumber", "ConversionResults.TotalClustersRaw", "ConversionResults.TotalClustersPF",
    "ConversionResults.Yield", "ConversionResults.DemuxResults.SampleId", "ConversionResults.DemuxResults.SampleName",
    "ConversionResults.DemuxResults.IndexMetrics", "ConversionResults.DemuxResults.NumberReads",
    "ConversionResults.DemuxResults.Yield", "ConversionResults.DemuxResults.ReadMetrics.YieldQ30",
    "ConversionResults.DemuxResults.ReadMetrics.QualityScoreSum",
]


def _stats(spark: SparkSession, root: str, with_sheets: bool = False) -> StatsFrames:
    cat = Catalog(spark, root)
    return StatsFrames(cat.stats_files(SUMMARY_FIELDS), cat.sample_sheets() if with_sheets else None)


def _reports(spark: SparkSession, root: str) -> ReportFrames:
    cat = Catalog(spark, root)
    return ReportFrames(
        demux=cat.demux_stats(),
        quality=cat.quality_metrics(),
        unknown=cat.top_unknown_barcodes(),
        hopping=cat.index_hopping_counts(),
        sheets=cat.sample_sheets(),
        summaries=cat.index_summary(),
    )


# ---- older software generation: statistics documents ----

def extract_lanes(spark: SparkSession, root: str) -> DataFrame:
    """One row per lane element of every statistics file, with its three totals."""
    lane_fields = [f"ConversionResults.{field}" for field in st.LANE_FIELDS]
    return st.extract_lanes(Catalog(spark, root).stats_files(["file_path", "RunId", *lane_fields]))


def lane_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and lane: raw clusters, PF clusters and yield summed over the run's files."""
    return _stats(spark, root).lane_summary


def extract_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample element of each lane with index, mismatch counts and read-level sums."""
    return st.extract_samples(Catalog(spark, root).stats_files(SUMMARY_FIELDS))


def read_metrics_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per run, lane and sample: read-level yield, Q30 yield, quality sum and trimmed bases."""
    stats = Catalog(spark, root).stats_files([
        "file_path", "RunId", "ConversionResults.LaneNumber", "ConversionResults.DemuxResults.SampleId",
        "ConversionResults.DemuxResults.ReadMetrics",
    ])
    return st.read_metrics_sum(stats)


def sample_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run, lane and sample: reads, lane share, perfect-index rate, yield, Q30 share, mean quality."""
    return _stats(spark, root).summary


def sample_summary_formatted(spark: SparkSession, root: str) -> DataFrame:
    """The sample summary as report text (thousands separators, two decimals, '' for null)."""
    return proj.format_summary(_stats(spark, root).summary)


def parse_number(spark: SparkSession, root: str) -> DataFrame:
    """Read counts printed in the report, parsed back to integers."""
    return proj.parse_formatted_counts(proj.format_summary(_stats(spark, root).summary))


def extract_unknown(spark: SparkSession, root: str) -> DataFrame:
    """One row per unknown barcode of each lane of each statistics file."""
    return _stats(spark, root).unknown


def unknown_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per run, lane and unknown barcode: reads summed over the run's files."""
    return _stats(spark, root).unknown_sum


def unknown_topn(spark: SparkSession, root: str) -> DataFrame:
    """Per run and lane, the 20 unknown barcodes with most reads."""
    return _stats(spark, root).unknown_topn(20)


def unknown_topn_rc(spark: SparkSession, root: str) -> DataFrame:
    """Undetermined table: top 20 unknown barcodes per lane with single-side reverse complements."""
    return st.unknown_topn_rc(_stats(spark, root).unknown_topn(20))


def chart_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Undetermined chart: top-20 barcode labels and reads per lane as ordered lists."""
    return st.chart_unknown(_stats(spark, root).unknown_topn(20))


def flowcell_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Flowcell chart rows per run and lane: label, half raw clusters, PF clusters, yield."""
    return st.flowcell_clusters(_stats(spark, root).lane_summary)


def lane_undetermined(spark: SparkSession, root: str) -> DataFrame:
    """Per run and lane: PF clusters, undetermined reads and their share."""
    return st.lane_undetermined(Catalog(spark, root).stats_files())


def lane_read_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per run, lane and read number: yield, Q30 share and mean quality over all samples."""
    stats = Catalog(spark, root).stats_files([
        "file_path", "RunId", "ConversionResults.LaneNumber", "ConversionResults.DemuxResults.ReadMetrics",
    ])
    return st.lane_read_quality(stats)


def size_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Chart size class per run from the largest sample count of any lane."""
    return st.size_bucket(_stats(spark, root).summary)


def join_project(spark: SparkSession, root: str) -> DataFrame:
    """Sample summary rows with the project(s) the run's sample sheets give each sample."""
    return _stats(spark, root, True).joined


def project_count(spark: SparkSession, root: str) -> DataFrame:
    """Project table: samples per run, lane and project."""
    return proj.project_count(_stats(spark, root, True).joined)


def project_reads(spark: SparkSession, root: str) -> DataFrame:
    """Reads per run, lane and project."""
    return _stats(spark, root, True).project_reads


def project_undetermined(spark: SparkSession, root: str) -> DataFrame:
    """Project reads per lane plus the undetermined remainder of PF clusters."""
    f = _stats(spark, root, True)
    return proj.project_undetermined(f.project_reads, f.lane_summary)


def project_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Project chart data: one row per run and lane with a project-to-reads map."""
    return proj.project_pivot(_stats(spark, root, True).project_reads)


def sample_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Sample distribution chart: reads per sample per lane and project, aligned to the lane's samples."""
    return proj.sample_distribution(_stats(spark, root, True).joined)


def export_lane_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-lane report table: header row and formatted sample rows."""
    return proj.export_lane_table(_stats(spark, root, True).joined)


def export_lane_table_db(spark: SparkSession, root: str) -> DataFrame:
    """Per-lane sample table as a typed table object (JSON) for the run document."""
    return proj.export_lane_table_db(proj.export_lane_table(_stats(spark, root, True).joined))


def stats_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Legacy report job for every pair of manifests: writes all report tables, returns the sample tables by batch."""
    cat = Catalog(spark, root)
    return reports.stats_reports(
        spark, cat.manifests(), cat.stats_files(SUMMARY_FIELDS), cat.sample_sheets(), new_output_dir(spark, "stats_report")
    )


def stats_run_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per run with the nine report payloads."""
    cat = Catalog(spark, root)
    return reports.stats_run_documents(
        spark, cat.stats_files(SUMMARY_FIELDS), cat.sample_sheets(), job_dir(spark, "run_documents", root)
    )


def incremental_run_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming lane totals over the statistics table read as a stream of arriving files."""
    from laneqc.streaming.lane_totals import read_current, start_lane_totals, stats_stream

    cat = Catalog(spark, root)
    schema = cat.stats_files().schema
    out = job_dir(spark, "incremental_lane_totals", root)
    # As a pattern the path may name one file or a folder of part files.
    stream = stats_stream(spark, f"{cat.root}/{{stats_files.parquet}}", schema)
    query = start_lane_totals(stream, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    current = read_current(spark, f"{out}/table")
    if current is None:
        return spark.createDataFrame([], "RunId string, Lane int, Total_cluster_raw bigint, "
                                         "Total_cluster_pf bigint, Total_yield bigint")
    return current


# ---- text inputs ----

def scan_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest lines with a flag telling whether each listed file exists."""
    cat = Catalog(spark, root)
    known = cat.stats_files().select(F.col("file_path").alias("path")).unionByName(
        cat.sample_sheets().select(F.col("sheet_path").alias("path"))
    )
    return check_manifest_paths(manifest_lines(cat.manifests()), known)


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Data-section header check of every sample sheet."""
    return header_check(Catalog(spark, root).sample_sheets())


def samplesheet_v1(spark: SparkSession, root: str) -> DataFrame:
    """Sample sheet rows by the legacy reading (after [Data] to end of file)."""
    return sheet_columns(parse_sheets_v1(Catalog(spark, root).sample_sheets()))


def samplesheet_v2(spark: SparkSession, root: str) -> DataFrame:
    """Sample sheet rows by the section rules of both software generations."""
    return sheet_columns(parse_sheets_v2(Catalog(spark, root).sample_sheets()))


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of all sheets unioned by column name; absent columns null."""
    return sheet_columns(parse_sheets_v2(Catalog(spark, root).sample_sheets()))


def reverse_complement_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Reverse complement of each sheet row's index and second index."""
    rows = parse_sheets_v2(Catalog(spark, root).sample_sheets())
    return rows.select(
        "sheet_path", "row_no", "index", reverse_complement("index").alias("index_rc"),
        "index2", reverse_complement("index2").alias("index2_rc"),
    )


def index_summary_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Per-lane total and PF reads parsed from index-summary text."""
    return _reports(spark, root).blocks


def flowcell_reads(spark: SparkSession, root: str) -> DataFrame:
    """Flowcell chart rows of newer runs: label, total reads, PF reads."""
    return bcl.flowcell_reads(_reports(spark, root).blocks)


def sample_project_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Samples listed under more than one project in a folder's sheets."""
    return fac.sample_project_conflicts(parse_sheets_v2(Catalog(spark, root).sample_sheets()))


# ---- newer software generation: CSV reports ----

def demux_stats_combined(spark: SparkSession, root: str) -> DataFrame:
    """Demultiplexing rows combined per folder, lane, sample and index."""
    return _reports(spark, root).demux_combined


def quality_metrics_combined(spark: SparkSession, root: str) -> DataFrame:
    """Quality rows combined per folder, lane, sample, index pair and read."""
    return _reports(spark, root).quality_combined


def index_label(spark: SparkSession, root: str) -> DataFrame:
    """Distinct quality rows with their combined 'i7-i5' label.

    The columns ``index`` and ``Index`` differ in case only, and Spark writes
    such a table only from a session that tells them apart.
    """
    return bcl.index_labels(Catalog(session_with(spark, {"spark.sql.caseSensitive": "true"}), root).quality_metrics())


def quality_by_sample(spark: SparkSession, root: str) -> DataFrame:
    """Per folder, lane, sample and index label: yield and quality of the non-index reads."""
    return _reports(spark, root).quality_sample


def join_quality(spark: SparkSession, root: str) -> DataFrame:
    """Combined demultiplexing rows with their sample's yield and quality."""
    return _reports(spark, root).joined_quality


def merge_known_samples(spark: SparkSession, root: str) -> DataFrame:
    """Known-sample table with name and project from the folder's sample sheet."""
    return _reports(spark, root).merged


def flag_low_reads(spark: SparkSession, root: str) -> DataFrame:
    """Known-sample rows flagged when reads are at or below 500."""
    return bcl.flag_low_reads(_reports(spark, root).merged, 500)


def bcl_project_reads(spark: SparkSession, root: str) -> DataFrame:
    """Reads per folder, lane and project (no undetermined bar)."""
    return bcl.bcl_project_reads(_reports(spark, root).merged)


def bcl_project_count(spark: SparkSession, root: str) -> DataFrame:
    """Samples per folder, lane and project."""
    return bcl.bcl_project_count(_reports(spark, root).merged)


def project_count_no_lane(spark: SparkSession, root: str) -> DataFrame:
    """Samples per folder and project, lanes not distinguished."""
    return bcl.project_count_no_lane(_reports(spark, root).merged)


def chart_sample_dist(spark: SparkSession, root: str) -> DataFrame:
    """Sample distribution chart of newer runs per folder, lane and project."""
    rows = bcl.known_only(_reports(spark, root).merged)
    return proj.aligned_distribution(rows, ["run_folder", "Lane"], "SampleID", "Reads")


def sample_distribution_no_lane(spark: SparkSession, root: str) -> DataFrame:
    """Sample distribution chart of newer runs with all lanes taken as lane 1."""
    rows = bcl.known_only(_reports(spark, root).merged)
    dist = proj.aligned_distribution(rows, ["run_folder"], "SampleID", "Reads")
    return dist.select("run_folder", F.lit(1).alias("Lane"), "Sample_Project", "samples", "reads")


def top_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Per folder the 200 unknown barcode pairs with most reads over all lanes."""
    return _reports(spark, root).top_unknown(200)


def undetermined_table(spark: SparkSession, root: str) -> DataFrame:
    """Top unknown barcodes per folder with reverse complements and mixed forms."""
    return bcl.undetermined_table(_reports(spark, root).top_unknown(200))


def chart_undetermined_index(spark: SparkSession, root: str) -> DataFrame:
    """Undetermined chart of newer runs: top labels and reads per folder and lane."""
    return bcl.chart_undetermined_index(_reports(spark, root).top_unknown(200))


def index_hopping(spark: SparkSession, root: str) -> DataFrame:
    """Hopped index pairs above 0.05 percent of hopped reads."""
    return _reports(spark, root).hopped


def lane_read_quality_bcl(spark: SparkSession, root: str) -> DataFrame:
    """Per folder, lane and read of newer runs: yield, Q30 share and mean quality."""
    return bcl.lane_read_quality_bcl(Catalog(spark, root).quality_metrics())


def hopping_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per folder and lane: expected-pair reads, hopped-pair reads and the hopped share."""
    return bcl.hopping_rate(Catalog(spark, root).index_hopping_counts())


def hop_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Hopped reads per folder, lane and index label."""
    return _reports(spark, root).hop_matrix


def hop_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Hop chart: folder's label union and a zero-filled reads vector per lane."""
    return bcl.hop_pivot(_reports(spark, root).hop_matrix)


def bclconvert_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Newer-software report job over every folder: writes all tables, returns known samples."""
    return reports.bclconvert_report(spark, _reports(spark, root), new_output_dir(spark, "bclconvert_report"))


# ---- facility-wide ----

def _run_sheet_samples(f: StatsFrames) -> DataFrame:
    """(RunId, Sample_ID) of every sheet row with an id, for the runs whose files share the sheet's folder."""
    rows = f.sheet_rows.filter(F.col("Sample_ID").isNotNull() & (F.col("Sample_ID") != ""))
    folders = f.run_folders.select("RunId", "run_folder").distinct()
    return rows.select("run_folder", "Sample_ID").join(folders, "run_folder").select("RunId", "Sample_ID")


def sheet_stats_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per run, samples only in the statistics or only in the sheets."""
    f = _stats(spark, root, True)
    ids = Catalog(spark, root).stats_files([
        "file_path", "RunId", "ConversionResults.LaneNumber", "ConversionResults.DemuxResults.SampleId",
    ])
    stats_side = st.sample_elements(ids).select("RunId", F.col("d.SampleId").alias("Sample_ID"))
    return fac.sheet_stats_reconciliation(stats_side.filter(F.col("Sample_ID").isNotNull()), _run_sheet_samples(f))


def index_orientation_check(spark: SparkSession, root: str) -> DataFrame:
    """Unknown barcodes equal to a sample's index pair with one side reverse complemented."""
    cat = Catalog(spark, root)
    samples = st.sample_indexes(cat.stats_files([
        "file_path", "RunId", "ConversionResults.LaneNumber", "ConversionResults.DemuxResults.SampleId",
        "ConversionResults.DemuxResults.IndexMetrics.IndexSequence",
    ]))
    return fac.index_orientation_check(samples, st.unknown_sum(st.extract_unknown(cat.stats_files())))


def _indexes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Unknown barcodes and sample indexes of every folder and lane, over both software generations."""
    cat = Catalog(spark, root)
    stats = cat.stats_files([
        "file_path", "run_folder", "UnknownBarcodes", "ConversionResults.LaneNumber",
        "ConversionResults.DemuxResults.SampleId", "ConversionResults.DemuxResults.IndexMetrics.IndexSequence",
    ])
    return undetermined.unknown_barcodes(stats, cat.top_unknown_barcodes()), undetermined.listed_indexes(stats, cat.demux_stats())


def undetermined_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Per folder and lane, unknown barcodes and reads by their cause: reversed, swapped or misplaced indexes, no signal."""
    return undetermined.undetermined_diagnosis(*_indexes(spark, root))


def mismatch_setting_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per folder, lane and mismatch setting: unknown reads gained, reads left ambiguous, indexes that would collide."""
    return mismatches.mismatch_setting_gain(*_indexes(spark, root))


def corrected_sample_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Sample sheets with reversed or swapped indexes put right; also writes each one as a text file."""
    cat = Catalog(spark, root)
    stats = cat.stats_files([
        "file_path", "run_folder", "file_mtime", "RunId", *(f"ConversionResults.{field}" for field in st.LANE_FIELDS),
        "ConversionResults.DemuxResults.SampleId", "ConversionResults.DemuxResults.NumberReads",
        "ConversionResults.DemuxResults.IndexMetrics.IndexSequence",
    ])
    corrections = sheet_corrections.index_corrections(
        sheet_corrections.index_reads(stats, cat.demux_stats()), _indexes(spark, root)[0])
    sheets = sheet_corrections.corrected_sheets(
        cat.sample_sheets(), corrections, lane_versions.lane_folders(stats, cat.demux_stats()))
    return reports.write_sheets(spark, sheets, new_output_dir(spark, "corrected_sheets"))


def samplesheet_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems of every sample sheet; writes the rows of sound sheets and sets the others aside."""
    return reports.validate_sheets(spark, Catalog(spark, root).sample_sheets(), new_output_dir(spark, "sheet_validation"))


def project_cross_talk(spark: SparkSession, root: str) -> DataFrame:
    """Reads that index hopping may have carried between projects, per folder and lane."""
    f = _reports(spark, root)
    return bcl.project_cross_talk(f.hopping, proj.sample_projects(f.sheet_rows))


def _lane_versions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The folders that hold each lane, and the reads of each folder's samples."""
    cat = Catalog(spark, root)
    stats = cat.stats_files([
        "file_path", "run_folder", "file_mtime", "RunId", *(f"ConversionResults.{field}" for field in st.LANE_FIELDS),
        "ConversionResults.DemuxResults.SampleId", "ConversionResults.DemuxResults.NumberReads",
        "ConversionResults.Undetermined.NumberReads",
    ])
    return lane_versions.lane_folders(stats, cat.demux_stats()), lane_versions.lane_samples(stats, cat.demux_stats())


def redemux_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Reads per sample before and after a lane was demultiplexed again."""
    return lane_versions.redemux_comparison(*_lane_versions(spark, root))


def project_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per project over the facility: runs, samples, reads and samples with few reads, each lane counted once."""
    sheet_rows = parse_sheets_v2(Catalog(spark, root).sample_sheets())
    return lane_versions.project_delivery(*_lane_versions(spark, root), proj.sample_projects(sheet_rows))


def run_carryover(spark: SparkSession, root: str) -> DataFrame:
    """Per run, unknown reads whose barcodes were sample indexes of the run before on the same instrument."""
    return instruments.run_carryover(_lane_versions(spark, root)[0], *_indexes(spark, root))


def instrument_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each run's Q30 share against the runs before it on the same instrument."""
    cat = Catalog(spark, root)
    stats = cat.stats_files([
        "file_path", "RunId", "ConversionResults.LaneNumber", "ConversionResults.DemuxResults.SampleId",
        "ConversionResults.DemuxResults.Yield", "ConversionResults.DemuxResults.ReadMetrics.YieldQ30",
    ])
    return instruments.instrument_drift(instruments.run_quality(stats, cat.quality_metrics()))


def report_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per output folder, the report inputs that are missing or the time at which it became ready.

    Reads the input tables as streams and continues where an earlier run stopped.
    """
    from laneqc.streaming import readiness
    from laneqc.streaming.lane_totals import stats_stream

    cat = Catalog(spark, root)
    folder = job_dir(spark, "report_readiness", root)
    schema = "run_folder string, file_mtime timestamp"
    streams = {name: stats_stream(spark, f"{cat.root}/{{{name}.parquet}}", schema) for name in readiness.INPUTS}
    readiness.start_watching(streams, folder).awaitTermination()
    current = readiness.current_readiness(spark, folder)
    if current is None:
        return spark.createDataFrame([], "run_folder string, Software string, Missing array<string>, Ready_at timestamp")
    return current


def unknown_barcode_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Unknown barcodes seen in two or more runs, with run count and reads."""
    cat = Catalog(spark, root)
    older = st.unknown_sum(st.extract_unknown(cat.stats_files())).select(
        "Barcode", F.col("RunId").alias("run"), "Reads"
    )
    newer = cat.top_unknown_barcodes().dropDuplicates().select(
        dual_barcode("index", "index2").alias("Barcode"),
        fac.run_of_folder("run_folder").alias("run"),
        F.col("NumReads").alias("Reads"),
    )
    return fac.unknown_barcode_recurrence(older.unionByName(newer), 2)


def sample_history(spark: SparkSession, root: str) -> DataFrame:
    """Per sample id over the facility: runs, lanes and total reads."""
    older = _stats(spark, root).summary.select(
        "Sample_ID", F.col("RunId").alias("run"), F.lit("").alias("place"), "Lane",
        F.col("PF_clusters").alias("Reads"),
    )
    newer = _reports(spark, root).demux_combined.filter(F.col("SampleID") != bcl.UNDETERMINED).select(
        F.col("SampleID").alias("Sample_ID"), fac.run_of_folder("run_folder").alias("run"),
        F.col("run_folder").alias("place"), "Lane", "Reads",
    )
    return fac.sample_history(older.unionByName(newer))


def control_spike_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reads and lane share of the spike-in control per run and lane."""
    older = fac.control_trend_stats(_stats(spark, root).summary, CONTROL_SAMPLE)
    newer = fac.control_trend_bcl(_reports(spark, root).demux_combined, CONTROL_SAMPLE)
    return older.unionByName(newer)


def pooling_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per run and lane: spread of reads over the pooled samples (control left out)."""
    return fac.pooling_balance(_stats(spark, root).summary, CONTROL_SAMPLE)


def instrument_monthly_qc(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and month: runs, PF clusters and Q30 share of older runs."""
    cat = Catalog(spark, root)
    lanes = st.lane_summary(st.numbered_lanes(cat.stats_files()))
    samples = st.sample_yields(cat.stats_files([
        "file_path", "RunId", "ConversionResults.LaneNumber", "ConversionResults.DemuxResults.SampleId",
        "ConversionResults.DemuxResults.Yield", "ConversionResults.DemuxResults.ReadMetrics.YieldQ30",
    ]))
    return fac.instrument_monthly_qc(lanes, samples)


def run_qc_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per output folder of either generation: lanes, samples, PF reads, undetermined share."""
    cat = Catalog(spark, root)
    older = fac.run_overview_stats(cat.stats_files([
        "run_folder", "ConversionResults.LaneNumber", "ConversionResults.TotalClustersPF",
        "ConversionResults.Undetermined.NumberReads", "ConversionResults.DemuxResults.SampleId",
    ]))
    newer = fac.run_overview_bcl(_reports(spark, root).demux_combined)
    return fac.with_undetermined_share(older.unionByName(newer))


def unknown_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Unknown barcodes holding at least 0.1 percent of all unknown reads."""
    return fac.heavy_hitters(_stats(spark, root).unknown, 0.001)


def distinct_unknown_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per run, an estimate of the number of distinct unknown barcodes."""
    return fac.distinct_unknown_approx(_stats(spark, root).unknown)
