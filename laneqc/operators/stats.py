"""Operators over statistics documents (older software generation).

Flattening uses generators on the nested arrays (``posexplode``), never a
join: a sample is only ever paired with its own lane element.  Sums over a
sample's reads use ``aggregate`` on the array in place, so no explode and no
shuffle is needed for them.  Aggregations are hash aggregates with partial
(map-side) combine, keyed by ``RunId`` plus ``Lane`` so that the handful of
lane numbers never concentrates the facility into a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneqc.functions.numbers import percent, ratio, sum0
from laneqc.functions.sequence import barcode_i1_rc, barcode_i2_rc


def _read_sum(field: str) -> F.Column:
    return F.coalesce(
        F.expr(f"aggregate(d.ReadMetrics, CAST(0 AS BIGINT), (a, r) -> a + coalesce(r.{field}, CAST(0 AS BIGINT)))"),
        F.lit(0).cast("bigint"),
    )


LANE_FIELDS = ("LaneNumber", "TotalClustersRaw", "TotalClustersPF", "Yield")


def _lane_arrays(*fields: str) -> F.Column:
    """The named fields of every ConversionResults element, zipped back into one array of structs.

    Each ``ConversionResults.<field>`` is a plain field array, which the
    Parquet scan prunes to: a lane query reads a few numbers per lane
    instead of the whole nested document with every sample's data.
    """
    return F.arrays_zip(*[F.col(f"ConversionResults.{f}").alias(f) for f in fields])


def _lane_columns() -> list[F.Column]:
    names = ("Lane", "Total_cluster_raw", "Total_cluster_pf", "Total_yield")
    return [F.col(f"c.{field}").alias(name) for field, name in zip(LANE_FIELDS, names, strict=True)]


def extract_lanes(stats: DataFrame) -> DataFrame:
    """One row per lane element of each file with its three totals, as given.

    Only a null element gives no row, so whole elements are looked at: give
    this a narrow read where no sample data is needed.
    """
    rows = stats.select("file_path", "RunId", F.explode("ConversionResults").alias("c"))
    return rows.where(F.col("c").isNotNull()).select("file_path", "RunId", *_lane_columns())


def numbered_lanes(stats: DataFrame, *columns: str) -> DataFrame:
    """The lane elements that have a lane number, with further ``columns`` of their file.

    Totals per lane need no others, and the scan reads four numbers per lane.
    """
    keys = ["file_path", "RunId", *columns]
    rows = stats.select(*keys, F.explode(_lane_arrays(*LANE_FIELDS)).alias("c"))
    return rows.where(F.col("c.LaneNumber").isNotNull()).select(*keys, *_lane_columns())


def lane_summary(lanes: DataFrame, run_keys=("RunId",)) -> DataFrame:
    """Per run and lane, the totals summed over all files and elements (nulls add 0)."""
    keys = [*run_keys, "Lane"]
    return (
        lanes.filter(F.col("Lane").isNotNull())
        .groupBy(*keys)
        .agg(
            sum0("Total_cluster_raw").alias("Total_cluster_raw"),
            sum0("Total_cluster_pf").alias("Total_cluster_pf"),
            sum0("Total_yield").alias("Total_yield"),
        )
    )


def sample_elements(stats: DataFrame) -> DataFrame:
    """One row per DemuxResults element inside its own lane element, with positions.

    Only the lane number and the sample array of each lane are read.
    """
    lanes = stats.select(
        "file_path", "RunId", F.posexplode(_lane_arrays("LaneNumber", "DemuxResults")).alias("lane_pos", "c")
    )
    return lanes.select(
        "file_path",
        "RunId",
        "lane_pos",
        F.col("c.LaneNumber").alias("Lane"),
        F.posexplode("c.DemuxResults").alias("sample_pos", "d"),
    ).filter(F.col("d").isNotNull())


def extract_samples(stats: DataFrame, with_positions: bool = False) -> DataFrame:
    """Flatten samples: index and mismatch counts of the first index entry, read-level sums.

    Samples with 0 reads or without index are kept (index fields null).
    """
    first_index = F.get(F.col("d.IndexMetrics"), 0)
    cols = [
        "file_path",
        "RunId",
        "Lane",
        F.col("d.SampleId").alias("Sample_ID"),
        F.col("d.SampleName").alias("Sample_Name"),
        first_index.getField("IndexSequence").alias("Index_seq"),
        F.col("d.NumberReads").alias("Num_reads"),
        first_index.getField("MismatchCounts").getItem("0").alias("Perfect_barcode"),
        first_index.getField("MismatchCounts").getItem("1").alias("One_mismatch"),
        F.col("d.Yield").alias("Yield"),
        _read_sum("YieldQ30").alias("Yield_q30"),
        _read_sum("QualityScoreSum").alias("Qual_score_sum"),
    ]
    if with_positions:
        cols += ["lane_pos", "sample_pos"]
    return sample_elements(stats).select(*cols)


def sample_indexes(stats: DataFrame) -> DataFrame:
    """Per sample element: RunId, Lane, Sample_ID and the first index sequence (null without index).

    Uses only the sample id and index sequences, so it runs on a narrow read.
    """
    return sample_elements(stats).select(
        "RunId", "Lane", F.col("d.SampleId").alias("Sample_ID"),
        F.get(F.col("d.IndexMetrics"), 0).getField("IndexSequence").alias("Index_seq"),
    )


def sample_yields(stats: DataFrame) -> DataFrame:
    """Per sample element: RunId, Lane, Sample_ID, Yield and the Q30 yield summed over its reads.

    Uses only the sample id, yield and read metrics of each sample, so it
    runs on a narrow read of the statistics table.
    """
    return sample_elements(stats).select(
        "RunId", "Lane", F.col("d.SampleId").alias("Sample_ID"), F.col("d.Yield").alias("Yield"),
        _read_sum("YieldQ30").alias("Yield_q30"),
    )


def read_metrics_sum(stats: DataFrame) -> DataFrame:
    """Per run, lane and sample: read-level yield, Q30 yield, quality sum and trimmed bases."""
    per_element = sample_elements(stats).select(
        "RunId",
        "Lane",
        F.col("d.SampleId").alias("Sample_ID"),
        _read_sum("Yield").alias("ry"),
        _read_sum("YieldQ30").alias("rq"),
        _read_sum("QualityScoreSum").alias("rs"),
        _read_sum("TrimmedBases").alias("rt"),
    )
    return (
        per_element.filter(F.col("Lane").isNotNull() & F.col("Sample_ID").isNotNull())
        .groupBy("RunId", "Lane", "Sample_ID")
        .agg(
            sum0("ry").alias("Read_yield"),
            sum0("rq").alias("Yield_q30"),
            sum0("rs").alias("Qual_score_sum"),
            sum0("rt").alias("Trimmed_bases"),
        )
    )


def sample_totals(samples: DataFrame) -> DataFrame:
    """Per run, lane and sample: first-seen name and index, summed counts.

    ``samples`` comes from ``extract_samples(..., with_positions=True)``; the
    first occurrence is the smallest (file_path, lane position, sample
    position), picked with ``min_by`` so that it aggregates partially.
    """
    order = F.struct("file_path", "lane_pos", "sample_pos")
    return (
        samples.filter(F.col("Lane").isNotNull() & F.col("Sample_ID").isNotNull())
        .groupBy("RunId", "Lane", "Sample_ID")
        .agg(
            F.min_by(F.struct("Sample_Name", "Index_seq"), order).alias("first"),
            sum0("Num_reads").alias("PF_clusters"),
            sum0("Perfect_barcode").alias("P"),
            sum0("Yield").alias("Y"),
            sum0("Yield_q30").alias("Q"),
            sum0("Qual_score_sum").alias("S"),
        )
    )


def sample_summary(samples: DataFrame, lanes_summary: DataFrame) -> DataFrame:
    """Per run, lane and sample: reads, share of the lane, perfect-index rate, yield, Q30 share, mean quality.

    A zero denominator gives null.  The lane totals are one row per lane;
    the adaptive planner broadcasts them when they are small and falls back
    to a shuffle join when they are not.
    """
    totals = sample_totals(samples)
    lane_pf = lanes_summary.select("RunId", "Lane", "Total_cluster_pf")
    joined = totals.join(lane_pf, ["RunId", "Lane"], "left")
    return joined.select(
        "RunId",
        "Lane",
        "Sample_ID",
        F.col("first.Sample_Name").alias("Sample_Name"),
        F.col("first.Index_seq").alias("Index_seq"),
        "PF_clusters",
        percent("PF_clusters", "Total_cluster_pf").alias("Pct_of_lane"),
        percent("P", "PF_clusters").alias("Pct_perfect_barcode"),
        (F.col("Y") / F.lit(1e6)).alias("Yield_mbases"),
        percent("Q", "Y").alias("Pct_q30"),
        ratio("S", "Y").alias("Mean_quality"),
    )


def extract_unknown(stats: DataFrame) -> DataFrame:
    """One row per unknown-barcode map entry of each lane element: (Lane, Barcode, Reads)."""
    per_lane = stats.select("file_path", "RunId", F.explode("UnknownBarcodes").alias("u")).filter(
        F.col("u").isNotNull()
    )
    return per_lane.select(
        "file_path", "RunId", F.col("u.Lane").alias("Lane"), F.explode("u.Barcodes").alias("Barcode", "Reads")
    )


def extract_unknown_from_text(unknown_text: DataFrame) -> DataFrame:
    """Unknown-barcode rows when each lane's barcode map arrives as JSON object text.

    ``unknown_text`` has ``file_path``, ``RunId``, ``Lane`` and ``Barcodes``
    (text such as '{"ACGT+TTGA": 440}').  The text is parsed with a typed
    map, so ``Reads`` is numeric and later ranking sorts numbers, not text.
    """
    parsed = unknown_text.select(
        "file_path",
        "RunId",
        F.col("Lane").cast("int").alias("Lane"),
        F.from_json("Barcodes", "map<string,bigint>", {"mode": "FAILFAST"}).alias("m"),
    )
    return parsed.select("file_path", "RunId", "Lane", F.explode("m").alias("Barcode", "Reads"))


def unknown_sum(unknown: DataFrame) -> DataFrame:
    """Per run, lane and barcode, the reads summed over all files of the run."""
    return (
        unknown.filter(F.col("Lane").isNotNull())
        .groupBy("RunId", "Lane", "Barcode")
        .agg(sum0("Reads").alias("Reads"))
    )


def unknown_topn(unknown_sums: DataFrame, n: int = 20) -> DataFrame:
    """Per run and lane, the ``n`` barcodes with most reads, ranked (ties by barcode).

    ``row_number() <= n`` lets Catalyst insert a per-partition group limit
    before the shuffle, so a hot lane ships at most ``n`` rows per task.
    """
    w = Window.partitionBy("RunId", "Lane").orderBy(F.col("Reads").desc(), F.col("Barcode").asc())
    return (
        unknown_sums.withColumn("Rank", F.row_number().over(w))
        .filter(F.col("Rank") <= n)
        .select("RunId", "Lane", F.col("Rank").cast("int").alias("Rank"), "Barcode", "Reads")
    )


def unknown_topn_rc(topn: DataFrame) -> DataFrame:
    """Top unknown barcodes with both single-side reverse-complement forms."""
    return topn.select(
        "RunId", "Lane", "Rank", "Barcode", "Reads",
        barcode_i1_rc("Barcode").alias("Barcode_I1_RC"),
        barcode_i2_rc("Barcode").alias("Barcode_I2_RC"),
    )


def chart_unknown(topn: DataFrame) -> DataFrame:
    """Per run and lane, barcode labels and reads of the top list as ordered arrays.

    The list per lane is bounded by the top-N size.
    """
    grouped = topn.groupBy("RunId", "Lane").agg(
        F.array_sort(F.collect_list(F.struct("Rank", "Barcode", "Reads"))).alias("t")
    )
    return grouped.select(
        "RunId", "Lane",
        F.expr("transform(t, x -> x.Barcode)").alias("labels"),
        F.expr("transform(t, x -> x.Reads)").alias("reads"),
    )


def flowcell_clusters(lanes_summary: DataFrame) -> DataFrame:
    """Flowcell chart rows: 'Lane n' label, half the raw clusters (truncated), PF clusters, yield."""
    return lanes_summary.select(
        "RunId",
        "Lane",
        F.concat(F.lit("Lane "), F.col("Lane").cast("string")).alias("Label"),
        F.expr("Total_cluster_raw div 2").cast("bigint").alias("Half_raw"),
        "Total_cluster_pf",
        "Total_yield",
    )


def size_bucket(summary: DataFrame) -> DataFrame:
    """Chart size class per run from the largest number of samples on any lane."""
    per_lane = summary.groupBy("RunId", "Lane").agg(F.count(F.lit(1)).alias("n"))
    per_run = per_lane.groupBy("RunId").agg(F.max("n").alias("Max_samples"))
    size = (
        F.when(F.col("Max_samples") < 25, 400)
        .when(F.col("Max_samples") < 50, 800)
        .when(F.col("Max_samples") < 96, 1000)
        .otherwise(1400)
    )
    return per_run.select("RunId", F.col("Max_samples").cast("bigint"), size.cast("int").alias("Size"))


def lane_undetermined(stats: DataFrame) -> DataFrame:
    """Per run and lane: PF clusters, undetermined reads and their share of the PF clusters.

    Sums over all statistics files of the run.  Only the lane number, the
    PF total and the undetermined read count of each lane are read.
    """
    lanes = stats.select(
        "RunId",
        F.explode(
            F.arrays_zip(
                F.col("ConversionResults.LaneNumber").alias("Lane"),
                F.col("ConversionResults.TotalClustersPF").alias("PF"),
                F.col("ConversionResults.Undetermined.NumberReads").alias("Und"),
            )
        ).alias("c"),
    ).filter(F.col("c.Lane").isNotNull())
    totals = lanes.groupBy("RunId", F.col("c.Lane").alias("Lane")).agg(
        sum0("c.PF").alias("Total_cluster_pf"), sum0("c.Und").alias("Undetermined_reads")
    )
    return totals.withColumn("Pct_undetermined", percent("Undetermined_reads", "Total_cluster_pf"))


def lane_read_quality(stats: DataFrame) -> DataFrame:
    """Per run, lane and read number: yield, Q30 share and mean quality over all samples' reads.

    A read that is worse than the others of its lane (a late-cycle quality
    drop on read 2, say) shows here before it shows per sample.  Read
    metrics of every sample of every file of the run are summed; partial
    aggregation leaves a handful of rows per task before the shuffle.
    """
    reads = sample_elements(stats).select("RunId", "Lane", F.explode("d.ReadMetrics").alias("r"))
    per_read = (
        reads.filter(F.col("Lane").isNotNull() & F.col("r.ReadNumber").isNotNull())
        .groupBy("RunId", "Lane", F.col("r.ReadNumber").alias("ReadNumber"))
        .agg(
            sum0("r.Yield").alias("Yield"),
            sum0("r.YieldQ30").alias("Yield_q30"),
            sum0("r.QualityScoreSum").alias("Qual_score_sum"),
        )
    )
    return per_read.select(
        "RunId", "Lane", "ReadNumber", "Yield", "Yield_q30",
        percent("Yield_q30", "Yield").alias("Pct_q30"),
        ratio("Qual_score_sum", "Yield").alias("Mean_quality"),
    )
