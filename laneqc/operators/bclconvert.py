"""Operators over the CSV reports of the newer software generation.

Inputs are the report rows of every output folder (``run_folder``).  A
folder loaded twice repeats its rows exactly, so every combiner first drops
exact repeats and then aggregates per folder, lane and sample keys.  The
output folder is always part of the key, so one folder's rows never meet
another's and a control sample present in every lane stays spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneqc.functions.numbers import sum0
from laneqc.functions.sequence import dual_barcode, index_label, reverse_complement

UNDETERMINED = "Undetermined"


SAMPLE_KEYS = ["run_folder", "Lane", "SampleID"]


def drop_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact repeated rows removed, with the rows hashed on ``keys``.

    ``keys`` is a part of the grouping keys of the aggregation that follows.
    One exchange then serves both steps: the repeat removal (whose keys, all
    columns, include ``keys``) and the aggregation (whose keys include them
    too), so the report is shuffled once instead of twice.  Copies of a
    folder loaded twice sit in different files, so removing repeats before
    the shuffle would save little.  The keys stay fine-grained (folder, lane
    and sample or barcode), so no single value gathers a large share.
    """
    return rows.repartition(*keys).dropDuplicates()


def demux_stats_combined(demux: DataFrame) -> DataFrame:
    """Per folder, lane, sample and index: summed read counts and plain means of the fractions."""
    clean = drop_repeats(demux, SAMPLE_KEYS).withColumn("Index", F.coalesce("IndexSequence", F.lit("")))
    return clean.groupBy("run_folder", "Lane", "SampleID", "Index").agg(
        sum0("NumReads").alias("Reads"),
        sum0("NumPerfectIndexReads").alias("Perfect_index_reads"),
        sum0("NumOneMismatchIndexReads").alias("One_mismatch_index_reads"),
        sum0("NumTwoMismatchIndexReads").alias("Two_mismatch_index_reads"),
        F.avg("PctReads").alias("Pct_reads"),
        F.avg("PctPerfectIndexReads").alias("Pct_perfect_index_reads"),
        F.avg("PctOneMismatchIndexReads").alias("Pct_one_mismatch_index_reads"),
        F.avg("PctTwoMismatchIndexReads").alias("Pct_two_mismatch_index_reads"),
    )


def quality_metrics_combined(quality: DataFrame) -> DataFrame:
    """Per folder, lane, sample, index pair and read: summed yields, plain means of quality ratios."""
    clean = (
        drop_repeats(quality, SAMPLE_KEYS)
        .filter(F.col("index").isNotNull())
        .withColumn("index2", F.coalesce("index2", F.lit("")))
    )
    return clean.groupBy("run_folder", "Lane", "SampleID", "index", "index2", "ReadNumber").agg(
        sum0("Yield").alias("Yield"),
        sum0("YieldQ30").alias("YieldQ30"),
        sum0("QualityScoreSum").alias("QualityScoreSum"),
        F.avg("MeanQualityScorePF").alias("Mean_quality_pf"),
        F.avg("PctQ30").alias("Pct_q30"),
    )


def index_labels(quality: DataFrame) -> DataFrame:
    """Distinct quality rows with their combined 'i7-i5' label."""
    rows = quality.select("run_folder", "Lane", "SampleID", "ReadNumber", "index", "index2").distinct()
    # Spark resolves names case-insensitively: add 'Index' by select, not withColumn, to keep 'index'.
    return rows.select("*", index_label("index", "index2").alias("Index"))


def quality_by_sample(quality: DataFrame) -> DataFrame:
    """Per folder, lane, sample and index label: yield and mean quality over non-index reads."""
    clean = (
        drop_repeats(quality, SAMPLE_KEYS)
        .filter(~F.col("ReadNumber").startswith("I") & F.col("index").isNotNull())
        .select("run_folder", "Lane", "SampleID", index_label("index", "index2").alias("label"),
                "Yield", "MeanQualityScorePF", "PctQ30")
    )
    return clean.groupBy("run_folder", "Lane", "SampleID", F.col("label").alias("Index")).agg(
        sum0("Yield").alias("Yield"),
        F.avg("MeanQualityScorePF").alias("Mean_quality_pf"),
        F.avg("PctQ30").alias("Pct_q30"),
    )


def join_quality(demux_combined: DataFrame, quality_sample: DataFrame) -> DataFrame:
    """Each combined demultiplexing row with its sample's yield and quality (null when none)."""
    keys = ["run_folder", "Lane", "SampleID", "Index"]
    return demux_combined.join(quality_sample, keys, "left").select(
        *keys, "Reads", "Pct_reads", "Pct_perfect_index_reads", "Yield", "Pct_q30", "Mean_quality_pf"
    )


def sheet_names(sheet_rows: DataFrame) -> DataFrame:
    """Distinct (run_folder, Sample_ID, Sample_Name, Sample_Project) of parsed sheet rows."""
    return sheet_rows.select("run_folder", "Sample_ID", "Sample_Name", "Sample_Project").distinct()


def merge_known_samples(joined_quality: DataFrame, names: DataFrame) -> DataFrame:
    """Known-sample table: figures plus name and project from the folder's sheet ('UNKNOWN' when absent)."""
    right = names.withColumnRenamed("Sample_ID", "SampleID")
    merged = joined_quality.join(right, ["run_folder", "SampleID"], "left")
    return merged.select(
        "run_folder",
        "Lane",
        F.coalesce("Sample_Project", F.lit("UNKNOWN")).alias("Sample_Project"),
        "SampleID",
        F.coalesce("Sample_Name", F.lit("UNKNOWN")).alias("Sample_Name"),
        "Index",
        "Reads",
        "Pct_reads",
        "Pct_perfect_index_reads",
        "Yield",
        "Pct_q30",
        "Mean_quality_pf",
    )


def known_only(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("SampleID") != UNDETERMINED)


def bcl_project_reads(merged: DataFrame) -> DataFrame:
    """Reads per folder, lane and project, without the undetermined bar."""
    return known_only(merged).groupBy("run_folder", "Lane", "Sample_Project").agg(sum0("Reads").alias("Reads"))


def bcl_project_count(merged: DataFrame) -> DataFrame:
    """Number of distinct samples per folder, lane and project."""
    return (
        known_only(merged)
        .select("run_folder", "Lane", "Sample_Project", "SampleID")
        .distinct()
        .groupBy("run_folder", "Lane", "Sample_Project")
        .agg(F.count(F.lit(1)).alias("Sample_count"))
    )


def project_count_no_lane(merged: DataFrame) -> DataFrame:
    """Number of distinct samples per folder and project, lanes not distinguished."""
    return (
        merged.select("run_folder", "Sample_Project", "SampleID")
        .distinct()
        .groupBy("run_folder", "Sample_Project")
        .agg(F.count(F.lit(1)).alias("Sample_count"))
    )


def flag_low_reads(merged: DataFrame, cut: int = 500) -> DataFrame:
    """Mark rows whose read count is at or below ``cut`` (null reads give null)."""
    return merged.select(
        "run_folder", "Lane", "SampleID", "Index", "Reads", (F.col("Reads") <= F.lit(cut)).alias("Low_reads")
    )


def top_unknown(unknown: DataFrame, n: int = 200) -> DataFrame:
    """Per folder, the ``n`` unknown barcode pairs with most reads over all lanes.

    Rows are combined per (folder, lane, index, index2) first, then ranked
    with ``row_number() <= n``; Catalyst limits each partition to ``n`` rows
    per folder before the shuffle of the window.
    """
    clean = drop_repeats(unknown, ["run_folder", "Lane", "index"]).withColumn(
        "index2", F.coalesce("index2", F.lit(""))
    )
    combined = clean.groupBy("run_folder", "Lane", "index", "index2").agg(
        sum0("NumReads").alias("Reads"),
        F.avg("PctOfUnknownBarcodes").alias("Pct_of_unknown"),
        F.avg("PctOfAllReads").alias("Pct_of_all"),
    )
    w = Window.partitionBy("run_folder").orderBy(
        F.col("Reads").desc(), F.col("Lane").asc(), F.col("index").asc(), F.col("index2").asc()
    )
    return (
        combined.withColumn("Rank", F.row_number().over(w))
        .filter(F.col("Rank") <= n)
        .select(
            "run_folder", F.col("Rank").cast("int").alias("Rank"), "Lane", "index", "index2", "Reads",
            "Pct_of_unknown", "Pct_of_all",
        )
    )


def undetermined_table(top: DataFrame) -> DataFrame:
    """Top unknown barcodes with reverse complements of each index and both mixed forms."""
    single = F.col("index2") == ""
    i1, i2 = F.col("index"), F.col("index2")
    return top.select(
        "run_folder", "Rank", "Lane", "index", "index2", "Reads",
        reverse_complement("index").alias("index_RC"),
        reverse_complement("index2").alias("index2_RC"),
        dual_barcode("index", "index2").alias("Barcode"),
        F.when(single, reverse_complement(i1))
        .otherwise(F.concat(reverse_complement(i1), F.lit("+"), i2))
        .alias("Barcode_I1_RC"),
        F.when(single, F.lit("")).otherwise(F.concat(i1, F.lit("+"), reverse_complement(i2))).alias("Barcode_I2_RC"),
    )


def chart_undetermined_index(top: DataFrame) -> DataFrame:
    """Per folder and lane, the top unknown index labels and reads in rank order."""
    label = F.when(F.col("index2") == "", F.col("index")).otherwise(F.concat("index", F.lit("-"), "index2"))
    grouped = top.groupBy("run_folder", "Lane").agg(
        F.array_sort(F.collect_list(F.struct("Rank", label.alias("l"), "Reads"))).alias("t")
    )
    return grouped.select(
        "run_folder",
        "Lane",
        F.concat(F.lit("Undetermined - Lane "), F.col("Lane").cast("string")).alias("Title"),
        F.expr("transform(t, x -> x.l)").alias("labels"),
        F.expr("transform(t, x -> x.Reads)").alias("reads"),
    )


def index_hopping(hopping: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Hopped index pairs above ``threshold`` percent of hopped reads, combined per folder, lane, sample, pair."""
    clean = drop_repeats(hopping, ["run_folder", "Lane", "index"]).withColumn(
        "SampleID", F.coalesce("SampleID", F.lit("UNKNOWN"))
    )
    clean = clean.na.drop(how="any").filter(F.col("PctOfHoppedReads") > F.lit(threshold))
    return clean.groupBy("run_folder", "Lane", "SampleID", "index", "index2").agg(
        sum0("NumReads").alias("Reads"),
        F.avg("PctOfHoppedReads").alias("Pct_of_hopped"),
        F.avg("PctOfAllReads").alias("Pct_of_all"),
    )


def project_cross_talk(hopping: DataFrame, projects: DataFrame) -> DataFrame:
    """Hopped pairs and their reads by the projects that own the first and the second index.

    An index belongs to the projects of all samples that have an expected pair
    with it in the folder and lane, 'UNKNOWN' without any.  ``projects`` gives
    the projects of a folder's samples.  A pair counts once in each
    combination of its projects.
    """
    rows = hopping.dropDuplicates()
    expected = rows.where("SampleID IS NOT NULL").withColumnRenamed("SampleID", "Sample_ID")
    owned = expected.join(projects, ["run_folder", "Sample_ID"], "left").withColumn(
        "Sample_Project", F.coalesce("Sample_Project", F.lit("UNKNOWN")))
    pairs = rows.where("SampleID IS NULL AND (PctOfHoppedReads IS NULL OR PctOfHoppedReads > 0)")
    pairs = pairs.groupBy("run_folder", "Lane", "index", "index2").agg(sum0("NumReads").alias("Reads"))
    for side, name in (("index", "Project_i7"), ("index2", "Project_i5")):
        owners = owned.select("run_folder", "Lane", side, F.col("Sample_Project").alias(name)).distinct()
        pairs = pairs.join(owners, ["run_folder", "Lane", side], "left")
    unknown = [F.coalesce(c, F.lit("UNKNOWN")).alias(c) for c in ("Project_i7", "Project_i5")]
    return pairs.groupBy("run_folder", "Lane", *unknown).agg(F.count(F.lit(1)).alias("N_pairs"), sum0("Reads").alias("Reads"))


def hop_matrix(hopped: DataFrame) -> DataFrame:
    """Hopped reads per folder, lane and 'index-index2' label (long form)."""
    return (
        hopped.withColumn("Index", F.concat("index", F.lit("-"), "index2"))
        .groupBy("run_folder", "Lane", "Index")
        .agg(sum0("Reads").alias("Reads"))
    )


def hop_pivot(matrix: DataFrame) -> DataFrame:
    """Per folder the sorted union of hopped labels and, per lane, a zero-filled reads vector."""
    labels = matrix.groupBy("run_folder").agg(F.array_sort(F.collect_set("Index")).alias("labels"))
    per_lane = matrix.groupBy("run_folder", "Lane").agg(
        F.map_from_entries(F.collect_list(F.struct("Index", "Reads"))).alias("m")
    )
    return per_lane.join(labels, "run_folder").select(
        "run_folder",
        "Lane",
        F.concat(F.lit("Hopping - Lane "), F.col("Lane").cast("string")).alias("Label"),
        "labels",
        F.expr("transform(labels, l -> coalesce(m[l], CAST(0 AS BIGINT)))").alias("reads"),
    )


def flowcell_reads(blocks: DataFrame) -> DataFrame:
    """Flowcell chart rows of newer runs: 'Lane n' label, total and pass-filter reads (not halved)."""
    return blocks.select(
        "run_folder",
        "Lane",
        F.concat(F.lit("Lane "), F.col("Lane").cast("string")).alias("Label"),
        "Total_Reads",
        "PF_Reads",
    )


def hopping_rate(hopping: DataFrame) -> DataFrame:
    """Per folder and lane: reads of expected index pairs, reads of hopped pairs and the hopped share.

    A hopped pair is a row without sample id.  Exact repeated rows (a folder
    loaded twice) count once.
    """
    clean = hopping.dropDuplicates()
    hopped = F.col("SampleID").isNull()
    per_lane = clean.groupBy("run_folder", "Lane").agg(
        F.coalesce(F.sum(F.when(~hopped, F.col("NumReads"))), F.lit(0)).cast("bigint").alias("Expected_reads"),
        F.coalesce(F.sum(F.when(hopped, F.col("NumReads"))), F.lit(0)).cast("bigint").alias("Hopped_reads"),
    )
    return per_lane.withColumn(
        "Pct_hopped",
        F.try_divide(F.col("Hopped_reads").cast("double"), (F.col("Expected_reads") + F.col("Hopped_reads")).cast("double"))
        * F.lit(100.0),
    )


def lane_read_quality_bcl(quality: DataFrame) -> DataFrame:
    """Per folder, lane and read (1, 2, I1, I2): yield, Q30 share and mean quality over all samples.

    Index reads are kept, since a poor index read explains a high
    undetermined share.  Exact repeated rows count once; the undetermined
    rows are included, as they are part of the lane's reads.
    """
    per_read = (
        quality.dropDuplicates()
        .groupBy("run_folder", "Lane", "ReadNumber")
        .agg(
            sum0("Yield").alias("Yield"),
            sum0("YieldQ30").alias("Yield_q30"),
            sum0("QualityScoreSum").alias("Qual_score_sum"),
        )
    )
    return per_read.select(
        "run_folder", "Lane", "ReadNumber", "Yield", "Yield_q30",
        (F.try_divide(F.col("Yield_q30").cast("double"), F.col("Yield").cast("double")) * F.lit(100.0)).alias("Pct_q30"),
        F.try_divide(F.col("Qual_score_sum").cast("double"), F.col("Yield").cast("double")).alias("Mean_quality"),
    )
