"""Sample sheets corrected where they list an index reversed or swapped.

A sample with hardly any reads whose index turns up among the lane's unknown
barcodes in another orientation was listed wrongly.  The sheet gets the
barcode that was read, and the demultiplexing can be repeated with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.functions.numbers import sum0
from laneqc.functions.sequence import reverse_complement
from laneqc.operators import stats as st
from laneqc.operators.bclconvert import demux_stats_combined
from laneqc.operators.undetermined import index_sides
from laneqc.sources.samplesheet import parse_sheets_v2

LANE = ["run_folder", "Lane"]
BARCODE = [*LANE, "i7", "i5"]


def index_reads(stats: DataFrame, demux: DataFrame) -> DataFrame:
    """Reads per folder, lane, sample id and index ``(i7, i5)`` of both software generations."""
    elements = st.sample_elements(stats.withColumn("RunId", F.col("run_folder"))).select(
        F.col("RunId").alias("run_folder"), "Lane", F.col("d.SampleId").alias("Sample_ID"),
        F.get("d.IndexMetrics", 0).getField("IndexSequence").alias("index"), F.col("d.NumberReads").alias("Reads"))
    newer = demux_stats_combined(demux).where("Index <> ''")
    rows = elements.where("index <> ''").select(*LANE, "Sample_ID", *index_sides("index", "+"), "Reads").unionByName(
        newer.select(*LANE, F.col("SampleID").alias("Sample_ID"), *index_sides("Index", "-"), "Reads"))
    return rows.where("Lane IS NOT NULL").groupBy(*LANE, "Sample_ID", "i7", "i5").agg(sum0("Reads").alias("Reads"))


def index_corrections(samples: DataFrame, barcodes: DataFrame, low_reads: int = 500) -> DataFrame:
    """The barcode ``(new7, new5)`` under which the reads of each lost sample index were found.

    An index with ``low_reads`` or fewer is lost.  Of the unknown barcodes with
    more reads that equal it with i5, i7 or both reversed, or with its sides
    swapped, the one with most reads replaces it, the first of these forms on a
    tie.  A barcode that several lost indexes would take replaces none.
    """
    i7, i5, r7, r5 = F.col("i7"), F.col("i5"), reverse_complement("i7"), reverse_complement("i5")
    forms = [(i7, r5), (r7, i5), (r7, r5), (F.when(i5 != "", i5), i7)]
    forms = F.array(*[F.struct(F.lit(-k).alias("rank"), a.alias("i7"), b.alias("i5")) for k, (a, b) in enumerate(forms)])
    lost = samples.where(F.col("Reads") <= low_reads).select(*LANE, F.struct("Sample_ID", "i7", "i5").alias("lost"), F.explode(forms).alias("f"))
    free = barcodes.where(F.col("Reads") > low_reads).join(samples, BARCODE, "left_anti")
    choice = (
        lost.select(*LANE, "lost", "f.*").join(free, BARCODE)
        .groupBy(*LANE, "lost").agg(F.max(F.struct("Reads", "rank", "i7", "i5")).alias("new"))
    )
    sole = choice.groupBy(*LANE, "new.i7", "new.i5").agg(F.count(F.lit(1)).alias("n"), F.first("lost").alias("lost")).where("n = 1")
    return sole.select(*LANE, "lost.Sample_ID", F.col("lost.i7").alias("old7"), F.col("lost.i5").alias("old5"),
                       F.col("i7").alias("new7"), F.col("i5").alias("new5"))


def corrected_sheets(sheets: DataFrame, corrections: DataFrame, folders: DataFrame) -> DataFrame:
    """Whole texts of the sheets with corrections, only the index values replaced.

    ``folders`` says which lanes a folder has (``run_folder``, ``Lane``): a sheet
    row without a lane fits only in a folder with one.
    """
    single = folders.groupBy("run_folder").agg(F.count_distinct("Lane").alias("n_lanes")).where("n_lanes = 1")
    rows = parse_sheets_v2(sheets, places=True).select(
        "sheet_path", "run_folder", "Sample_ID", F.coalesce("Lane", F.lit("")).alias("sheet_lane"), F.col("index").alias("old7"),
        F.coalesce("index2", F.lit("")).alias("old5"), "line", "index_at", "index2_at")
    known = corrections.join(single, "run_folder", "left").withColumn(
        "sheet_lane", F.explode(F.array_compact(F.array(F.col("Lane").cast("string"), F.when(F.col("n_lanes") == 1, "")))))
    change = F.struct("line", F.struct("index_at", "old7", "new7", "index2_at", "old5", "new5").alias("c"))
    changes = (
        rows.join(known, ["run_folder", "Sample_ID", "sheet_lane", "old7", "old5"])
        .groupBy("sheet_path").agg(F.map_from_entries(F.collect_set(change)).alias("changes"))
    )
    # A field may hold white space of the line's ends, which stays.
    put = lambda old, new: f"if(c.{old} = '', concat(c.{new}, f), replace(f, c.{old}, c.{new}))"
    fields = f"(f, j) -> CASE j + 1 WHEN c.index_at THEN {put('old7', 'new7')} WHEN c.index2_at THEN {put('old5', 'new5')} ELSE f END"
    line = f"element_at(transform(array(changes[p]), c -> array_join(transform(split(l, ',', -1), {fields}), ',')), 1)"
    text = f"array_join(transform(split(content, '\\n', -1), (l, p) -> if(map_contains_key(changes, p), {line}, l)), '\\n')"
    return sheets.join(changes, "sheet_path").select("sheet_path", "run_folder", F.size("changes").alias("N_rows"), F.expr(text).alias("content"))
