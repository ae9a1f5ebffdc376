"""Operators over CSV reports, projects and facility checks on small tables with known results (all values made up)."""

from __future__ import annotations

from laneqc.operators import bclconvert as bcl
from laneqc.operators import facility as fac
from laneqc.operators import projects as proj
from laneqc.operators import stats as st
from laneqc.schemas import (
    DEMUX_STATS_COLUMNS,
    INDEX_HOPPING_COLUMNS,
    QUALITY_METRICS_COLUMNS,
    TOP_UNKNOWN_COLUMNS,
    struct_of,
)
from tests.builders import lane, sample, stats_file, stats_frame


def report(spark, columns, rows):
    """Report lines of folder /f; each row gives the first columns, the others are null."""
    width = len(columns)
    return spark.createDataFrame([(*row, *[None] * (width - len(row)), "/f") for row in rows], struct_of(columns).add("run_folder", "string"))


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def known_samples(spark):
    """Sample A has two projects and a line that was loaded twice, B has a single index, C is in no sheet."""
    demux = report(spark, DEMUX_STATS_COLUMNS, [
        (1, "A", "AC-GT", 600, 500, 90, 10, 0.5), (1, "A", "AC-GT", 600, 500, 90, 10, 0.5), (2, "A", "AC-GT", 500),
        (1, "B", "GG", 7), (1, "C", "TT-TT", 0), (1, "Undetermined", None, 40),
    ])
    quality = report(spark, QUALITY_METRICS_COLUMNS, [
        (1, "A", "AC", "GT", "1", 100, 90, 3500, 35.0, 0.9), (1, "A", "AC", "GT", "1", 100, 90, 3500, 35.0, 0.9),
        (1, "A", "AC", "GT", "2", 50, 25, 1500, 30.0, 0.5), (1, "A", "AC", "GT", "I1", 10, 9, 300, 30.0, 0.9),
        (1, "B", "GG", None, "1", 8, 4, 200, 25.0, 0.5), (1, "Z", "CC", "CC", "1", 5, 5, 100, 20.0, 1.0),
    ])
    names = spark.createDataFrame(
        [("/f", "A", "a", "P1"), ("/f", "A", "a", "P2"), ("/f", "B", "b", "P1"), ("/f", "D", "d", "P3"), ("/g", "C", "c", "P1")],
        "run_folder string, Sample_ID string, Sample_Name string, Sample_Project string",
    )
    joined = bcl.join_quality(bcl.demux_stats_combined(demux), bcl.quality_by_sample(quality))
    return bcl.merge_known_samples(joined, names)


def test_known_samples_and_their_projects(spark):
    merged = known_samples(spark).cache()
    assert rows(merged, "Lane", "SampleID", "Sample_Project", "Index", "Reads", "Yield", "Mean_quality_pf") == [
        (1, "A", "P1", "AC-GT", 600, 150, 32.5), (1, "A", "P2", "AC-GT", 600, 150, 32.5), (1, "B", "P1", "GG", 7, 8, 25.0),
        (1, "C", "UNKNOWN", "TT-TT", 0, None, None), (1, "Undetermined", "UNKNOWN", "", 40, None, None),
        (2, "A", "P1", "AC-GT", 500, None, None), (2, "A", "P2", "AC-GT", 500, None, None),
    ]
    assert rows(bcl.bcl_project_reads(merged), "Lane", "Sample_Project", "Reads") == [
        (1, "P1", 607), (1, "P2", 600), (1, "UNKNOWN", 0), (2, "P1", 500), (2, "P2", 500),
    ]
    assert rows(bcl.bcl_project_count(merged), "Lane", "Sample_Project", "Sample_count") == [
        (1, "P1", 2), (1, "P2", 1), (1, "UNKNOWN", 1), (2, "P1", 1), (2, "P2", 1),
    ]
    assert rows(bcl.project_count_no_lane(merged), "Sample_Project", "Sample_count") == [("P1", 2), ("P2", 1), ("UNKNOWN", 2)]
    low = bcl.flag_low_reads(merged).where("Low_reads").select("Lane", "SampleID").distinct()
    assert rows(low, "Lane", "SampleID") == [(1, "B"), (1, "C"), (1, "Undetermined"), (2, "A")]


def test_top_unknown_barcodes_over_all_lanes(spark):
    unknown = report(spark, TOP_UNKNOWN_COLUMNS, [
        (1, "AC", "GG", 9), (1, "AC", "GG", 9), (2, "AC", "GG", 9), (1, "AA", None, 9), (2, "TT", "TT", 1),
    ])
    top = bcl.top_unknown(unknown, 3)
    assert rows(top, "Rank", "Lane", "index", "index2", "Reads") == [(1, 1, "AA", "", 9), (2, 1, "AC", "GG", 9), (3, 2, "AC", "GG", 9)]
    assert rows(bcl.undetermined_table(top), "Rank", "Barcode", "Barcode_I1_RC", "Barcode_I2_RC") == [
        (1, "AA", "TT", ""), (2, "AC+GG", "GT+GG", "AC+CC"), (3, "AC+GG", "GT+GG", "AC+CC"),
    ]


def test_index_hopping_above_the_threshold(spark):
    hopping = report(spark, INDEX_HOPPING_COLUMNS, [
        (1, "A", "AC", "GT", 90, 0.0, 0.9), (1, None, "AC", "TT", 4, 0.4, 0.1), (1, None, "AC", "TT", 4, 0.4, 0.1),
        (1, None, "GG", "TT", 1, 0.05, 0.1), (2, None, "GG", "GT", 3, 0.6, 0.1), (2, None, "GG", "AA", 3, None, 0.1),
    ])
    hopped = bcl.index_hopping(hopping)
    assert rows(hopped, "Lane", "SampleID", "index", "index2", "Reads") == [(1, "UNKNOWN", "AC", "TT", 4), (2, "UNKNOWN", "GG", "GT", 3)]
    assert rows(bcl.hop_pivot(bcl.hop_matrix(hopped)), "Lane", "labels", "reads") == [
        (1, ["AC-TT", "GG-GT"], [4, 0]), (2, ["AC-TT", "GG-GT"], [0, 3]),
    ]
    assert rows(bcl.hopping_rate(hopping), "Lane", "Expected_reads", "Hopped_reads") == [(1, 90, 5), (2, 0, 6)]


def test_projects_of_older_runs(spark):
    stats = stats_frame(spark, [stats_file("/f/S", "R", [lane(1, 200, 100, 9, [sample("A", "a", 50, 5), sample("B", "b", 20, 5), sample("C", "c", 3, 5)])], folder="/f")])
    sheet = spark.createDataFrame(
        [("/f", "A", "P1"), ("/f", "A", "P1"), ("/f", "B", "P1"), ("/f", "B", "P2"), ("/f", "D", "P3"), ("/g", "C", "P1")],
        "run_folder string, Sample_ID string, Sample_Project string",
    )
    lanes = st.lane_summary(st.extract_lanes(stats))
    summary = st.sample_summary(st.extract_samples(stats, with_positions=True), lanes)
    joined = proj.join_project(summary, proj.run_projects(sheet, stats.select("RunId", "run_folder"))).cache()
    assert rows(joined, "Sample_ID", "Sample_Project", "PF_clusters") == [("A", "P1", 50), ("B", "P1", 20), ("B", "P2", 20), ("C", None, 3)]
    assert rows(proj.project_count(joined), "Sample_Project", "Sample_count") == [("P1", 2), ("P2", 1)]
    assert rows(proj.project_undetermined(proj.project_reads(joined), lanes), "Sample_Project", "Reads") == [
        ("P1", 70), ("P2", 20), ("undetermined", 10),
    ]
    assert rows(proj.sample_distribution(joined), "Sample_Project", "samples", "reads") == [("P1", ["A", "B"], [50, 20]), ("P2", ["A", "B"], [0, 20])]


def test_samples_on_one_side_only(spark):
    ids = lambda *names: spark.createDataFrame([("R", n) for n in names], "RunId string, Sample_ID string")
    found = fac.sheet_stats_reconciliation(ids("A", "B", "B"), ids("B", "C", "C"))
    assert sorted(r.Sample_ID for r in found.collect()) == ["A", "C"]


def test_overview_of_folders(spark):
    empty = {**lane(None, None, None, None, None), "Undetermined": None}
    stats = stats_frame(spark, [
        stats_file("/f/1", "R", [lane(1, 9, 8, 7, [sample("A", "a", 1, 1), sample(None, "n", 1, 1)], 3), lane(1, 9, 2, 7, [sample("A", "a", 1, 1)]), empty, None], folder="/f"),
        stats_file("/f/2", "R", [lane(2, 9, 5, 7, [sample("B", "b", 1, 1)], 1)], folder="/f"), stats_file("/g/1", "S", None, folder="/g"),
    ])
    assert rows(fac.run_overview_stats(stats), "Folder", "N_lanes", "N_samples", "Total_pf", "Undetermined") == [("/f", 2, 2, 15, 4), ("/g", 0, 0, 0, 0)]
    assert rows(st.extract_lanes(stats), "file_path", "Lane", "Total_cluster_pf") == [
        ("/f/1", 1, 2), ("/f/1", 1, 8), ("/f/1", None, None), ("/f/2", 2, 5),
    ]
