"""Operators over statistics documents, on hand-built files."""

from __future__ import annotations

from laneqc.operators import stats as st
from tests.builders import lane, read, sample, stats_file, stats_frame


def two_lane_files(spark):
    f1 = stats_file(
        "/f/run1/a/Stats.json", "RUN1",
        [
            lane(1, 1000, 400, 9000, [
                sample("S1", "n1", 100, 2000, perfect=90, one=5,
                       reads_metrics=[read(1, 1000, 800, 30000), read(2, 1000, 700, 28000, None)]),
                sample("S0", "zero", 0, 0, perfect=0),
            ]),
            lane(2, 500, 0, 100, [sample("S2", "n2", 50, 500, index=None)]),
        ],
        unknown={1: {"GGGG+GGGG": 30, "ACGT+TTTT": 7}, 2: {"NNNN": 3}},
    )
    # A second file of the same run, re-demultiplexing lane 1.
    f2 = stats_file(
        "/f/run1/b/Stats.json", "RUN1",
        [lane(1, 10, 100, 50, [sample("S1", "later-name", 25, 100, index="TTTT+GGGG", perfect=20)])],
        unknown={1: {"GGGG+GGGG": 5}},
    )
    return stats_frame(spark, [f1, f2])


def test_nested_explode_pairs_samples_with_their_own_lane(spark):
    rows = st.extract_samples(two_lane_files(spark)).select("Lane", "Sample_ID").collect()
    assert sorted((r.Lane, r.Sample_ID) for r in rows) == [(1, "S0"), (1, "S1"), (1, "S1"), (2, "S2")]


def test_extract_samples_fields(spark):
    rows = st.extract_samples(two_lane_files(spark)).collect()
    s1 = [r for r in rows if r.Sample_ID == "S1" and r.Sample_Name == "n1"][0]
    assert (s1.Index_seq, s1.Num_reads, s1.Perfect_barcode, s1.One_mismatch) == ("AAAA+CCCC", 100, 90, 5)
    assert (s1.Yield, s1.Yield_q30, s1.Qual_score_sum) == (2000, 1500, 58000)
    s2 = [r for r in rows if r.Sample_ID == "S2"][0]
    assert s2.Index_seq is None and s2.Perfect_barcode is None and s2.Yield_q30 == 0


def test_lane_summary_sums_files_of_a_run(spark):
    got = {r.Lane: tuple(r)[2:] for r in st.lane_summary(st.extract_lanes(two_lane_files(spark))).collect()}
    assert got == {1: (1010, 500, 9050), 2: (500, 0, 100)}


def test_sample_summary(spark):
    stats = two_lane_files(spark)
    lanes = st.lane_summary(st.extract_lanes(stats))
    got = {r.Sample_ID: r for r in st.sample_summary(st.extract_samples(stats, with_positions=True), lanes).collect()}
    s1 = got["S1"]
    # Reads of both files add up; name and index come from the first file.
    assert (s1.Sample_Name, s1.Index_seq, s1.PF_clusters) == ("n1", "AAAA+CCCC", 125)
    assert abs(s1.Pct_of_lane - 125 / 500 * 100) < 1e-9
    assert abs(s1.Pct_perfect_barcode - 110 / 125 * 100) < 1e-9
    assert abs(s1.Yield_mbases - 2100 / 1e6) < 1e-12
    assert abs(s1.Pct_q30 - 1500 / 2100 * 100) < 1e-9
    assert abs(s1.Mean_quality - 58000 / 2100) < 1e-9
    # Zero reads and zero yield give null ratios instead of an error.
    s0 = got["S0"]
    assert (s0.PF_clusters, s0.Pct_perfect_barcode, s0.Pct_q30, s0.Mean_quality) == (0, None, None, None)
    assert s0.Pct_of_lane == 0.0
    # A lane with zero PF clusters gives a null lane share.
    assert got["S2"].Pct_of_lane is None


def test_unknown_rows_sum_and_top(spark):
    stats = two_lane_files(spark)
    sums = {(r.Lane, r.Barcode): r.Reads for r in st.unknown_sum(st.extract_unknown(stats)).collect()}
    assert sums == {(1, "GGGG+GGGG"): 35, (1, "ACGT+TTTT"): 7, (2, "NNNN"): 3}
    top1 = st.unknown_topn(st.unknown_sum(st.extract_unknown(stats)), 1).collect()
    assert sorted((r.Lane, r.Rank, r.Barcode) for r in top1) == [(1, 1, "GGGG+GGGG"), (2, 1, "NNNN")]


def test_topn_ties_break_by_barcode(spark):
    sums = spark.createDataFrame(
        [("R", 1, "CCCC", 5), ("R", 1, "AAAA", 5), ("R", 1, "GGGG", 9), ("R", 1, "TTTT", 1)],
        "RunId string, Lane int, Barcode string, Reads bigint",
    )
    got = [(r.Rank, r.Barcode) for r in st.unknown_topn(sums, 3).orderBy("Rank").collect()]
    assert got == [(1, "GGGG"), (2, "AAAA"), (3, "CCCC")]


def test_chart_unknown_keeps_rank_order(spark):
    topn = spark.createDataFrame(
        [("R", 1, 2, "B", 5), ("R", 1, 1, "A", 9), ("R", 1, 3, "C", 1)],
        "RunId string, Lane int, Rank int, Barcode string, Reads bigint",
    )
    r = st.chart_unknown(topn).collect()[0]
    assert (list(r.labels), list(r.reads)) == (["A", "B", "C"], [9, 5, 1])


def test_text_barcodes_parse_to_numbers(spark):
    text = spark.createDataFrame(
        [("f", "R", "1", '{"AAAA+CCCC": 440, "GG": 9}')], "file_path string, RunId string, Lane string, Barcodes string"
    )
    rows = sorted((r.Lane, r.Barcode, r.Reads) for r in st.extract_unknown_from_text(text).collect())
    assert rows == [(1, "AAAA+CCCC", 440), (1, "GG", 9)]


def test_flowcell_and_size_bucket(spark):
    stats = two_lane_files(spark)
    lanes = st.lane_summary(st.extract_lanes(stats))
    flow = {r.Lane: (r.Label, r.Half_raw) for r in st.flowcell_clusters(lanes).collect()}
    assert flow == {1: ("Lane 1", 505), 2: ("Lane 2", 250)}
    summary = st.sample_summary(st.extract_samples(stats, with_positions=True), lanes)
    r = st.size_bucket(summary).collect()[0]
    assert (r.Max_samples, r.Size) == (2, 400)


def test_prune_schema_keeps_named_paths():
    import pytest

    from laneqc.schemas import STATS_TABLE_SCHEMA
    from laneqc.sources.tables import prune_schema

    cut = prune_schema(STATS_TABLE_SCHEMA, ["RunId", "ConversionResults.DemuxResults.SampleId"])
    assert cut.simpleString() == "struct<RunId:string,ConversionResults:array<struct<DemuxResults:array<struct<SampleId:string>>>>>"
    whole = prune_schema(STATS_TABLE_SCHEMA, ["ConversionResults.Undetermined"])
    assert whole["ConversionResults"].dataType.elementType["Undetermined"].dataType.fieldNames() == [
        "NumberReads", "Yield", "ReadMetrics",
    ]
    with pytest.raises(KeyError):
        prune_schema(STATS_TABLE_SCHEMA, ["ConversionResults.NoSuchField"])
