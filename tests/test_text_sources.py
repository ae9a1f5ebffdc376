"""Text inputs: sample sheets, index summaries and manifests (sheet texts are made up for the tests)."""

from __future__ import annotations

import gzip

import pytest
from laneqc.sources.samplesheet import header_check, parse_sheets_v1, parse_sheets_v2, sheet_columns
from laneqc.sources.text_reports import check_manifest_paths, index_summary_blocks, manifest_lines

SHEET_CRLF = (
    "[Header]\r\nIEMFileVersion,4\r\nDate,1/1/2024\r\n\r\n[Reads]\r\n151\r\n151\r\n\r\n[Settings]\r\n"
    "[Data]\r\nLane,Sample_ID,Sample_Name,index,index2,Sample_Project,Description  \r\n"
    "1,S1,n1,AAAA,CCCC,P1,\r\n\r\n1,S2,n2,AAAT,CCCG,P1,été long description\r\n"
    ",,,,,,\r\n2,123,456,GGGG,TTTT,P2,x\r\n[Cloud_Data]\r\nSample_ID,ProjectName\r\nS1,cloud"
)
SHEET_NO_LANE = "[Header]\n[BCLConvert_Data]\nSample_ID,index\nA1,ACGT\nA2,\n"
SHEET_LOWER = "[data]\nSample_ID,Sample_Project,index\nB1,P9,TTTT\n"


def python_v2(content):
    """Plain-Python reading of the v2 section rules, for comparison."""
    rows, header, inside = [], None, False
    for raw in content.split("\n"):
        line = raw.strip(" \t\r\n\x0b\x0c")
        if line.startswith("["):
            inside = line.startswith(("[Data]", "[data]", "[BCLConvert_Data]"))
            header = None
            continue
        if not inside or line == "":
            continue
        if header is None:
            header = line.split(",")
            continue
        fields = line.split(",")
        rows.append({h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)})
    return rows


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame(
        [("/s/a.csv", "/s", SHEET_CRLF), ("/s/b.csv", "/s", SHEET_NO_LANE), ("/s/c.csv", "/s", SHEET_LOWER)],
        "sheet_path string, run_folder string, content string",
    )


def test_v2_matches_plain_python(sheets):
    got = sheet_columns(parse_sheets_v2(sheets)).collect()
    for path, content in [("/s/a.csv", SHEET_CRLF), ("/s/b.csv", SHEET_NO_LANE), ("/s/c.csv", SHEET_LOWER)]:
        want = python_v2(content)
        mine = sorted((r for r in got if r.sheet_path == path), key=lambda r: r.row_no)
        assert [r.row_no for r in mine] == list(range(1, len(want) + 1))
        for r, w in zip(mine, want):
            for col in ("Lane", "Sample_ID", "Sample_Name", "index", "index2", "Sample_Project"):
                assert r[col] == w.get(col), (path, col)


def test_v2_details(sheets):
    rows = {(r.sheet_path, r.row_no): r for r in parse_sheets_v2(sheets).collect()}
    assert rows[("/s/a.csv", 2)].Description == "été long description"
    assert rows[("/s/a.csv", 3)].Sample_ID == ""  # a row of only commas is kept, all fields empty
    assert rows[("/s/a.csv", 4)].Sample_ID == "123"  # all-digit ids stay text
    assert rows[("/s/b.csv", 1)].Lane is None and not rows[("/s/b.csv", 1)].has_lane
    assert rows[("/s/b.csv", 2)]["index"] == ""
    assert len([k for k in rows if k[0] == "/s/a.csv"]) == 4  # the later [Cloud_Data] section is not data


def test_v1_reads_to_end_of_file(spark):
    sheet = spark.createDataFrame(
        [("/s/v1.csv", "/s", "[Header]\n[Data]\nSample_ID,index\nS1,AAAA\n[Other]\n")],
        "sheet_path string, run_folder string, content string",
    )
    rows = sorted(parse_sheets_v1(sheet).collect(), key=lambda r: r.row_no)
    assert [r.Sample_ID for r in rows] == ["S1", "[Other]", ""]


def test_long_row_fails(spark):
    sheet = spark.createDataFrame(
        [("/s/bad.csv", "/s", "[Data]\nSample_ID,index\nS1,AAAA,extra\n")],
        "sheet_path string, run_folder string, content string",
    )
    with pytest.raises(Exception, match="more fields than its header"):
        parse_sheets_v2(sheet).collect()


def test_header_check(sheets):
    got = {r.sheet_path: r for r in header_check(sheets).collect()}
    assert got["/s/a.csv"].has_lane and got["/s/a.csv"].has_index2
    assert not got["/s/b.csv"].has_lane and not got["/s/b.csv"].has_index2
    assert "Sample_ID" not in got["/s/b.csv"].missing


SUMMARY = (
    "Lane 1,,\nTotal Reads,PF Reads,% Read Identified (PF)\n1000,900,80.5\n"
    "Index Number,Sample Id\n1,S1\n\n"
    "Lane 2,,\nTotal Reads,PF Reads\n"  # cut short: no value line before the next block
    "Lane 3\r\nPF Reads,Total Reads\r\n 70 , 80 \r\n\n"
    "Lane 1\nTotal Reads,PF Reads\n5,4\n"  # lane 1 again: the later block wins
)


def test_index_summary_blocks(spark):
    df = spark.createDataFrame([("/r/sum.csv", "/r", SUMMARY)], "summary_path string, run_folder string, content string")
    got = sorted((r.Lane, r.Total_Reads, r.PF_Reads) for r in index_summary_blocks(df).collect())
    assert got == [(1, 5, 4), (3, 80, 70)]


def test_manifest_lines_and_check(spark):
    m = spark.createDataFrame(
        [("/m/x_stats.txt", "  /a/Stats.json \r\n\n/b/Stats.json\n/missing/Stats.json")],
        "manifest_path string, content string",
    )
    known = spark.createDataFrame([("/a/Stats.json",), ("/b/Stats.json",)], "path string")
    got = sorted(tuple(r) for r in check_manifest_paths(manifest_lines(m), known).collect())
    assert got == [
        ("/m/x_stats.txt", 1, "/a/Stats.json", True),
        ("/m/x_stats.txt", 3, "/b/Stats.json", True),
        ("/m/x_stats.txt", 4, "/missing/Stats.json", False),
    ]


def test_sheet_without_data_section(spark):
    sheet = spark.createDataFrame(
        [("/s/none.csv", "/s", "[Header]\nDate,1/1/2024\n")], "sheet_path string, run_folder string, content string"
    )
    assert parse_sheets_v2(sheet).count() == 0
    r = header_check(sheet).collect()[0]
    assert (r.has_data, r.has_lane) == (False, False)
