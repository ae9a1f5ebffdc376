"""Checks that trace reads and samples by their indexes, on small invented runs with results worked out by hand."""

import datetime as dt
import random

import pytest

from laneqc.operators import bclconvert, lane_versions, projects, sheet_checks, undetermined
from laneqc.plans import reports
from laneqc.sources.samplesheet import parse_sheets_v2
from tests.builders import T0, lane, sample, stats_file, stats_frame

DEMUX = "run_folder string, file_mtime timestamp, Lane int, SampleID string, IndexSequence string, NumReads bigint, " \
    "NumPerfectIndexReads bigint, NumOneMismatchIndexReads bigint, NumTwoMismatchIndexReads bigint, PctReads double, " \
    "PctPerfectIndexReads double, PctOneMismatchIndexReads double, PctTwoMismatchIndexReads double"
SHEET = "sheet_path string, run_folder string, file_mtime timestamp, content string"
LATER = T0 + dt.timedelta(days=1)


def demux(spark, rows):
    return spark.createDataFrame([(folder, when, ln, sid, index, n, *[None] * 7) for folder, when, ln, sid, index, n in rows], DEMUX)


def sheet_rows(spark, sheets):
    head = "[Data]\nLane,Sample_ID,index,index2,Sample_Project\n"
    return parse_sheets_v2(spark.createDataFrame([(f"{f}/s.csv", f, T0, head + "\n".join(rows)) for f, rows in sheets.items()], SHEET))


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_cause_of_unknown_barcodes(spark):
    # The reverse complements of AACC and AGTC are GGTT and GACT.
    barcodes = {
        "AACC+AGTC": 1, "AACC+GACT": 2, "GGTT+AGTC": 4, "GGTT+GACT": 8, "AGTC+AACC": 16, "CCCC+TTTT": 32,
        "GGGG+GGGG": 64, "NNNN": 128, "GGGG+NNNN": 256, "ACGT+ACGT": None,
    }
    lanes = [lane(1, 1, 1, 1, [sample("a", "a", 1, 1, "AACC+AGTC"), sample("b", "b", 1, 1, None)]), lane(2, 1, 1, 1, [sample("c", "c", 1, 1, "CCCC+TTTT")])]
    stats = stats_frame(spark, [stats_file("f/Stats.json", "r", lanes, {1: barcodes})])
    newer = demux(spark, [("g", T0, 1, "d", "AACC", 1), ("g", T0, 1, "Undetermined", None, 9)])
    columns = "run_folder string, Lane int, index string, index2 string, NumReads bigint"
    unknown = spark.createDataFrame([("g", 1, "GGTT", None, 5), ("g", 1, "GGTT", None, 5), ("g", 1, "AACC", "AGTC", 7)], columns)
    result = undetermined.undetermined_diagnosis(
        undetermined.unknown_barcodes(stats, unknown), undetermined.listed_indexes(stats, newer))
    assert found(result) == sorted([
        ("f", 1, "listed", 1, 1), ("f", 1, "i5 reversed", 1, 2), ("f", 1, "i7 reversed", 1, 4), ("f", 1, "both reversed", 1, 8),
        ("f", 1, "swapped", 1, 16), ("f", 1, "other lane", 1, 32), ("f", 1, "no signal", 2, 192), ("f", 1, "unexplained", 2, 256),
        ("g", 1, "i7 reversed", 1, 5), ("g", 1, "unexplained", 1, 7),
    ], key=repr)


def all_pairs(rows):
    """Row numbers and problems of the rows ``(lane, id, index, index2)`` of one sheet, every row against every other."""
    close = lambda a, b: sum(x != y for x, y in zip(a, b, strict=False)) < 3
    out = []
    for i, (ln, sid, i1, i2) in enumerate(rows):
        others = [r for j, r in enumerate(rows) if j != i and r[0] == ln and any(r)]
        checks = {
            "no id": not sid, "repeated id": sid and any(r[1] == sid for r in others), "bad index": set(i1 + i2) - set("ACGT"),
            "index collision": any(close(i1, r[2]) and close(i2, r[3]) for r in others),
        }
        out += [(i + 1, name) for name, bad in checks.items() if bad and any(rows[i])]
    return out


@pytest.mark.parametrize("seed", range(3))
def test_sheet_problems_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    index = lambda n: "".join(rng.choices("ACGT", k=n))
    sheets = {}
    for i in range(12):
        rows = [(rng.choice("12"), f"s{rng.randrange(400)}", index(rng.choice([0, 2, 6, 8, 8])), index(rng.choice([6, 8, 10]))) for _ in range(25)]
        rows += [(ln, sid + "x", i1[:-1] + rng.choice("ACGTN"), i2[1:]) for ln, sid, i1, i2 in rows[:3]] + [("", "", "", ""), ("1", "", "AC", "")]
        sheets[f"f{i}"] = rows
    sheets["sound"] = [("1", "a", "AAAA", "CCCC"), ("1", "b", "TTTA", "CCCC"), ("2", "a", "AAAA", "CCCC")]
    lines = {f: [",".join([*r, "p" if any(r) else ""]) for r in rows] for f, rows in sheets.items()}
    result = sheet_checks.sheet_problems(sheet_rows(spark, lines)).select("sheet_path", "row_no", "Problem")
    assert found(result) == sorted([(f"{f}/s.csv", *p) for f, rows in sheets.items() for p in all_pairs(rows)], key=repr)


def test_sheets_with_problems_are_set_aside(spark, tmp_path):
    head = "[Data]\nSample_ID,index\n"
    sheets = spark.createDataFrame([("good", "f", T0, head + "a,AAAA\nb,CCCC"), ("bad", "g", T0, head + "a,AAAA\nb,AAAC")], SHEET)
    problems = reports.validate_sheets(spark, sheets, str(tmp_path / "out"))
    assert found(problems.select("sheet_path", "row_no", "Problem")) == [("bad", 1, "index collision"), ("bad", 2, "index collision")]
    accepted = spark.read.parquet(f"{tmp_path}/out/accepted_rows")
    assert found(accepted.select("sheet_path", "Sample_ID")) == [("good", "a"), ("good", "b")]
    assert [r.content for r in spark.read.parquet(f"{tmp_path}/out/held_back").collect()] == [head + "a,AAAA\nb,AAAC"]


def test_hopped_reads_are_traced_to_all_owners_of_an_index(spark):
    columns = "run_folder string, Lane int, SampleID string, index string, index2 string, NumReads bigint, PctOfHoppedReads double"
    rows = [
        ("f", 1, "a", "AA", "CC", 90, 0.0), ("f", 1, "b", "GG", "TT", 80, 0.0), ("f", 1, "x", "AC", "AG", 70, 0.0),
        ("f", 1, None, "AA", "TT", 5, 50.0), ("f", 1, None, "AA", "TT", 5, 50.0), ("f", 1, None, "GG", "CC", None, None),
        ("f", 1, None, "GG", "AG", 3, 1.0), ("f", 1, None, "GG", "GA", 2, 1.0), ("f", 1, None, "AC", "CC", 7, 0.0), ("f", 2, None, "AA", "CC", 1, 9.0),
    ]
    owners = projects.sample_projects(sheet_rows(spark, {"f": ["1,a,AA,CC,P1", "1,b,GG,TT,P2", "2,b,GG,TT,P3", "1,x,AC,AG,"]}))
    result = bclconvert.project_cross_talk(spark.createDataFrame(rows, columns), owners)
    assert found(result) == sorted([
        ("f", 1, "P1", "P2", 1, 5), ("f", 1, "P1", "P3", 1, 5), ("f", 1, "P2", "P1", 1, 0), ("f", 1, "P3", "P1", 1, 0),
        ("f", 1, "P2", "UNKNOWN", 2, 5), ("f", 1, "P3", "UNKNOWN", 2, 5), ("f", 2, "UNKNOWN", "UNKNOWN", 1, 1),
    ], key=repr)


@pytest.fixture()
def versions(spark):
    """Run r1 of the older software and r2 of the newer one, each with a lane in two or three folders."""
    root = "/facility/seqdata"
    old = [
        stats_file("o1/Stats.json", "r1", [lane(1, 9, 9, 9, [sample("a", "a", 600, 1), sample("b", "b", 5, 1)], 50), lane(2, 9, 9, 9, [sample("a", "a", 7, 1)], 1)]),
        stats_file("o2/Stats.json", "r1", [lane(1, 9, 9, 9, [sample("a", "a", None, 1), sample("c", "c", 20, 1), sample("c", "c", 1, 1)], 8)], mtime=LATER),
    ]
    old[1]["ConversionResults"][0]["Undetermined"] = None
    new = [
        (f"{root}/r2/x", T0, 1, "a", "AA", 100), (f"{root}/r2/x", T0, 1, "a", "CC", 11), (f"{root}/r2/x", T0, 1, "a", "CC", 11),
        (f"{root}/r2/x", T0, 1, "Undetermined", None, 3), (f"{root}/r2/y", T0, 1, "z", "AA", 1),
        (f"{root}/r2/z", T0, 1, "a", "AA", 400), (f"{root}/r2/z", T0, 1, "Undetermined", None, 0),
    ]
    stats, rows = stats_frame(spark, old), demux(spark, new)
    return lane_versions.lane_folders(stats, rows), lane_versions.lane_samples(stats, rows)


def test_first_and_last_version_of_a_lane(versions):
    x, z = "/facility/seqdata/r2/x", "/facility/seqdata/r2/z"
    assert found(lane_versions.redemux_comparison(*versions)) == sorted([
        ("r1", 1, "a", "o1", "o2", 600, 0), ("r1", 1, "b", "o1", "o2", 5, None), ("r1", 1, "c", "o1", "o2", None, 21),
        ("r1", 1, "Undetermined", "o1", "o2", 50, None), ("r2", 1, "a", x, z, 111, 400), ("r2", 1, "Undetermined", x, z, 3, 0),
    ], key=repr)


def test_a_repeated_lane_is_delivered_once(spark, versions):
    owners = projects.sample_projects(sheet_rows(spark, {
        "o1": ["2,a,AA,CC,P1"], "o2": ["1,a,AA,CC,P1", "1,c,AA,CC,P1", "1,c,AA,CC,P2"], "/facility/seqdata/r2/z": ["1,a,AA,CC,P1"],
    }))
    # P1: sample a has 0 and 7 reads in r1 and 400 in r2, sample c has 21.
    assert found(lane_versions.project_delivery(*versions, owners)) == [("P1", 2, 2, 428, 2), ("P2", 1, 1, 21, 1)]
    assert found(lane_versions.project_delivery(*versions, owners, low_reads=30)) == [("P1", 2, 2, 428, 1), ("P2", 1, 1, 21, 1)]
