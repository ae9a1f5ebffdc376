"""Follow-ups on finished runs, on small invented tables with results worked out by hand."""

import datetime as dt
import random

from laneqc.operators import instruments, lane_versions, mismatches, sheet_corrections
from laneqc.plans import reports
from laneqc.streaming import readiness
from tests.builders import T0, lane, read, sample, stats_file, stats_frame
from tests.test_index_checks import SHEET, demux, found

UNKNOWN = "run_folder string, Lane int, i7 string, i5 string, Reads bigint"
INDEX = "run_folder string, Lane int, i7 string, i5 string"
QUALITY = "run_folder string, Lane int, SampleID string, index string, index2 string, ReadNumber string, Yield bigint, " \
    "YieldQ30 bigint, QualityScoreSum bigint, MeanQualityScorePF double, PctQ30 double"


def within(a, b, m):
    return all(len(x) == len(y) and sum(p != q for p, q in zip(x, y, strict=True)) <= m for x, y in zip(a, b, strict=True))


def test_mismatch_gains_equal_all_pairs(spark):
    rng = random.Random(5)
    # Letters beyond ACGTN and long indexes take the slower way to count differences.
    text = lambda n, letters: "".join(rng.choices(letters, k=n))
    side = lambda: text(rng.choice([0, 4, 5, 5, 24]), rng.choice(["AC", "ACGTN", "Aac"]))
    lanes = {("f", ln): (sorted({(side(), side()) for _ in range(12)}), sorted({(side(), side()) for _ in range(60)})) for ln in (1, 2, 3)}
    lanes["g", 1] = ([("AAAA", "")], [])
    unknown = [(f, ln, *b, 1 << k % 40) for (f, ln), (_, rows) in lanes.items() for k, b in enumerate(rows)] + [("h", 1, "A", "C", 5), ("f", None, "A", "C", 5)]
    listed = [(f, ln, *i) for (f, ln), (rows, _) in lanes.items() for i in rows] + [("f", None, "A", "C")]
    expected = []
    for (f, ln), (pairs, rows) in lanes.items():
        for m in (0, 1, 2):
            hits = [(sum(within(b, i, m) for i in pairs), 1 << k % 40) for k, b in enumerate(rows)]
            colliding = sum(any(i != j and within(i, j, 2 * m) for j in pairs) for i in pairs)
            expected.append((f, ln, m, sum(n == 1 for n, _ in hits), sum(r for n, r in hits if n == 1), sum(r for n, r in hits if n > 1), colliding))
    result = mismatches.mismatch_setting_gain(spark.createDataFrame(unknown, UNKNOWN), spark.createDataFrame(listed, INDEX))
    assert found(result) == sorted(expected, key=repr)


def test_barcodes_carried_over_from_the_run_before(spark):
    runs = ["240101_M1_0001_A", "240201_M1_0002_B", "240301_M1_0003_C", "240115_M2_0001_D"]
    stats = stats_frame(spark, [stats_file(f"{r}/Stats.json", r, [lane(1, 1, 1, 1, [])]) for r in runs])
    folders = lane_versions.lane_folders(stats, demux(spark, []))
    control = [(r, 1, "GG", "TT") for r in runs]
    indexes = spark.createDataFrame([*control, (runs[0], 1, "AA", "CC"), (runs[0], 1, "AC", ""), (runs[1], 1, "CC", "AA")], INDEX)
    barcodes = spark.createDataFrame([
        (runs[1], 1, "AA", "CC", 10), (runs[1], 1, "AC", "", 5), (runs[1], 1, "GG", "TT", 100), (runs[1], 1, "AA", "", 1),
        (runs[1], 2, "AA", "CC", 1000), (runs[3], 1, "AA", "CC", 7),
    ], UNKNOWN)
    assert found(instruments.run_carryover(folders, barcodes, indexes)) == [
        (runs[1], "M1", runs[0], 2, 15, 116), (runs[2], "M1", runs[1], 0, 0, 0)]


def test_quality_is_compared_with_the_runs_before(spark):
    name = lambda k: f"2401{k:02}_M1_{k:04}_A"
    lanes = lambda share: [lane(1, 1, 1, 1, [sample("a", "a", 1, 100, reads_metrics=[read(1, 50, share, 0), read(2, 50, 0, 0)])])]
    older = stats_frame(spark, [stats_file(f"f{k}/Stats.json", name(k), lanes(share)) for k, share in ((1, 80), (2, 90), (3, 70), (5, 60))]
                        + [stats_file("f4/Stats.json", name(4), [])])
    folder = f"/facility/seqdata/{name(6)}/x"
    row = lambda read_number, q30: (folder, 1, "a", "AA", None, read_number, 100, q30, 0, 0.0, 0.0)
    newer = spark.createDataFrame([row("1", 75), row("1", 75), row("2", 65), row("I1", 1)], QUALITY)
    quality = instruments.run_quality(older, newer)
    result = {r.Run: r for r in instruments.instrument_drift(quality).collect()}
    assert [(r.Pct_q30, r.N_before, r.Baseline, r.Deviation) for r in (result[name(k)] for k in (1, 3, 4, 5))] == [
        (80.0, 0, None, None), (70.0, 2, 85.0, None), (None, 3, 80.0, None), (60.0, 3, 80.0, -2.0)]
    assert result[name(6)].Pct_q30 == 70.0 and result[name(6)].N_before == 4
    last = {r.Run: r for r in instruments.instrument_drift(quality, span=2).collect()}[name(6)]
    assert (last.N_before, last.Baseline) == (2, 65.0)  # runs 3 and 5: run 4 has no share


def test_sheets_get_the_indexes_that_were_read(spark, tmp_path):
    # The reverse complements of AACC, AGTC and CCCA are GGTT, GACT and TGGG.
    rows = [
        ("f", T0, 1, "turned", "AACC-AGTC", 3), ("f", T0, 1, "swapped", "CCCA-ACAC", 500), ("f", T0, 1, "fine", "TTTT-AAAC", 501),
        ("f", T0, 1, "one", "CACA", 0), ("f", T0, 1, "twin", "CACA", 0), ("f", T0, 1, "Undetermined", None, 9999),
    ]
    unknown = [
        ("f", 1, "AACC", "GACT", 600), ("f", 1, "GGTT", "GACT", 600), ("f", 1, "GGTT", "AGTC", 500), ("f", 1, "ACAC", "CCCA", 900),
        ("f", 1, "GTTT", "AAAC", 900), ("f", 1, "TGTG", "", 900), ("f", 2, "GGTT", "AGTC", 9000),
    ]
    stats, newer = stats_frame(spark, []), demux(spark, rows)
    text = "[Header]\r\nNote, AACC,AGTC\r\n\r\n[Data]\r\nSample_ID,index,Description,index2\r\n turned,AACC,AACC,AGTC\r\nswapped,CCCA,,ACAC\r\none,CACA,,\r\n"
    sheets = spark.createDataFrame([("s1", "f", T0, text), ("s2", "g", T0, text)], SHEET)
    corrections = sheet_corrections.index_corrections(sheet_corrections.index_reads(stats, newer), spark.createDataFrame(unknown, UNKNOWN))
    folders = newer.select("run_folder", "Lane")
    written = reports.write_sheets(spark, sheet_corrections.corrected_sheets(sheets, corrections, folders), f"{tmp_path}/out")
    expected = text.replace("turned,AACC,AACC,AGTC", "turned,AACC,AACC,GACT").replace("CCCA,,ACAC", "ACAC,,CCCA")
    assert found(written) == [("s1", "f", 2, expected)]
    [file] = (tmp_path / "out" / "texts").glob("*/*.txt")
    assert file.parent.name == "sheet_path=s1" and file.read_bytes().decode() == expected
    two_lanes = folders.unionByName(spark.createDataFrame([("f", 2)], folders.schema))
    assert found(sheet_corrections.corrected_sheets(sheets, corrections, two_lanes)) == []


def test_each_report_starts_once(spark, tmp_path):
    schema = "run_folder string, file_mtime timestamp"
    hour = lambda k: T0 + dt.timedelta(hours=k)

    def arrive(**rows):
        for name, new in rows.items():
            spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{name}")
        streams = {name: spark.readStream.schema(schema).parquet(f"{tmp_path}/in/{name}") for name in readiness.INPUTS}
        readiness.start_watching(streams, f"{tmp_path}/out").awaitTermination()
        started = readiness.start_entries(spark, f"{tmp_path}/out").select("run_folder", "Software", "Ready_at")
        return found(started), found(readiness.current_readiness(spark, f"{tmp_path}/out"))

    newer = [name for name in readiness.NEEDED["newer"] if name != "sample_sheets"]
    empty = {name: [] for name in readiness.INPUTS}
    started, state = arrive(**empty | {"stats_files": [("old", hour(2))], "sample_sheets": [("alone", hour(1))], "demux_stats": [("new", hour(1))]})
    assert started == []
    assert state == [("new", "newer", ["quality_metrics", "top_unknown_barcodes", "sample_sheets", "index_summary"], None),
                     ("old", "older", ["sample_sheets"], None)]
    sheets = [("old", hour(3)), ("new", hour(4))]
    started, _ = arrive(sample_sheets=sheets)
    assert started == [("old", "older", hour(3))]
    started, state = arrive(sample_sheets=[("old", hour(9))], **{name: [("new", hour(5)), ("new", hour(8))] for name in newer[1:]})
    assert started == [("new", "newer", hour(5)), ("old", "older", hour(3))]
    assert state == [("new", "newer", [], hour(5)), ("old", "older", [], hour(3))]
    assert arrive() == (started, state)
