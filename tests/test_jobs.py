"""Jobs that write tables: restartable loads, the upsert table, streaming totals, run documents, file readers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from laneqc.operators import stats as st
from laneqc.plans import reports
from laneqc.schemas import STATS_TABLE_SCHEMA
from laneqc.streaming.lane_totals import read_current, start_lane_totals, stats_stream
from tests.builders import T0, lane, sample, stats_file, stats_frame


def facility(spark):
    import datetime as dt

    later = T0 + dt.timedelta(days=3)
    return stats_frame(spark, [
        stats_file("/f/R1/a/Stats.json", "R1", [lane(1, 100, 80, 1000, [sample("A", "a", 50, 500)]),
                                               lane(2, 60, 50, 600, [sample("B", "b", 40, 400)])],
                   unknown={1: {"GGGG": 9}}),
        stats_file("/f/R1/b/Stats.json", "R1", [lane(2, 70, 65, 700, [sample("B", "b", 60, 600)])], mtime=later),
        stats_file("/f/R2/a/Stats.json", "R2", [lane(1, 10, 9, 90, [])], unknown={1: {"AAAA": 1, "CCCC": 2}}),
    ])


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_streaming_totals_survive_restart(spark, tmp_path):
    stats = facility(spark)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    stats.filter(F.col("RunId") == "R1").filter(F.col("file_mtime") == T0).write.parquet(f"{landing}/batch1")
    q = start_lane_totals(stats_stream(spark, landing + "/*", STATS_TABLE_SCHEMA), table, checkpoint)
    q.awaitTermination()
    # More files arrive, including a later folder of run R1; the job restarts from its checkpoint.
    stats.filter((F.col("RunId") == "R2") | (F.col("file_mtime") > T0)).write.parquet(f"{landing}/batch2")
    q = start_lane_totals(stats_stream(spark, landing + "/*", STATS_TABLE_SCHEMA), table, checkpoint)
    q.awaitTermination()
    q = start_lane_totals(stats_stream(spark, landing + "/*", STATS_TABLE_SCHEMA), table, checkpoint)
    q.awaitTermination()
    cols = ["RunId", "Lane", "Total_cluster_raw", "Total_cluster_pf", "Total_yield"]
    want = rows_of(st.lane_summary(st.extract_lanes(stats)), cols)
    assert rows_of(read_current(spark, table), cols) == want


def test_run_documents_never_overwrite(spark, tmp_path):
    stats = facility(spark)
    sheets = spark.createDataFrame(
        [("/f/R1/a/SampleSheet.csv", "/f/R1/a", T0, "[Data]\nSample_ID,Sample_Project\nA,P1\nB,P2\n")],
        "sheet_path string, run_folder string, file_mtime timestamp, content string",
    )
    out = str(tmp_path / "docs")
    docs = reports.stats_run_documents(spark, stats, sheets, out)
    first = {r.run_name: r.document for r in docs.collect()}
    assert set(first) == {"R1", "R2"}
    doc = json.loads(first["R1"])
    assert set(doc) == {
        "run_name", "samplesheet_tag", "flowcell_cluster_plot", "project_summary_table", "project_summary_plot",
        "sample_table", "sample_plot", "undetermined_table", "undetermined_plot",
    }
    again = reports.stats_run_documents(spark, stats, sheets, out)
    assert {r.run_name: r.document for r in again.collect()} == first


def test_report_job_fails_on_listed_missing_file(spark, tmp_path):
    stats = facility(spark)
    sheets = spark.createDataFrame([("/f/R1/a/SampleSheet.csv", "/f/R1/a", T0, "[Data]\nSample_ID\nA\n")],
                                   "sheet_path string, run_folder string, file_mtime timestamp, content string")
    m = spark.createDataFrame([("/m/s_stats.txt", "/f/R1/a/Stats.json\n/f/nowhere/Stats.json\n")],
                              "manifest_path string, content string")
    sm = spark.createDataFrame([("/m/s_sheets.txt", "/f/R1/a/SampleSheet.csv\n")], "manifest_path string, content string")
    with pytest.raises(reports.MissingInputError, match="nowhere"):
        reports.stats_report(spark, m, sm, stats, sheets, str(tmp_path / "report"))


def test_report_job_uses_listed_files_only(spark, tmp_path):
    stats = facility(spark)
    sheets = spark.createDataFrame([("/f/R1/a/SampleSheet.csv", "/f/R1/a", T0, "[Data]\nSample_ID,Sample_Project\nA,P1\n")],
                                   "sheet_path string, run_folder string, file_mtime timestamp, content string")
    m = spark.createDataFrame([("/m/s_stats.txt", " /f/R1/a/Stats.json \n")], "manifest_path string, content string")
    sm = spark.createDataFrame([("/m/s_sheets.txt", "/f/R1/a/SampleSheet.csv")], "manifest_path string, content string")
    out = reports.stats_report(spark, m, sm, stats, sheets, str(tmp_path / "report"))
    got = rows_of(out, ["RunId", "Lane", "Sample_ID", "Sample_Project", "PF_clusters"])
    assert got == [("R1", 1, "A", "P1", 50), ("R1", 2, "B", None, 40)]
    lanes = spark.read.parquet(str(tmp_path / "report" / "lane_summary"))
    assert rows_of(lanes, ["Lane", "Total_cluster_pf"]) == [(1, 80), (2, 50)]


def write_files(texts):
    for path, text in texts.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def test_streaming_totals_from_landing_json(spark, tmp_path):
    from laneqc.schemas import STATS_SCHEMA
    from laneqc.streaming.lane_totals import stats_json_stream

    landing, table, checkpoint = (tmp_path / n for n in ("landing", "table", "checkpoint"))
    landing.mkdir()

    def doc(run, lane_number, pf):
        return {"RunId": run, "ConversionResults": [
            {"LaneNumber": lane_number, "TotalClustersRaw": 2 * pf, "TotalClustersPF": pf, "Yield": 10 * pf}]}

    (landing / "a.json").write_text(json.dumps(doc("R1", 1, 5), indent=2))
    q = start_lane_totals(stats_json_stream(spark, str(landing), STATS_SCHEMA), str(table), str(checkpoint))
    q.awaitTermination()
    (landing / "b.json").write_text(json.dumps(doc("R1", 1, 7), indent=2))
    (landing / "c.json").write_text(json.dumps(doc("R2", 3, 1), indent=2))
    q = start_lane_totals(stats_json_stream(spark, str(landing), STATS_SCHEMA), str(table), str(checkpoint))
    q.awaitTermination()
    got = rows_of(read_current(spark, str(table)), ["RunId", "Lane", "Total_cluster_raw", "Total_cluster_pf", "Total_yield"])
    assert got == [("R1", 1, 24, 12, 120), ("R2", 3, 2, 1, 10)]


def reports_of(spark, hopping_rows):
    from laneqc.schemas import DEMUX_STATS_COLUMNS, INDEX_HOPPING_COLUMNS, QUALITY_METRICS_COLUMNS, TOP_UNKNOWN_COLUMNS

    def frame(spec, rows):
        names = [name for _, name, _ in spec]
        schema = ", ".join(f"{name} {dtype.simpleString()}" for _, name, dtype in spec) + ", run_folder string"
        return spark.createDataFrame([(*[row.get(n) for n in names], row["run_folder"]) for row in rows], schema)

    one = [{"run_folder": "/f/a", "Lane": 1, "SampleID": "S"}] * 2 + [{"run_folder": "/f/b", "Lane": 2, "SampleID": "T"}]
    specs = (DEMUX_STATS_COLUMNS, QUALITY_METRICS_COLUMNS, TOP_UNKNOWN_COLUMNS)
    return [*(frame(spec, one) for spec in specs), frame(INDEX_HOPPING_COLUMNS, hopping_rows)]


def test_index_labels_can_be_written(spark, tmp_path):
    import pyarrow.dataset as ds

    from laneqc.plans.queries import index_label

    reports_of(spark, [])[1].write.parquet(str(tmp_path / "quality_metrics.parquet"))
    index_label(spark, str(tmp_path)).write.parquet(str(tmp_path / "labels"))
    written = ds.dataset(str(tmp_path / "labels")).to_table()
    assert written.column_names == ["run_folder", "Lane", "SampleID", "ReadNumber", "index", "index2", "Index"]
    assert written.num_rows == 2
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_a_second_sheet_tag_gets_its_own_documents(spark, tmp_path):
    sheets = spark.createDataFrame([("/f/R1/a/S.csv", "/f/R1/a", T0, "[Data]\nSample_ID,Sample_Project\nA,P1\n")],
                                   "sheet_path string, run_folder string, file_mtime timestamp, content string")
    out = str(tmp_path / "docs")
    for tag in ("first", "second", "second"):
        docs = reports.stats_run_documents(spark, facility(spark), sheets, out, samplesheet_tag=tag)
    assert rows_of(docs, ["run_name", "samplesheet_tag"]) == [
        ("R1", "first"), ("R1", "second"), ("R2", "first"), ("R2", "second"),
    ]


@pytest.mark.parametrize("parts", [None, 3])
def test_incremental_lane_totals_read_a_file_or_a_folder(spark, tmp_path, small_dir, parts):
    from laneqc.plans import queries as q

    root = tmp_path / f"facility{parts}"
    if parts:
        spark.read.parquet(f"{small_dir}/stats_files.parquet").repartition(parts).write.parquet(f"{root}/stats_files.parquet")
    else:
        root.mkdir()
        (root / "stats_files.parquet").symlink_to(f"{small_dir}/stats_files.parquet")
    cols = ["RunId", "Lane", "Total_cluster_raw", "Total_cluster_pf", "Total_yield"]
    want = rows_of(q.lane_summary(spark, small_dir), cols)
    assert want
    for _ in range(2):  # the second run finds nothing new and returns the same table
        assert rows_of(q.incremental_run_ingest(spark, str(root)), cols) == want


def test_an_empty_data_section_counts_as_one(spark):
    from laneqc.sources.samplesheet import header_check

    sheets = spark.createDataFrame([("a", "[Header]\nx\n[Data]\n"), ("b", "[Header]\nx\n")], "sheet_path string, content string")
    assert rows_of(header_check(sheets), ["sheet_path", "has_data"]) == [("a", True), ("b", False)]


def test_every_manifest_pair_is_a_report_of_its_own(spark, tmp_path):
    stats = facility(spark)
    sheets = spark.createDataFrame([("/f/R1/a/S.csv", "/f/R1/a", T0, "[Data]\nSample_ID,Sample_Project\nA,P1\nB,P2\n")],
                                   "sheet_path string, run_folder string, file_mtime timestamp, content string")
    a, b, sheet = "/f/R1/a/Stats.json", "/f/R1/b/Stats.json", "/f/R1/a/S.csv"
    manifests = spark.createDataFrame([
        ("/m/1_stats.txt", f"{a}\n"), ("/m/1_sheets.txt", sheet), ("/m/2_stats.txt", f" {a}\n\n{b}\n{b}"), ("/m/2_sheets.txt", sheet),
        ("/m/3_stats.txt", f"{a}\n/f/none"), ("/m/3_sheets.txt", sheet), ("/m/4_stats.txt", a),
    ], "manifest_path string, content string")
    found = reports.stats_reports(spark, manifests, stats, sheets, str(tmp_path / "r"))
    assert rows_of(found, ["Batch", "RunId", "Lane", "Sample_ID", "Sample_Project", "PF_clusters", "Pct_of_lane"]) == [
        ("/m/1", "R1", 1, "A", "P1", 50, 62.5), ("/m/1", "R1", 2, "B", "P2", 40, 80.0),
        ("/m/2", "R1", 1, "A", "P1", 50, 62.5), ("/m/2", "R1", 2, "B", "P2", 100, pytest.approx(100 * 100 / 115)),
    ]
    failed = spark.read.parquet(str(tmp_path / "r" / "failed_batches"))
    assert sorted((r.Batch, r.missing) for r in failed.collect()) == [("/m/3", ["/f/none"]), ("/m/4", None)]
