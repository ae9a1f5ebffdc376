"""Small hand-built inputs for operator tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from laneqc.schemas import STATS_TABLE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def read(number, y, q30, qsum, trimmed=0):
    return {"ReadNumber": number, "Yield": y, "YieldQ30": q30, "QualityScoreSum": qsum, "TrimmedBases": trimmed}


def sample(sid, name, reads, yield_, index="AAAA+CCCC", perfect=None, one=None, reads_metrics=None):
    counts = {}
    if perfect is not None:
        counts["0"] = perfect
    if one is not None:
        counts["1"] = one
    metrics = None if index is None else [{"IndexSequence": index, "MismatchCounts": counts}]
    return {
        "SampleId": sid, "SampleName": name, "IndexMetrics": metrics, "NumberReads": reads,
        "Yield": yield_, "ReadMetrics": reads_metrics or [],
    }


def lane(number, raw, pf, yield_, samples, undetermined_reads=0):
    return {
        "LaneNumber": number, "TotalClustersRaw": raw, "TotalClustersPF": pf, "Yield": yield_,
        "DemuxResults": samples,
        "Undetermined": {"NumberReads": undetermined_reads, "Yield": 0, "ReadMetrics": []},
    }


def stats_file(path, run_id, lanes, unknown=None, mtime=T0, folder=None):
    return {
        "file_path": path, "run_folder": folder or path.rsplit("/", 1)[0], "file_mtime": mtime,
        "Flowcell": "FC1", "RunNumber": 1, "RunId": run_id, "ReadInfosForLanes": [],
        "ConversionResults": lanes,
        "UnknownBarcodes": [{"Lane": ln, "Barcodes": m} for ln, m in (unknown or {}).items()],
    }


def stats_frame(spark, files):
    return spark.createDataFrame(files, STATS_TABLE_SCHEMA)
