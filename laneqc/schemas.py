"""Spark schemas of the inputs.

``STATS_SCHEMA`` is the typed form of one statistics document (one object per
file).  Read counts are ``bigint`` throughout: lanes of modern flowcells hold
more than 2^31 clusters.
"""

from __future__ import annotations

from pyspark.sql import types as T

READ_METRIC = T.StructType([
    T.StructField("ReadNumber", T.IntegerType()),
    T.StructField("Yield", T.LongType()),
    T.StructField("YieldQ30", T.LongType()),
    T.StructField("QualityScoreSum", T.LongType()),
    T.StructField("TrimmedBases", T.LongType()),
])

INDEX_METRIC = T.StructType([
    T.StructField("IndexSequence", T.StringType()),
    T.StructField("MismatchCounts", T.MapType(T.StringType(), T.LongType())),
])

DEMUX_RESULT = T.StructType([
    T.StructField("SampleId", T.StringType()),
    T.StructField("SampleName", T.StringType()),
    T.StructField("IndexMetrics", T.ArrayType(INDEX_METRIC)),
    T.StructField("NumberReads", T.LongType()),
    T.StructField("Yield", T.LongType()),
    T.StructField("ReadMetrics", T.ArrayType(READ_METRIC)),
])

UNDETERMINED = T.StructType([
    T.StructField("NumberReads", T.LongType()),
    T.StructField("Yield", T.LongType()),
    T.StructField("ReadMetrics", T.ArrayType(READ_METRIC)),
])

CONVERSION_RESULT = T.StructType([
    T.StructField("LaneNumber", T.IntegerType()),
    T.StructField("TotalClustersRaw", T.LongType()),
    T.StructField("TotalClustersPF", T.LongType()),
    T.StructField("Yield", T.LongType()),
    T.StructField("DemuxResults", T.ArrayType(DEMUX_RESULT)),
    T.StructField("Undetermined", UNDETERMINED),
])

READ_INFOS_FOR_LANE = T.StructType([
    T.StructField("LaneNumber", T.IntegerType()),
    T.StructField("ReadInfos", T.ArrayType(T.StructType([
        T.StructField("Number", T.IntegerType()),
        T.StructField("NumCycles", T.IntegerType()),
        T.StructField("IsIndexedRead", T.BooleanType()),
    ]))),
])

UNKNOWN_BARCODES = T.StructType([
    T.StructField("Lane", T.IntegerType()),
    T.StructField("Barcodes", T.MapType(T.StringType(), T.LongType())),
])

# One statistics document as written by the base-calling software.
STATS_SCHEMA = T.StructType([
    T.StructField("Flowcell", T.StringType()),
    T.StructField("RunNumber", T.IntegerType()),
    T.StructField("RunId", T.StringType()),
    T.StructField("ReadInfosForLanes", T.ArrayType(READ_INFOS_FOR_LANE)),
    T.StructField("ConversionResults", T.ArrayType(CONVERSION_RESULT)),
    T.StructField("UnknownBarcodes", T.ArrayType(UNKNOWN_BARCODES)),
])

# File-level columns that the facility catalog adds to each document.
FILE_COLUMNS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("run_folder", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
])

STATS_TABLE_SCHEMA = T.StructType(FILE_COLUMNS.fields + STATS_SCHEMA.fields)

# CSV reports of the newer software: (report column, canonical name, type).
# Canonical names carry no spaces or signs, so SQL needs no quoting.
DEMUX_STATS_COLUMNS = [
    ("Lane", "Lane", T.IntegerType()),
    ("SampleID", "SampleID", T.StringType()),
    ("Index", "IndexSequence", T.StringType()),
    ("# Reads", "NumReads", T.LongType()),
    ("# Perfect Index Reads", "NumPerfectIndexReads", T.LongType()),
    ("# One Mismatch Index Reads", "NumOneMismatchIndexReads", T.LongType()),
    ("# Two Mismatch Index Reads", "NumTwoMismatchIndexReads", T.LongType()),
    ("% Reads", "PctReads", T.DoubleType()),
    ("% Perfect Index Reads", "PctPerfectIndexReads", T.DoubleType()),
    ("% One Mismatch Index Reads", "PctOneMismatchIndexReads", T.DoubleType()),
    ("% Two Mismatch Index Reads", "PctTwoMismatchIndexReads", T.DoubleType()),
]

QUALITY_METRICS_COLUMNS = [
    ("Lane", "Lane", T.IntegerType()),
    ("SampleID", "SampleID", T.StringType()),
    ("index", "index", T.StringType()),
    ("index2", "index2", T.StringType()),
    ("ReadNumber", "ReadNumber", T.StringType()),
    ("Yield", "Yield", T.LongType()),
    ("YieldQ30", "YieldQ30", T.LongType()),
    ("QualityScoreSum", "QualityScoreSum", T.LongType()),
    ("Mean Quality Score (PF)", "MeanQualityScorePF", T.DoubleType()),
    ("% Q30", "PctQ30", T.DoubleType()),
]

TOP_UNKNOWN_COLUMNS = [
    ("Lane", "Lane", T.IntegerType()),
    ("index", "index", T.StringType()),
    ("index2", "index2", T.StringType()),
    ("# Reads", "NumReads", T.LongType()),
    ("% of Unknown Barcodes", "PctOfUnknownBarcodes", T.DoubleType()),
    ("% of All Reads", "PctOfAllReads", T.DoubleType()),
]

INDEX_HOPPING_COLUMNS = [
    ("Lane", "Lane", T.IntegerType()),
    ("SampleID", "SampleID", T.StringType()),
    ("index", "index", T.StringType()),
    ("index2", "index2", T.StringType()),
    ("# Reads", "NumReads", T.LongType()),
    ("% of Hopped Reads", "PctOfHoppedReads", T.DoubleType()),
    ("% of All Reads", "PctOfAllReads", T.DoubleType()),
]

# Columns of a sample sheet data section, in the order the software writes them.
SHEET_COLUMNS = [
    "Lane", "Sample_ID", "Sample_Name", "Sample_Plate", "Sample_Well", "I7_Index_ID", "index",
    "I5_Index_ID", "index2", "Sample_Project", "Description", "Original_index",
    "Original_Sample_ID", "Original_Sample_Name",
]

# Data-section columns every sheet must carry.
REQUIRED_SHEET_COLUMNS = ["Sample_ID", "Sample_Name", "index", "Sample_Project"]


def struct_of(columns) -> T.StructType:
    """Schema with the canonical names of a report column list."""
    return T.StructType([T.StructField(name, dtype) for _, name, dtype in columns])
