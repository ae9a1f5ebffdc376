"""The facility catalog: one Parquet table per input kind.

A facility keeps every input file as a row of a Parquet table (statistics
documents with their nested schema, CSV report rows, raw sheet and summary
text).  ``Catalog`` opens those tables below one root folder; callers select
the columns they need so that Parquet reads only those (nested fields
included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneqc.schemas import STATS_TABLE_SCHEMA

TABLES = (
    "stats_files", "sample_sheets", "demux_stats", "quality_metrics",
    "top_unknown_barcodes", "index_hopping_counts", "index_summary", "manifests",
)


class SchemaMismatchError(ValueError):
    """A table does not carry the nested schema the jobs rely on."""


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    """Fail unless ``df`` has every column of ``columns`` (report column specs or names).

    The check reads the plan's schema only, before any data is read.
    """
    names = [c[1] if isinstance(c, tuple) else c for c in columns]
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise SchemaMismatchError(f"{what} lacks required columns {missing}")
    return df


class Catalog:
    """Opens the facility tables below ``root`` (``<root>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown table {name!r}")
        return self.spark.read.parquet(self.path(name))

    def stats_files(self, fields: list[str] | None = None) -> DataFrame:
        """Statistics documents; with ``fields``, only those (dotted) nested fields are read.

        Spark prunes nested fields through a plain field access but not
        through ``explode``, so a query that flattens samples names the
        sample fields it uses and the Parquet scan clips the rest.
        """
        if fields is None:
            return self.table("stats_files")
        return self.spark.read.schema(prune_schema(STATS_TABLE_SCHEMA, fields)).parquet(self.path("stats_files"))

    def sample_sheets(self) -> DataFrame:
        return self.table("sample_sheets")

    def demux_stats(self) -> DataFrame:
        return self.table("demux_stats")

    def quality_metrics(self) -> DataFrame:
        return self.table("quality_metrics")

    def top_unknown_barcodes(self) -> DataFrame:
        return self.table("top_unknown_barcodes")

    def index_hopping_counts(self) -> DataFrame:
        return self.table("index_hopping_counts")

    def index_summary(self) -> DataFrame:
        return self.table("index_summary")

    def manifests(self) -> DataFrame:
        return self.table("manifests")


def prune_schema(schema, fields: list[str]):
    """``schema`` cut down to the dotted field paths in ``fields`` (a path keeps everything below it).

    Arrays and maps are looked through: ``ConversionResults.DemuxResults.SampleId``
    keeps only the sample id inside the nested arrays.
    """
    from pyspark.sql import types as T

    def cut(dtype, paths):
        if any(not p for p in paths):
            return dtype
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(cut(dtype.elementType, paths), dtype.containsNull)
        if isinstance(dtype, T.StructType):
            kept = []
            for f in dtype.fields:
                below = [p[len(f.name) + 1:] if p != f.name else "" for p in paths if p == f.name or p.startswith(f.name + ".")]
                if below:
                    kept.append(T.StructField(f.name, cut(f.dataType, below), f.nullable))
            return T.StructType(kept)
        raise ValueError(f"cannot select {paths} inside {dtype.simpleString()}")

    missing = [p for p in fields if not _has_path(schema, p.split("."))]
    if missing:
        raise KeyError(f"unknown fields {missing}")
    return cut(schema, list(fields))


def _has_path(dtype, parts) -> bool:
    from pyspark.sql import types as T

    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if not parts:
        return True
    if not isinstance(dtype, T.StructType) or parts[0] not in dtype.fieldNames():
        return False
    return _has_path(dtype[parts[0]].dataType, parts[1:])


def _same_type(expected, actual) -> bool:
    from pyspark.sql import types as T

    if isinstance(expected, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        fields = {f.name: f.dataType for f in actual.fields}
        return all(f.name in fields and _same_type(f.dataType, fields[f.name]) for f in expected.fields)
    if isinstance(expected, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_type(expected.elementType, actual.elementType)
    if isinstance(expected, T.MapType):
        return (
            isinstance(actual, T.MapType)
            and _same_type(expected.keyType, actual.keyType)
            and _same_type(expected.valueType, actual.valueType)
        )
    return expected == actual


def require_stats_schema(stats: DataFrame) -> DataFrame:
    """Fail unless ``stats`` carries every field of the statistics schema with its type.

    The check runs on the plan's schema, before any data is read.
    """
    if not _same_type(STATS_TABLE_SCHEMA, stats.schema):
        raise SchemaMismatchError(
            "statistics table does not match the nested schema: " + stats.schema.simpleString()[:500]
        )
    return stats
