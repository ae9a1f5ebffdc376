"""Compare a query's Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "laneqc" / "plans" / "sql"
TABLES = (
    "stats_files", "sample_sheets", "demux_stats", "quality_metrics",
    "top_unknown_barcodes", "index_hopping_counts", "index_summary", "manifests",
)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def norm(v):
    """Canonical, hashable form of a value: floats rounded, timestamps as naive UTC, maps sorted."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        # A struct compares like DuckDB's struct: (field, value) pairs by field name.
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rows]


def spark_rows(df):
    return [tuple(norm(x) for x in tuple(r)) for r in df.collect()]


def diff(df, data_dir: str, sql: str) -> str | None:
    """None when the multisets of rows agree, else a short description of the difference."""
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(data_dir, sql, df.columns))
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return f"spark {sum(got.values())} rows, sql {sum(want.values())}; only spark: {extra}; only sql: {missing}"
