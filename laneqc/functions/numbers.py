"""Column expressions for ratios and the report's number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(num, den) -> Column:
    """num / den * 100; null when the denominator is 0 or null (0-read samples are normal)."""
    return ratio(num, den) * F.lit(100.0)


def sum0(c) -> Column:
    """Sum where nulls add 0 and an all-null or empty group gives 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("bigint"))


def thousands(c) -> Column:
    """Integer text with ',' every three digits (1,234,567); null gives ''."""
    return F.coalesce(F.format_number(_col(c), 0), F.lit(""))


def fixed2(c) -> Column:
    """Value rounded to two decimals, '.' as decimal mark, no separators (12.30); null gives ''."""
    return F.coalesce(F.regexp_replace(F.format_number(_col(c), 2), ",", ""), F.lit(""))


def thousands2(c) -> Column:
    """Two decimals with ',' thousands separators (1,234.57); null gives ''."""
    return F.coalesce(F.format_number(_col(c), 2), F.lit(""))


def parse_thousands(c) -> Column:
    """Formatted integer text back to bigint: ',' removed; empty or invalid text gives null."""
    return F.expr("try_cast(regexp_replace({0}, ',', '') AS BIGINT)".format(_sql_name(c)))


def _sql_name(c) -> str:
    if not isinstance(c, str):
        raise TypeError("parse_thousands takes a column name")
    return f"`{c}`"
