"""Checks of sample sheets before demultiplexing: samples that would be lost or could not be told apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneqc.schemas import SHEET_COLUMNS

#: Two samples of a lane need at least this many different positions on one of their two indexes.
MIN_DIFFERENCES = 3


def _close(x: str, y: str, side: str, least: int) -> str:
    """SQL test that two indexes differ in fewer than ``least`` positions of the shorter one."""
    a, b = f"{x}.{side}", f"{y}.{side}"
    places = f"sequence(1, greatest(1, least(length({a}), length({b}))))"
    shorter = f"least(length({a}), length({b}))"
    return f"size(filter({places}, p -> p <= {shorter} AND substr({a}, p, 1) <> substr({b}, p, 1))) < {least}"


def colliding_indexes(rows: DataFrame, least: int = MIN_DIFFERENCES) -> DataFrame:
    """Index pairs ``(sheet_path, lane, i1, i2)`` too close to another row of their lane, on both indexes.

    Cut into ``least`` segments, two indexes with fewer differences agree on
    at least one.  So an index pair is only compared with those that share a
    segment of each side.  Indexes of unequal length are compared over the
    shorter one, hence an index is cut once for each length that its lane has.
    """
    lane = ["sheet_path", "lane"]
    pairs = rows.groupBy(*lane, "i1", "i2").agg(F.count(F.lit(1)).alias("n"))
    lengths = pairs.groupBy(*lane).agg(
        F.collect_set(F.length("i1")).alias("lengths1"), F.collect_set(F.length("i2")).alias("lengths2"))

    def segments(side: str) -> F.Column:
        start, end = (f"cast({k} * n div {least} AS int)" for k in ("k", "(k + 1)"))
        cut = f"substr(i{side}, {start} + 1, {end} - {start})"
        each = f"transform(sequence(0, {least - 1}), k -> struct(n, k, {cut}))"
        return F.expr(f"flatten(transform(filter(lengths{side}, n -> n <= length(i{side})), n -> {each}))")

    keyed = (
        pairs.join(lengths, lane)
        .withColumn("s1", F.explode(segments("1"))).withColumn("s2", F.explode(segments("2")))
        .groupBy(*lane, "s1", "s2").agg(F.collect_list(F.struct("i1", "i2")).alias("g")).where("size(g) > 1")
    )
    near = f"{_close('x', 'y', 'i1', least)} AND {_close('x', 'y', 'i2', least)}"
    found = F.expr(f"explode(filter(g, x -> exists(g, y -> (x.i1 <> y.i1 OR x.i2 <> y.i2) AND {near})))")
    close = keyed.select(*lane, found.alias("x")).select(*lane, "x.i1", "x.i2")
    return close.unionByName(pairs.where("n > 1").select(*lane, "i1", "i2")).distinct()


def sheet_problems(sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet row and problem: no id, repeated id, bad index or index collision.

    A lane is all rows of a sheet with equal lane text, whatever their
    project; rows without any value are skipped.
    """
    filled = F.expr(" OR ".join(f"`{c}` <> ''" for c in SHEET_COLUMNS))
    empty = lambda c: F.coalesce(c, F.lit(""))
    rows = sheet_rows.where(F.coalesce(filled, F.lit(False))).select(
        "sheet_path", "row_no", "Sample_ID", "Lane",
        F.coalesce(F.concat(F.lit("="), "Lane"), F.lit("")).alias("lane_key"),  # tells a null from an empty text
        empty("index").alias("i1"), empty("index2").alias("i2"),
    )
    keys = rows.select("sheet_path", F.col("lane_key").alias("lane"), "i1", "i2")
    close = colliding_indexes(keys).toDF("sheet_path", "lane_key", "i1", "i2").withColumn("collides", F.lit(True))
    named = rows.where("Sample_ID <> ''").groupBy("sheet_path", "lane_key", "Sample_ID").agg(F.count(F.lit(1)).alias("n_id"))
    checked = rows.join(named, ["sheet_path", "lane_key", "Sample_ID"], "left").join(close, ["sheet_path", "lane_key", "i1", "i2"], "left")
    problems = F.array_compact(F.array(
        F.when(empty("Sample_ID") == "", "no id"),
        F.when(F.col("n_id") > 1, "repeated id"),
        F.when(F.concat("i1", "i2").rlike("[^ACGT]"), "bad index"),
        F.when(F.col("collides"), "index collision"),
    ))
    return checked.select("sheet_path", "row_no", F.explode(problems).alias("Problem"), "Lane", "Sample_ID")
