"""Facility-wide checks: exactness of the heavy-hitter filter and the distinct-barcode estimate."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from laneqc.operators import facility as fac
from laneqc.operators import stats as st
from laneqc.plans import queries as q
from laneqc.sources.tables import Catalog


def test_heavy_hitters_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = [("R%d" % rnd.randint(1, 5), "B%d" % rnd.randint(1, 400), rnd.randint(1, 50)) for _ in range(3000)]
    rows += [("R1", "GGGGGGGG", 20000), ("R2", "GGGGGGGG", 15000)]  # one hot barcode
    df = spark.createDataFrame(rows, "RunId string, Barcode string, Reads bigint")
    total = sum(r[2] for r in rows)
    per = {}
    for _, b, n in rows:
        per[b] = per.get(b, 0) + n
    want = {b: n for b, n in per.items() if n >= 0.003 * total}
    got = {r.Barcode: r.Reads for r in fac.heavy_hitters(df, 0.003).collect()}
    assert got == want and "GGGGGGGG" in got


def test_distinct_estimate_close_to_exact(spark, small_dir):
    unknown = st.extract_unknown(Catalog(spark, small_dir).stats_files())
    exact = {r.RunId: r.n for r in unknown.groupBy("RunId").agg(F.count_distinct("Barcode").alias("n")).collect()}
    est = {r.RunId: r.N_barcodes for r in q.distinct_unknown_approx(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for run, n in exact.items():
        assert abs(est[run] - n) <= 0.2 * n


def test_heavy_hitter_query_meets_error_bound(spark, small_dir):
    unknown = st.extract_unknown(Catalog(spark, small_dir).stats_files())
    total = unknown.agg(F.sum("Reads")).first()[0]
    exact = {r.Barcode: r.R for r in unknown.groupBy("Barcode").agg(F.sum("Reads").alias("R")).collect()}
    got = {r.Barcode: r.Reads for r in q.unknown_heavy_hitters_approx(spark, small_dir).collect()}
    for b, n in exact.items():
        if n >= 0.001 * total:
            assert b in got
        if n < (0.001 - 0.0001) * total:
            assert b not in got
    for b, n in got.items():
        assert abs(n - exact[b]) <= 0.0001 * total


def test_recurrence_and_history(spark):
    occ = spark.createDataFrame(
        [("GGGG", "R1", 5), ("GGGG", "R1", 5), ("GGGG", "R2", 1), ("ACGT", "R3", 9)],
        "Barcode string, run string, Reads bigint",
    )
    assert [tuple(r) for r in fac.unknown_barcode_recurrence(occ, 2).collect()] == [("GGGG", 2, 11)]
    hist = spark.createDataFrame(
        [("CTRL", "R1", "", 1, 10), ("CTRL", "R1", "", 2, 20), ("CTRL", "R2", "/f", 1, 5), ("S1", "R1", "", 1, 7)],
        "Sample_ID string, run string, place string, Lane int, Reads bigint",
    )
    got = sorted(tuple(r) for r in fac.sample_history(hist).collect())
    assert got == [("CTRL", 2, 3, 35), ("S1", 1, 1, 7)]


def test_pooling_balance_by_hand(spark):
    summary = spark.createDataFrame(
        [("R", 1, "A", 100), ("R", 1, "B", 300), ("R", 1, "C", 5), ("R", 1, "CTRL", 10**6), ("R", 2, "D", 0)],
        "RunId string, Lane int, Sample_ID string, PF_clusters bigint",
    )
    got = {r.Lane: r for r in fac.pooling_balance(summary, "CTRL").collect()}
    one = got[1]
    assert (one.N_samples, one.Min_reads, one.Median_reads, one.Max_reads, one.N_low) == (3, 5, 100.0, 300, 1)
    mean = 405 / 3
    sd = (sum((x - mean) ** 2 for x in (100, 300, 5)) / 3) ** 0.5
    assert abs(one.Cv_reads - sd / mean) < 1e-12
    assert got[2].Cv_reads is None and got[2].N_low == 0
