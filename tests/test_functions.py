"""Column functions: number formats, sequences, Hamming distance."""

from __future__ import annotations

import pytest

from laneqc.functions.numbers import fixed2, parse_thousands, percent, thousands, thousands2
from laneqc.functions.sequence import (
    barcode_i1_rc, barcode_i2_rc, dual_barcode, hamming, index_label, reverse_complement,
)


def one(spark, expr_col, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr_col).collect()]


def test_formats_round_like_python(spark):
    vals = [0.125, 2.675, 1234567.891, 0.0, None, 10.0]
    got = one(spark, fixed2("x"), "x double", [(v,) for v in vals])
    assert got == ["0.12", "2.67", "1234567.89", "0.00", "", "10.00"]
    assert got[:2] == ["{:.2f}".format(0.125), "{:.2f}".format(2.675)]
    got = one(spark, thousands2("x"), "x double", [(v,) for v in vals])
    assert got == ["0.12", "2.67", "1,234,567.89", "0.00", "", "10.00"]


def test_thousands_and_back(spark):
    vals = [0, 999, 1000, 29157, 8624790, None]
    text = one(spark, thousands("x"), "x bigint", [(v,) for v in vals])
    assert text == ["0", "999", "1,000", "29,157", "8,624,790", ""]
    back = one(spark, parse_thousands("t"), "t string", [(t,) for t in text])
    assert back == [0, 999, 1000, 29157, 8624790, None]


def test_percent_zero_denominator_is_null(spark):
    got = one(spark, percent("a", "b"), "a bigint, b bigint", [(1, 4), (3, 0), (None, 2), (2, None)])
    assert got == [25.0, None, None, None]


def test_reverse_complement(spark):
    seqs = ["ACGT", "AACCN", "acgT", "", None, "GGGG-TT"]
    got = one(spark, reverse_complement("s"), "s string", [(s,) for s in seqs])
    assert got == ["ACGT", "NGGTT", "Agca", "", None, "AA-CCCC"]


def test_reverse_complement_is_involution(spark):
    seqs = ["GATTACA", "NNNN", "CTTGA+AGGT"]
    got = one(spark, reverse_complement(reverse_complement("s")), "s string", [(s,) for s in seqs])
    assert got == seqs


def test_barcode_forms(spark):
    rows = [("AACC+GGTT",), ("AACC",)]
    i1 = one(spark, barcode_i1_rc("b"), "b string", rows)
    i2 = one(spark, barcode_i2_rc("b"), "b string", rows)
    assert i1 == ["GGTT+GGTT", "GGTT"]
    assert i2 == ["AACC+AACC", ""]


def test_labels(spark):
    rows = [("AAAA", "CCCC"), ("AAAA", ""), ("AAAA", None)]
    assert one(spark, index_label("a", "b"), "a string, b string", rows) == ["AAAA-CCCC", "AAAA", "AAAA"]
    assert one(spark, dual_barcode("a", "b"), "a string, b string", rows) == ["AAAA+CCCC", "AAAA", "AAAA"]


def test_hamming(spark):
    rows = [("ACGT", "ACGT"), ("ACGT", "TGCA"), ("ACGT", "ACGa"), ("", "")]
    assert one(spark, hamming("a", "b"), "a string, b string", rows) == [0, 4, 1, 0]


def test_hamming_unequal_length_fails(spark):
    df = spark.createDataFrame([("ACGT", "ACG")], "a string, b string").select(hamming("a", "b"))
    with pytest.raises(Exception, match="unequal length"):
        df.collect()


def test_parse_thousands_invalid_is_null(spark):
    assert one(spark, parse_thousands("t"), "t string", [("",), ("12a",), ("1,2,3",)]) == [None, None, 123]
