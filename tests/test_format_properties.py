"""Report number formats equal Python's string formats on arbitrary values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from laneqc.functions.numbers import fixed2, thousands, thousands2

# Values on a rounding boundary, where half-up and Python's exact rounding differ.
BOUNDARY = [0.125, 2.675, 0.005, 1.005, -0.125, -2.675, 1e-9, 999999.995, 0.0, -0.0, 1234567.125]
doubles = st.one_of(
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
    st.sampled_from(BOUNDARY),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k / 1000 + 0.0005),
)
counts = st.integers(min_value=0, max_value=10**15)


@settings(max_examples=5, deadline=None)
@given(st.lists(doubles, min_size=1, max_size=300), st.lists(counts, min_size=1, max_size=300))
def test_formats_match_python(spark, xs, ns):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [tuple(r) for r in df.select(fixed2("x"), thousands2("x")).collect()]
    assert got == [("{:.2f}".format(x), "{:,.2f}".format(x)) for x in xs]
    df = spark.createDataFrame([(n,) for n in ns], "n bigint")
    assert [r[0] for r in df.select(thousands("n")).collect()] == ["{:,}".format(n) for n in ns]
