"""Property tests of the exact-arithmetic and calendar helpers against
direct Python definitions, on many generated values in one Spark pass each."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffwise.functions import completed_months, rounded_ratio


def _months(start: dt.date, end: dt.date) -> int:
    """Whole calendar months from start to end, truncated toward zero."""
    if end < start:
        return -_months(end, start)
    months = (end.year - start.year) * 12 + (end.month - start.month)
    if end.day < start.day:
        months -= 1
    return months


cents = st.integers(min_value=-10**12, max_value=10**12)
counts = st.integers(min_value=1, max_value=10**7)
dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=200, max_size=200))
def test_rounded_ratio_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame([(Decimal(c) / 100, n) for c, n in pairs], "total decimal(18,2), n long")
    got = [r.v for r in df.select(rounded_ratio("total", "n", precision=18).alias("v")).collect()]
    for (c, n), value in zip(pairs, got):
        want = (Decimal(c) / 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == want, (c, n)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=300, max_size=300))
def test_completed_months_matches_calendar_definition(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.m for r in df.select(completed_months("a", "b").alias("m")).collect()]
    for (a, b), value in zip(pairs, got):
        assert value == _months(a, b), (a, b)
