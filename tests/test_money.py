"""Exact means round once, half away from zero or half to even, like Decimal does."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.money import mean_decimal, mean_rating

prices = st.lists(st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"),
                              places=2, allow_nan=False, allow_infinity=False),
                  min_size=1, max_size=30)
ratings = st.lists(st.integers(min_value=1, max_value=5), min_size=1, max_size=40)


def expected(values, places, rounding):
    mean = sum(values, Decimal(0)) / Decimal(len(values))
    return mean.quantize(Decimal(1).scaleb(-places), rounding=rounding)


@settings(max_examples=25, deadline=None)
@given(prices)
def test_price_means(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "price decimal(10,2)")
    row = df.agg(mean_decimal("price", 6, column_scale=2).alias("m6"),
                 mean_decimal("price", 2, column_scale=2).alias("m2"),
                 mean_decimal("price", 2, column_scale=2, half_even=True).alias("e2")).first()
    assert row.m6 == expected(values, 6, ROUND_HALF_UP)
    assert row.m2 == expected(values, 2, ROUND_HALF_UP)
    assert row.e2 == expected(values, 2, ROUND_HALF_EVEN)


@settings(max_examples=25, deadline=None)
@given(ratings)
def test_rating_means(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "rating int")
    row = df.agg(mean_rating().alias("up"), mean_rating(half_even=True).alias("even")).first()
    assert row.up == float(expected([Decimal(v) for v in values], 1, ROUND_HALF_UP))
    assert row.even == float(expected([Decimal(v) for v in values], 1, ROUND_HALF_EVEN))


def test_rating_halves(spark):
    # sums 17 over 4, 87 over 20 and 89 over 20: means 4.25, 4.35 and 4.45
    cases = {4.25: [5, 4, 4, 4], 4.35: [5] * 7 + [4] * 13, 4.45: [5] * 9 + [4] * 11}
    for mean, values in cases.items():
        df = spark.createDataFrame([(v,) for v in values], "rating int")
        row = df.agg(mean_rating().alias("up"), mean_rating(half_even=True).alias("even"),
                     F.avg("rating").alias("avg")).first()
        assert abs(row.avg - mean) < 1e-9
        assert (row.up, row.even) == {4.25: (4.3, 4.2), 4.35: (4.4, 4.4), 4.45: (4.5, 4.4)}[mean]
