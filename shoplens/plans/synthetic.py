"""Synthetic data queries: generated tables shaped like the shop's own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import synthetic
from shoplens.sources.shop import ShopTables

SEED = 42
AS_OF_DAY = dt.date(2026, 7, 1)
AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
REVIEW_RATE = 0.15


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """As many new customers as the table holds, after its highest id."""
    customers = ShopTables(spark, folder).customers
    return synthetic.generate_customers(customers, customers.count(), SEED, AS_OF_DAY)


def generate_activity(spark: SparkSession, folder: str) -> DataFrame:
    """As many activity rows as the log table holds, for existing customers and products."""
    t = ShopTables(spark, folder)
    return synthetic.generate_activity(t.customers, t.products, t.activity_logs.count(), SEED, AS_OF)


def generate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return synthetic.generate_reviews(t.customers, t.products, REVIEW_RATE, SEED, AS_OF)
