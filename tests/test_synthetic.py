"""Generated tables are reproducible, independent of partitioning, and well formed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import synthetic
from shoplens.sources.shop import ShopTables
from support import folder

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_customers(spark):
    customers = ShopTables(spark, folder("sf0.001")).customers
    out = synthetic.generate_customers(customers, 500, 42, AS_OF.date())
    again = synthetic.generate_customers(customers.repartition(5), 500, 42, AS_OF.date())
    assert rows(out) == rows(again)
    assert rows(out) != rows(synthetic.generate_customers(customers, 500, 7, AS_OF.date()))
    top = customers.agg(F.max("customer_id")).first()[0]
    ids = sorted(r.customer_id for r in out.collect())
    assert ids == list(range(top + 1, top + 501))
    assert out.select("email").distinct().count() == 500
    assert out.filter(F.length("phone") > 20).count() == 0
    pairs = customers.select("city", "country").distinct()
    assert out.join(pairs, ["city", "country"], "left_anti").count() == 0
    oldest = AS_OF.date() - dt.timedelta(days=729)
    assert out.filter((F.col("signup_date") < oldest) | (F.col("signup_date") > AS_OF.date())).count() == 0


def test_activity_and_reviews(spark):
    t = ShopTables(spark, folder("sf0.001"))
    logs = synthetic.generate_activity(t.customers, t.products, 2000, 42, AS_OF)
    assert logs.count() == 2000
    assert logs.join(t.customers.select(F.col("customer_id").alias("user_id")), "user_id",
                     "left_anti").count() == 0
    assert logs.filter(F.col("metadata.device").isNull() | F.col("metadata.city").isNull()).count() == 0
    views = logs.filter(F.col("action").isin("product_view", "add_to_cart"))
    assert views.filter(F.col("metadata.product_id").isNull()).count() == 0
    window_start = AS_OF - dt.timedelta(days=90)
    assert logs.filter((F.col("ts") < window_start) | (F.col("ts") >= AS_OF)).count() == 0
    reviews = synthetic.generate_reviews(t.customers, t.products, 0.15, 42, AS_OF)
    distinct = t.customers.select("customer_id").distinct().count()
    assert reviews.count() == int(0.15 * distinct)
    assert reviews.select("customer_id").distinct().count() == reviews.count()
    assert reviews.filter(~F.col("rating").between(1, 5) | F.col("verified_purchase").isNull()).count() == 0
    assert rows(reviews) == rows(synthetic.generate_reviews(t.customers.repartition(3), t.products,
                                                            0.15, 42, AS_OF))
