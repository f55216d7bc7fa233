"""Golden answers on the hand-built seed shop."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seed import seed_rows, write_tables
from support import folder
from shoplens.operators import catalog, customers, engagement, sales
from shoplens.operators import reports as reports_ops
from shoplens.plans import analytics, reports, upkeep
from shoplens.schemas import SCHEMAS
from shoplens.sources.shop import ShopTables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("seed")), seed_rows())
    return folder, ShopTables(spark, folder)


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_counts_and_revenue(shop):
    _, t = shop
    counts = dict(values(sales.shop_counts(t.orders, t.customers, t.activity_logs,
                                           "Côte d'Ivoire"), "measure", "value"))
    assert counts == {"orders": 10, "delivered_orders": 6, "customers_in_country": 4,
                      "activity_logs": 3}
    assert values(sales.total_revenue(t.order_lines), "revenue") == [(Decimal("363000.00"),)]
    assert values(catalog.average_price(t.products), "avg_price") == [(Decimal("16750.000000"),)]


def test_category_aggregates(spark, shop):
    folder, _ = shop
    got = {r.category: (r.product_count,) for r in
           analytics.product_count_by_category(spark, folder).collect()}
    assert got == {"Electronics": (3,), "Textile": (3,), "Food": (4,)}
    means = dict(values(analytics.average_price_by_category(spark, folder), "category", "avg_price"))
    assert means == {"Electronics": Decimal("35500.00"), "Textile": Decimal("15666.67"),
                     "Food": Decimal("3500.00")}
    assert values(analytics.large_categories(spark, folder), "category") == [("Food",)]


def test_orders_and_customers(spark, shop):
    folder, t = shop
    assert sorted(values(analytics.repeat_customers(spark, folder), "customer_id", "order_count")) \
        == [(1, 2), (3, 2)]
    assert values(analytics.orders_by_status(spark, folder), "status", "order_count") == [
        ("delivered", 6), ("pending", 3), ("cancelled", 1)]
    totals = dict(values(upkeep.backfill_order_totals(spark, folder), "order_id", "total_amount"))
    assert [totals[i] for i in range(1, 11)] == [Decimal(v) for v in (
        104000, 45000, 15000, 25000, 16000, 31000, 85000, 17500, 15000, 9500)]
    assert values(analytics.revenue_by_city(spark, folder), "delivery_city", "revenue") == [
        ("Abidjan", 205000), ("Bouaké", 45000), ("Ouagadougou", 31000), ("Dakar", 30000),
        ("Bamako", 25000), ("San Pedro", 17500), ("Thiès", 9500)]
    assert values(analytics.delivered_orders_above_average(spark, folder), "order_id") == [(1,), (2,)]
    assert values(analytics.customers_without_orders(spark, folder), "customer_id") == []
    assert values(analytics.products_never_ordered(spark, folder), "product_id") == []
    assert sorted(values(analytics.products_above_average_price(spark, folder), "product_id")) == [
        (1,), (5,)]
    assert sorted(values(analytics.customers_above_average_revenue(spark, folder),
                         "customer_id")) == [(1,), (6,)]


def test_windows_and_top_k(spark, shop):
    folder, _ = shop
    latest = dict(values(analytics.latest_order_per_customer(spark, folder), "customer_id",
                         "order_id"))
    assert [latest[c] for c in range(1, 9)] == [5, 2, 9, 4, 6, 7, 8, 10]
    ranked = analytics.customer_revenue_rank(spark, folder).orderBy("revenue_rank", "customer_id")
    assert [r.customer_id for r in ranked.collect()] == [1, 6, 2, 5, 3, 4, 7, 8]
    extremes = {r.category: (r.most_expensive, r.cheapest)
                for r in analytics.category_price_extremes(spark, folder).collect()}
    assert extremes == {"Electronics": ("Product 1", "Product 3"),
                        "Textile": ("Product 5", "Product 6"), "Food": ("Product 10", "Product 7")}
    assert values(analytics.recent_orders(spark, folder), "order_id") == [(9,), (8,), (6,), (5,), (2,)]
    assert values(analytics.cheapest_products(spark, folder), "product_id") == [(7,), (8,), (9,)]
    assert values(analytics.best_sellers(spark, folder), "product_id", "units_sold") == [
        (7, 10), (8, 5), (9, 4)]


def test_activity(shop):
    _, t = shop
    assert values(engagement.activity_by_city(t.activity_logs), "city", "events") == [("Abidjan", 1)]
    assert values(engagement.activity_by_device(t.activity_logs), "device", "events") == [
        ("mobile", 2)]


def test_product_report(spark, shop):
    folder, _ = shop
    got = values(reports.product_report(spark, folder), "product_id", "units_sold", "revenue",
                 "avg_rating", "review_count", "view_count")
    assert got == [(1, 2, 170000, 5.0, 1, 1), (4, 3, 45000, 0.0, 0, 0), (3, 3, 28500, 0.0, 0, 0),
                   (5, 1, 25000, 0.0, 0, 0), (2, 2, 24000, 0.0, 0, 0), (8, 5, 17500, 0.0, 0, 0),
                   (9, 4, 16000, 0.0, 0, 0), (7, 10, 15000, 4.0, 1, 0), (10, 3, 15000, 0.0, 0, 0),
                   (6, 1, 7000, 0.0, 0, 0)]
    direct = values(reports.product_report_direct(spark, folder), "product_id", "avg_rating")
    assert direct[0] == (1, 5.0) and direct[1] == (4, None)


def test_product_profiles(spark, shop):
    folder, _ = shop
    profiles = {r.product_id: r for r in
                reports.product_profile_lookup(spark, folder, [1, 2, 99]).collect()}
    one = profiles[1]
    assert [(p.price, p.date) for p in one.price_history] == [
        (Decimal("90000.00"), "2026-01-15"), (Decimal("85000.00"), "2026-06-01")]
    assert len(one.reviews) == 1 and one.avg_rating == 5.0 and one.error is None
    assert profiles[2].price_history == [] and profiles[2].reviews == []
    assert profiles[2].avg_rating is None
    assert profiles[99].error is not None and profiles[99].name is None


def test_customers_joins(shop):
    _, t = shop
    assert customers.customers_with_orders(t.customers, t.orders).count() == 8
    left = customers.customers_left_orders(t.customers, t.orders)
    assert left.filter(F.col("order_id").isNull()).count() == 0 and left.count() == 10


def test_null_aware_never_ordered(spark, shop):
    _, t = shop
    lines = t.order_lines.unionByName(spark.createDataFrame(
        [(99, 1, None, 1, Decimal(1))], t.order_lines.schema))
    extra = t.products.unionByName(spark.createDataFrame(
        [(11, "Product 11", 2, Decimal(5), 1, None)], t.products.schema))
    assert [r.product_id for r in sales.products_never_ordered(extra, lines).collect()] == [11]
    assert sales.products_never_ordered(extra, lines, null_aware=True).count() == 0


def test_profiles_as_json(spark, shop):
    folder, _ = shop
    import json
    docs = {r.product_id: json.loads(r.document) for r in reports_ops.profiles_as_json(
        reports.product_profile_lookup(spark, folder, [2])).collect()}
    assert docs[2]["price_history"] == [] and docs[2]["avg_rating"] is None


def test_city_order_bytes_or_language(spark):
    rows = [(1, "A", "Écran", "X", None, "Wave", None, None), (2, "B", "Sac", "X", None, "Wave", None, None),
            (3, "C", "café", "X", None, "Wave", None, None)]
    people = spark.createDataFrame(rows, SCHEMAS["customers"])
    by_bytes = [r.city for r in customers.customers_by_payment(people, "Wave").collect()]
    by_french = [r.city for r in customers.customers_by_payment(people, "Wave", "fr").collect()]
    assert by_bytes == ["Sac", "café", "Écran"] and by_french == ["café", "Écran", "Sac"]


def test_report_revenue_adds_up(spark):
    """Report revenue plus revenue of lines without a known product and category is the
    total revenue of all lines."""
    path = folder("sf0.01")
    t = ShopTables(spark, path)
    report = reports.product_report(spark, path).agg(F.sum("revenue")).first()[0]
    total = analytics.total_revenue(spark, path).first()[0]
    known = t.products.join(t.categories.select("category_id"), "category_id", "left_semi")
    orphan = (t.order_lines.join(known.select("product_id"), "product_id", "left_anti")
              .agg(F.sum(F.col("quantity") * F.col("unit_price"))).first()[0])
    assert report + (orphan or 0) == total


def test_pair_counts(spark, shop):
    folder, _ = shop
    cities = {r.city: (r.members, r.pairs) for r in analytics.same_city_pair_counts(spark, folder).collect()}
    assert cities["Abidjan"] == (2, 1) and cities["Dakar"] == (1, 0)
    categories = {r.category_id: r.pairs for r in
                  analytics.same_category_pair_counts(spark, folder).collect()}
    assert sum(categories.values()) == 12


def test_count_rows_and_repeat_ids(shop):
    _, t = shop
    assert sales.count_rows(t.orders).first().rows == 10
    assert sales.count_rows(t.orders, F.col("status") == "delivered").first().rows == 6
    assert sorted(tuple(r) for r in customers.repeat_customers(t.orders).collect()) == [(1, 2), (3, 2)]
