"""Table changes: line changes and totals, defaults, updates, purges and stock sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seed import seed_rows
from shoplens.operators import changes
from shoplens.schemas import SCHEMAS

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def seed(spark):
    rows = seed_rows()
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name])
            for name in ("shop_orders", "order_lines", "products", "activity_logs", "reviews")}


def change_rows(spark, rows):
    at = dt.datetime(2026, 6, 30, tzinfo=UTC)
    full = [(seq, batch, op, line, order, product, qty,
             None if price is None else Decimal(price), at)
            for seq, batch, op, line, order, product, qty, price in rows]
    return spark.createDataFrame(full, SCHEMAS["line_changes"])


def totals_of(result):
    return {r.order_id: r.total_amount for r in result["totals"].collect()}


def test_moved_line_and_delete(spark, seed):
    moves = change_rows(spark, [(1, 1, "update", 2, 2, 3, 2, 9500),
                                (2, 1, "delete", 12, None, None, None, None)])
    got = totals_of(changes.apply_line_changes(seed["shop_orders"], seed["order_lines"], moves))
    assert got[1] == Decimal("85000.00") and got[2] == Decimal("64000.00")
    assert got[10] == Decimal("0.00") and got[5] == Decimal("16000.00")


def test_late_and_repeated_changes_do_nothing(spark, seed):
    base = [(5, 1, "delete", 12, None, None, None, None), (4, 1, "update", 12, 10, 3, 7, 100)]
    once = changes.apply_line_changes(seed["shop_orders"], seed["order_lines"],
                                      change_rows(spark, base))
    replay = change_rows(spark, base + base)
    twice = changes.apply_line_changes(seed["shop_orders"], seed["order_lines"], replay)
    assert totals_of(once) == totals_of(twice)
    assert totals_of(once)[10] == Decimal("0.00")
    state = once["state"]
    merged_again = changes.merge_line_changes(state, change_rows(spark, base))
    assert merged_again["touched"].count() == 0
    assert sorted(map(tuple, merged_again["state"].collect()), key=str) == \
        sorted(map(tuple, state.collect()), key=str)


def test_incremental_equals_full_recompute(spark, seed):
    feed = change_rows(spark, [(1, 1, "insert", 13, 3, 2, 1, 12000),
                               (2, 1, "update", 1, 4, 1, 2, 85000),
                               (3, 2, "update", 13, 5, 2, 3, 12000),
                               (4, 2, "delete", 3, None, None, None, None)])
    result = changes.apply_line_changes(seed["shop_orders"], seed["order_lines"], feed)
    final = changes.live_lines(result["state"])
    full = changes.backfill_order_totals(seed["shop_orders"], final)
    assert totals_of(result) == {r.order_id: r.total_amount for r in full.collect()}


def test_stock_is_taken_in_order_and_never_negative(spark):
    products = spark.createDataFrame(
        [(1, "Only one left", 1, Decimal(10), 1, None), (2, "Sold out", 1, Decimal(10), 0, None)],
        SCHEMAS["products"])
    orders = spark.createDataFrame(
        [(1, 1, dt.date(2026, 6, 1), "pending", None), (2, 1, dt.date(2026, 6, 2), "pending", None),
         (3, 1, dt.date(2026, 6, 3), "delivered", None)], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame(
        [(10, 2, 1, 1, Decimal(10)), (11, 1, 1, 5, Decimal(10)), (12, 3, 1, 1, Decimal(10)),
         (13, 1, 2, 1, Decimal(10))], SCHEMAS["order_lines"])
    result = changes.apply_stock_sales(products, lines, orders)
    decisions = {r.line_id: (r.accepted, r.new_stock) for r in result["decisions"].collect()}
    assert decisions == {11: (True, 0), 10: (False, 0), 13: (False, 0)}
    assert {r.product_id: r.stock for r in result["products"].collect()} == {1: 0, 2: 0}


def test_purge_keeps_the_cutoff_instant(spark, seed):
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    cutoff = as_of - dt.timedelta(days=90)
    logs = spark.createDataFrame(
        [(1, "login", cutoff, None), (2, "login", cutoff - dt.timedelta(seconds=1), None),
         (3, "login", None, None)], SCHEMAS["activity_logs"])
    kept = sorted(r.user_id for r in changes.purge_old_logs(logs, as_of).collect())
    assert kept == [1, 3]


def test_insert_with_defaults_numbers_after_max(spark):
    existing = spark.createDataFrame([(7, 1, "A", None, "shipped", None)], SCHEMAS["deliveries"])
    new = spark.createDataFrame([(5, None), (3, "B")], "order_id long, city string")
    out = changes.insert_with_defaults(existing, new, "delivery_id", ["order_id"],
                                       {"status": F.lit("preparing")})
    rows = sorted(map(tuple, out.collect()))
    assert rows == [(7, 1, "A", None, "shipped", None), (8, 3, "B", None, "preparing", None),
                    (9, 5, None, None, "preparing", None)]


def test_update_first_match_changes_one_row(spark, seed):
    reviews = seed["reviews"].unionByName(seed["reviews"].withColumn("review_id", F.lit(3).cast("long"))
                                          .filter("review_id = 3 AND customer_id = 1"))
    out = changes.update_first_match(
        reviews, (F.col("customer_id") == 1) & (F.col("product_id") == 1),
        {"comment": F.lit("new")}, "review_id", [F.col("review_id")])
    comments = {r.review_id: r.comment for r in out.collect()}
    assert comments == {1: "new", 2: "Bon produit", 3: "Excellent"}
    flags = changes.set_field(out, "verified_purchase", True)
    assert {r.verified_purchase for r in flags.collect()} == {True}


def test_extract_dimension_numbers_by_byte_order(spark):
    df = spark.createDataFrame([(1, "Écran"), (2, "Sac"), (3, "café"), (4, None), (5, "Sac")],
                               "id long, city string")
    dimension, keyed = changes.extract_dimension(df, "city", "city_id")
    assert sorted(map(tuple, dimension.collect())) == [(1, "Sac"), (2, "café"), (3, "Écran")]
    assert dict(map(tuple, keyed.collect())) == {1: 3, 2: 1, 3: 2, 4: None, 5: 1}


def test_evolve_columns(spark, seed):
    out = changes.evolve_columns(seed["products"], add={"added_on": (T.DateType(),
                                                                     dt.date(2026, 7, 1))},
                                 drop=["description"], cast={"stock": T.LongType()})
    assert out.columns == ["product_id", "name", "category_id", "price", "stock", "added_on"]
    assert out.schema["stock"].dataType == T.LongType()
    assert {r.added_on for r in out.collect()} == {dt.date(2026, 7, 1)}
