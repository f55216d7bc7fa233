"""Marts and audits on a few rows made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.operators import marts
from shoplens.plans import jobs
from shoplens.sources.files import read_current
from support import folder

LINES = "line_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)"
ORDERS = "order_id long, customer_id long, order_date date, status string, delivery_city string"
DAY = dt.date(2026, 3, 2)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_visits_end_after_more_than_the_gap(spark):
    times = ["09:50:00", "10:20:00", "10:20:00", "10:50:00.000001", "23:45:00"]
    rows = [(1, "product_view", at(f"2026-03-02T{t}")) for t in times] + [(1, "purchase", at("2026-03-03T00:15:00")), (2, "x", at("2026-03-02T10:00:00"))]
    logs = spark.createDataFrame(rows[::-1], "user_id long, action string, ts timestamp")
    got = marts.shopping_sessions(logs).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.event_count, r.view_count, r.cart_count, r.purchase_count) for r in got] == [
        (1, 3, 3, 0, 0), (1, 1, 1, 0, 0), (1, 2, 1, 0, 1), (2, 1, 0, 0, 0)]


def test_listed_price_is_the_last_one_up_to_the_day(spark):
    orders = spark.createDataFrame([(1, 1, DAY, "x", "a")], ORDERS)
    lines = spark.createDataFrame([(1, 1, 5, 1, Decimal(10)), (2, 1, 6, 1, Decimal(10)), (3, 1, None, 1, Decimal(10)), (4, 9, 5, 1, Decimal(10))], LINES)
    history = [(5, Decimal(7), at("2026-03-01T00:00:00")), (5, Decimal(8), at("2026-03-02T23:59:59")), (5, Decimal(9), at("2026-03-02T23:59:59")),
               (5, Decimal(99), at("2026-03-02T08:00:00")), (5, Decimal(3), at("2026-03-03T00:00:00")), (6, Decimal(4), at("2026-03-03T00:00:00"))]
    got = marts.line_price_audit(lines, orders, spark.createDataFrame(history, "product_id long, price decimal(10,2), changed_at timestamp"))
    assert {r.line_id: (r.listed_price, r.difference) for r in got.collect()} == {
        1: (Decimal(9), Decimal(1)), 2: (None, None), 3: (None, None), 4: (None, None)}


def test_spellings_of_a_city_are_one(spark):
    cities = ["Nuval\u00e9", " nuvale\u0301\t", "NUVAL\u00c9", None]
    orders = spark.createDataFrame([(i, 1, DAY, "x", c) for i, c in enumerate(cities)], ORDERS)
    lines = spark.createDataFrame([(i, i % 5, 1, 2, Decimal("1.50")) for i in range(10)], LINES)
    products = spark.createDataFrame([(2, 1)], "product_id long, category_id long")
    categories = spark.createDataFrame([(1, "c")], "category_id long, name string")
    got = marts.daily_sales(lines, orders, products, categories).collect()
    assert {tuple(r) for r in got} == {(DAY, None, "nuval\u00e9", 3, 12, Decimal("18.00")), (DAY, None, None, 1, 4, Decimal("6.00"))}


def test_payments_count_or_have_a_fault(spark):
    orders = spark.createDataFrame([(1, 1, DAY, "x", "a"), (2, 1, DAY, "x", "a")], ORDERS)
    lines = spark.createDataFrame([(1, 1, 1, 2, Decimal(5)), (2, 1, 1, 1, Decimal(5))], LINES)
    payments = [(1, 1, "succeeded", 4), (2, 1, "succeeded", 4), (3, 1, "refunded", 3), (4, 1, "succeeded", 0), (5, 1, "Succeeded", 9), (6, 7, "failed", -1)]
    paid = spark.createDataFrame([(i, o, s, Decimal(a)) for i, o, s, a in payments], "payment_id long, order_id long, status string, amount decimal(12,2)")
    assert {tuple(map(int, r)) for r in marts.order_balances(orders, lines, paid).collect()} == {(1, 15, 8, 3, 7), (2, 0, 0, 0, 0)}
    assert {r.payment_id: r.reasons for r in marts.payment_faults(paid, orders).collect()} == {
        4: ["amount not above 0"], 5: ["unknown status"], 6: ["unknown order_id", "amount not above 0"]}


def test_loads_store_their_row_count(spark, tmp_path):
    staged = jobs.stage_reviews(spark, folder("sf0.001"), root=str(tmp_path))
    assert read_current(spark, f"{tmp_path}/row_counts").first().row_count == staged.count()
