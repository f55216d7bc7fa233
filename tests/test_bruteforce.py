"""Queries whose answer has no SQL statement, checked against plain-Python versions on real tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from shoplens.plans import jobs, reports, upkeep
from support import folder

INTEGER = int


def _is_int(v):
    return isinstance(v, INTEGER) and not isinstance(v, bool)


def _is_date(v):
    if not (isinstance(v, dict) and list(v) == ["$date"] and isinstance(v["$date"], str)):
        return False
    try:
        dt.datetime.fromisoformat(v["$date"].replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _is_decimal(v):
    if not (isinstance(v, dict) and list(v) == ["$numberDecimal"]):
        return False
    try:
        Decimal(v["$numberDecimal"])
        return True
    except Exception:
        return False


RULES = {
    "activity_logs": [("user_id", _is_int, True), ("action", lambda v: isinstance(v, str), True),
                      ("timestamp", _is_date, True), ("metadata", lambda v: isinstance(v, dict), False)],
    "reviews": [("customer_id", _is_int, True), ("product_id", _is_int, True),
                ("rating", lambda v: _is_int(v) and 1 <= v <= 5, True),
                ("comment", lambda v: isinstance(v, str), False), ("date", _is_date, False),
                ("verified_purchase", lambda v: isinstance(v, bool), False)],
    "price_history": [("product_id", _is_int, True), ("price", _is_decimal, True),
                      ("changed_at", _is_date, True)],
}


def python_valid(collection: str, body: str) -> bool:
    try:
        doc = json.loads(body, parse_float=lambda text: ("float", text))
    except ValueError:
        return False
    if not isinstance(doc, dict) or collection not in RULES:
        return False
    for field, check, required in RULES[collection]:
        if field not in doc or doc[field] is None:
            if required or field in doc:
                return False
            continue
        if not check(doc[field]):
            return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    return folder(request.param)


def raw_rows(path):
    return pq.read_table(f"{path}/raw_documents.parquet").to_pylist()


def test_validate_documents(spark, data):
    want = Counter((r["object_id"], r["collection"], python_valid(r["collection"], r["body"]))
                   for r in raw_rows(data))
    got = Counter((r.object_id, r.collection, r.valid)
                  for r in jobs.validate_documents(spark, data).collect())
    assert got == want


def test_append_documents(spark, data):
    valid_reviews = [json.loads(r["body"]) for r in raw_rows(data)
                     if r["collection"] == "reviews" and python_valid("reviews", r["body"])]
    out = upkeep.append_documents(spark, data)
    appended = [r for r in out.collect() if r.review_id is None]
    key = Counter((d["customer_id"], d["product_id"], d["rating"], d.get("comment"),
                   d.get("verified_purchase"), d.get("source_app")) for d in valid_reviews)
    assert key == Counter((r.customer_id, r.product_id, r.rating, r.comment, r.verified_purchase,
                           r.source_app) for r in appended)
    stored = pq.read_table(f"{data}/reviews.parquet").num_rows
    assert out.count() == stored + len(valid_reviews)
    assert out.filter("review_id IS NOT NULL AND source_app IS NOT NULL").count() == 0


def test_product_profiles(spark, data):
    products = {r["product_id"]: r for r in pq.read_table(f"{data}/products.parquet").to_pylist()}
    categories = {r["category_id"]: r["name"]
                  for r in pq.read_table(f"{data}/categories.parquet").to_pylist()}
    prices, reviews = {}, {}
    for r in pq.read_table(f"{data}/price_history.parquet").to_pylist():
        prices.setdefault(r["product_id"], []).append(r)
    for r in pq.read_table(f"{data}/reviews.parquet").to_pylist():
        reviews.setdefault(r["product_id"], []).append(r)
    got = {r.product_id: r for r in reports.product_profiles(spark, data).collect()}
    expected_ids = {i for i, p in products.items() if p["category_id"] in categories}
    assert set(got) == expected_ids
    for pid in expected_ids:
        row = got[pid]
        assert row.category == categories[products[pid]["category_id"]]
        history = sorted(prices.get(pid, []), key=lambda r: r["changed_at"])
        assert Counter((p.price, p.date) for p in row.price_history) == Counter(
            (h["price"], h["changed_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d"))
            for h in history)
        assert [p.date for p in row.price_history] == sorted(p.date for p in row.price_history)
        mine = reviews.get(pid, [])
        assert Counter((r.review_id, r.rating, r.comment) for r in row.reviews) == Counter(
            (r["review_id"], r["rating"], r["comment"]) for r in mine)
        if mine:
            mean = (Decimal(sum(r["rating"] for r in mine)) / len(mine)).quantize(
                Decimal("0.1"), rounding=ROUND_HALF_EVEN)
            assert row.avg_rating == float(mean)
        else:
            assert row.avg_rating is None
