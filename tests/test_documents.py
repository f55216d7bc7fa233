"""Document validation, decoding and flattening."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shoplens.schemas import SCHEMAS
from shoplens.sources import documents

UTC = dt.timezone.utc
DATE = {"$date": "2026-05-07T12:49:21.814Z"}


def review(**fields):
    body = {"customer_id": 1, "product_id": 2, "rating": 4, "comment": "ok", "date": DATE}
    body.update(fields)
    return {k: v for k, v in body.items() if v is not ...}


# Made-up export rows for the test: (object id, collection, body text, expected valid).
CASES = [
    ("a1", "reviews", json.dumps(review()), True),
    ("a2", "reviews", json.dumps(review(rating=0)), False),
    ("a3", "reviews", json.dumps(review(rating=6)), False),
    ("a4", "reviews", json.dumps(review(rating="5")), False),
    ("a5", "reviews", json.dumps(review(rating=...)), False),
    ("a6", "reviews", json.dumps(review(rating=None)), False),
    ("a7", "reviews", json.dumps(review(source_app="kiosk")), True),
    ("a8", "reviews", json.dumps(review(customer_id="1")), False),
    ("a9", "reviews", json.dumps(review(verified_purchase=True, date=...)), True),
    ("b1", "reviews", '{"customer_id": 1, "product_id": 2, "rat', False),
    ("b2", "activity_logs", json.dumps({"user_id": 3, "action": "login", "timestamp": DATE}), True),
    ("b3", "activity_logs", json.dumps({"user_id": 3, "action": "login", "timestamp": DATE,
                                        "metadata": "mobile"}), False),
    ("b4", "activity_logs", json.dumps({"action": "login", "timestamp": DATE}), False),
    ("b5", "activity_logs", json.dumps({"user_id": 3, "action": "login",
                                        "timestamp": {"$date": "not a date"}}), False),
    ("c1", "price_history", json.dumps({"product_id": 5, "price": {"$numberDecimal": "12.30"},
                                        "changed_at": DATE}), True),
    ("c2", "price_history", json.dumps({"product_id": 5, "price": 12.3, "changed_at": DATE}), False),
    ("c3", "price_history", json.dumps([1, 2]), False),
    ("c5", "price_history", json.dumps({"product_id": 5, "price": {"$numberDecimal": "12.345"}, "changed_at": DATE}), False),
    ("d1", "reviews", '{"customer_id": 7, "product_id": 2, "rating": 4, "tag": 1, "tag": [2]}', True),
    ("c4", "unknown", json.dumps({"a": 1}), False),
]


@pytest.fixture(scope="module")
def raw(spark):
    at = dt.datetime(2026, 7, 1, tzinfo=UTC)
    return spark.createDataFrame([(o, c, b, at) for o, c, b, _ in CASES], SCHEMAS["raw_documents"])


def test_validation(raw):
    got = {r.object_id: (r.valid, r.reason) for r in documents.validate_documents(raw).collect()}
    for object_id, _, _, valid in CASES:
        assert got[object_id][0] is valid, (object_id, got[object_id])
        assert (got[object_id][1] is None) == valid


def test_decoded_reviews_have_declared_types(raw):
    decoded = documents.valid_documents(raw, "reviews")
    rows = {r.customer_id: r for r in decoded.collect()}
    assert decoded.count() == 4
    assert decoded.schema["reviewed_at"].dataType == SCHEMAS["reviews"]["reviewed_at"].dataType
    sources = sorted((r.source_app or "") for r in decoded.collect())
    assert sources == ["", "", "", "kiosk"]
    assert rows[1].reviewed_at is not None or rows[1].verified_purchase is True


def test_decoded_prices(raw):
    (row,) = documents.valid_documents(raw, "price_history").collect()
    assert str(row.price) == "12.30" and row.product_id == 5


@pytest.mark.parametrize("text, instant", [
    ("20260101T100000Z", "2026-01-01T10:00:00"), ("2026-01-01T10Z", "2026-01-01T10:00:00"),
    ("20260101", "2026-01-01T00:00:00"), ("2026-01-01T10:20:30,5+02", "2026-01-01T08:20:30.500000"),
    ("20260101T1020-0130", "2026-01-01T11:50:00"), ("2026-01-01", "2026-01-01T00:00:00"),
    ("2026011", None), ("20261301T10Z", None), ("2026-01-01T25Z", None), ("10:20", None)])
def test_forms_of_dates(spark, text, instant):
    body = json.dumps({"customer_id": 1, "product_id": 2, "rating": 5, "date": {"$date": text}})
    raw = spark.createDataFrame([("reviews", body)], "collection string, body string")
    found = [r.reviewed_at.isoformat() for r in documents.valid_documents(raw, "reviews").select(
        documents.F.col("reviewed_at").cast("timestamp_ntz")).collect()]
    assert found == ([instant] if instant else [])


def test_flatten(spark):
    df = spark.createDataFrame([(1, (2, (3,))), (4, None)], "a long, m struct<x: long, y: struct<z: long>>")
    flat = documents.flatten_documents(df)
    assert flat.columns == ["a", "m_x", "m_y_z"]
    assert sorted(map(tuple, flat.collect()), key=str) == [(1, 2, 3), (4, None, None)]


def test_flatten_rejects_collisions(spark):
    df = spark.createDataFrame([(1, (2,))], "m_x long, m struct<x: long>")
    with pytest.raises(ValueError):
        documents.flatten_documents(df)
