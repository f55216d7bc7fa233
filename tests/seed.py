"""A small hand-built shop whose answers are known, written as Parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from shoplens.schemas import SCHEMAS

UTC = dt.timezone.utc


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


CITIES = {1: ("Abidjan", "Côte d'Ivoire", "Wave"), 2: ("Bouaké", "Côte d'Ivoire", "Orange"),
          3: ("Dakar", "Sénégal", "MTN"), 4: ("Bamako", "Mali", "Cash"),
          5: ("Ouagadougou", "Burkina Faso", "Orange"), 6: ("Abidjan", "Côte d'Ivoire", "Card"),
          7: ("San Pedro", "Côte d'Ivoire", "Wave"), 8: ("Thiès", "Sénégal", "MTN")}
CATEGORIES = {"Electronics": 1, "Food": 2, "Textile": 3}
PRODUCTS = [(1, "Electronics", 85000, 40), (2, "Electronics", 12000, 60),
            (3, "Electronics", 9500, 100), (4, "Textile", 15000, 30), (5, "Textile", 25000, 20),
            (6, "Textile", 7000, 50), (7, "Food", 1500, 200), (8, "Food", 3500, 150),
            (9, "Food", 4000, 80), (10, "Food", 5000, 90)]
ORDERS = [(1, 1, "2026-06-01", "delivered", "Abidjan"), (2, 2, "2026-06-02", "delivered", "Bouaké"),
          (3, 3, "2026-06-03", "pending", "Dakar"), (4, 4, "2026-06-04", "cancelled", "Bamako"),
          (5, 1, "2026-06-10", "delivered", "Abidjan"),
          (6, 5, "2026-06-12", "delivered", "Ouagadougou"),
          (7, 6, "2026-06-15", "pending", "Abidjan"), (8, 7, "2026-06-18", "delivered", "San Pedro"),
          (9, 3, "2026-06-20", "delivered", "Dakar"), (10, 8, "2026-06-22", "pending", "Thiès")]
LINES = [(1, 1, 1, 1, 85000), (2, 1, 3, 2, 9500), (3, 2, 4, 3, 15000), (4, 3, 7, 10, 1500),
         (5, 4, 5, 1, 25000), (6, 5, 9, 4, 4000), (7, 6, 2, 2, 12000), (8, 6, 6, 1, 7000),
         (9, 7, 1, 1, 85000), (10, 8, 8, 5, 3500), (11, 9, 10, 3, 5000), (12, 10, 3, 1, 9500)]


def seed_rows() -> dict[str, list]:
    meta = SCHEMAS["activity_logs"]["metadata"].dataType
    none_meta = {f.name: None for f in meta.fields}
    return {
        "customers": [(i, f"Customer {i}", c, k, None, p, f"c{i}@example.test", None)
                      for i, (c, k, p) in CITIES.items()],
        "categories": [(i, n) for n, i in CATEGORIES.items()],
        "products": [(i, f"Product {i}", CATEGORIES[c], Decimal(p), s, None)
                     for i, c, p, s in PRODUCTS],
        "shop_orders": [(i, c, dt.date.fromisoformat(d), s, city) for i, c, d, s, city in ORDERS],
        "order_lines": [(i, o, p, q, Decimal(u)) for i, o, p, q, u in LINES],
        "payments": [], "deliveries": [],
        "activity_logs": [
            (1, "login", _ts("2026-07-20T08:15:00"),
             Row(**{**none_meta, "device": "mobile", "city": "Abidjan"})),
            (1, "product_view", _ts("2026-07-20T08:17:00"),
             Row(**{**none_meta, "device": "mobile", "product_id": 1})),
            (3, "purchase", _ts("2026-07-20T09:02:00"),
             Row(**{**none_meta, "order_id": 9, "amount": 15000.0, "payment_method": "MTN"}))],
        "price_history": [(1, Decimal(90000), _ts("2026-01-15T00:00:00")),
                          (1, Decimal(85000), _ts("2026-06-01T00:00:00")),
                          (4, Decimal(17000), _ts("2026-02-10T00:00:00")),
                          (4, Decimal(15000), _ts("2026-05-20T00:00:00"))],
        "reviews": [(1, 1, 1, 5, "Excellent", _ts("2026-06-05T00:00:00"), None),
                    (2, 3, 7, 4, "Bon produit", _ts("2026-06-25T00:00:00"), None)],
        "line_changes": [], "raw_documents": [],
    }


def write_tables(spark, folder: str, rows: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        data = [tuple(r) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
