"""Quality checks catch planted faults and pass clean rows."""

from __future__ import annotations

from decimal import Decimal

from seed import seed_rows
from shoplens.operators import quality
from shoplens.schemas import SCHEMAS


def test_null_rules_and_planted_faults(spark):
    rows = seed_rows()
    customers = rows["customers"][:4]
    # made-up faults: two null emails, two equal emails, a zero price, a zero stock
    customers[0] = customers[0][:6] + (None,) + customers[0][7:]
    customers[1] = customers[1][:6] + (None,) + customers[1][7:]
    customers[2] = customers[2][:6] + ("same@example.test",) + customers[2][7:]
    customers[3] = customers[3][:6] + ("same@example.test",) + customers[3][7:]
    products = rows["products"][:2]
    products[0] = products[0][:3] + (Decimal(0),) + products[0][4:]
    products[1] = products[1][:4] + (0,) + products[1][5:]
    tables = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in
              {"customers": customers, "products": products}.items()}
    unique = quality.check_unique(tables, [("customers", "email"), ("customers", "customer_id")])
    assert [tuple(r) for r in unique.collect()] == [("customers", "email", "same@example.test", 2)]
    failing = quality.check_condition(tables, [r for r in quality.VALUE_CHECKS
                                               if r[1] == "products"])
    assert [tuple(r) for r in failing.collect()] == [("products.price > 0", 1)]
    assert quality.check_not_null(tables, {"customers": ["email"]}).count() == 2


def test_model_tests_count_failures(spark):
    # made-up model rows: id 1 twice, two null ids, one null revenue
    mart = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, None), (None, 1.0), (None, 2.0)],
                                 "product_id long, revenue double")
    views = spark.createDataFrame([(3,), (3,), (4,)], "product_id long")
    out = quality.model_tests({"mart": mart, "views": views}, [
        ("mart", "product_id", "not_null"), ("mart", "product_id", "unique"),
        ("mart", "revenue", "not_null"), ("views", "product_id", "unique"),
        ("views", "product_id", "not_null")])
    got = {(r.model, r.column, r.test): r.failures for r in out.collect()}
    assert got == {("mart", "product_id", "not_null"): 2, ("mart", "product_id", "unique"): 1,
                   ("mart", "revenue", "not_null"): 1, ("views", "product_id", "unique"): 1,
                   ("views", "product_id", "not_null"): 0}
