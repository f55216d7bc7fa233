"""Data-quality queries over a folder of shop tables, with SQL stating each answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import engagement, quality
from shoplens.operators import reports as report_ops
from shoplens.sources.shop import ShopTables


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = ShopTables(spark, folder)
    return {name: t.table(name) for name in (
        "customers", "categories", "products", "shop_orders", "order_lines", "payments",
        "deliveries", "reviews")}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, folder))


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k}::BIGINT AS row_id FROM {t} WHERE {c} IS NULL"
    for t, k, cols in (
        ("customers", "customer_id", ("customer_id", "name", "city", "country",
                                      "payment_preference")),
        ("products", "product_id", ("product_id", "name", "category_id", "price", "stock")),
        ("shop_orders", "order_id", ("order_id", "customer_id", "order_date", "status")),
        ("order_lines", "line_id", ("line_id", "order_id", "product_id", "quantity",
                                    "unit_price")))
    for c in cols)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_tables(spark, folder))


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in (("customers", "customer_id"), ("customers", "email"),
                 ("categories", "category_id"), ("categories", "name"),
                 ("products", "product_id"), ("shop_orders", "order_id"),
                 ("order_lines", "line_id"), ("payments", "payment_id"),
                 ("deliveries", "delivery_id"), ("reviews", "review_id")))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_key(_tables(spark, folder))


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, c.{key}::BIGINT AS row_id, "
    f"c.{col}::BIGINT AS missing_value FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{col})"
    for child, key, col, parent, pkey in (
        ("shop_orders", "order_id", "customer_id", "customers", "customer_id"),
        ("order_lines", "line_id", "order_id", "shop_orders", "order_id"),
        ("order_lines", "line_id", "product_id", "products", "product_id"),
        ("products", "product_id", "category_id", "categories", "category_id"),
        ("payments", "payment_id", "order_id", "shop_orders", "order_id"),
        ("deliveries", "delivery_id", "order_id", "shop_orders", "order_id")))


def check_condition(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_condition(_tables(spark, folder))


CHECK_CONDITION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c} {op} 0' AS rule, {k}::BIGINT AS row_id FROM {t} WHERE NOT ({c} {op} 0)"
    for t, k, c, op in (("products", "product_id", "price", ">"),
                        ("products", "product_id", "stock", ">="),
                        ("order_lines", "line_id", "quantity", ">"),
                        ("order_lines", "line_id", "unit_price", ">"),
                        ("payments", "payment_id", "amount", ">")))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_allowed_values(_tables(spark, folder))


CHECK_ALLOWED_VALUES_SQL = """
SELECT 'shop_orders' AS table_name, order_id::BIGINT AS row_id, status AS value FROM shop_orders
WHERE status NOT IN ('pending', 'delivered', 'cancelled')
UNION ALL
SELECT 'payments', payment_id::BIGINT, status FROM payments
WHERE status NOT IN ('pending', 'succeeded', 'failed', 'refunded')
"""


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_type_bounds(_tables(spark, folder))


CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k}::BIGINT AS row_id, "
    f"length({c})::INTEGER AS length FROM {t} WHERE length({c}) > {w}"
    for t, k, c, w in (
        ("customers", "customer_id", "name", 100), ("customers", "customer_id", "city", 50),
        ("customers", "customer_id", "country", 50), ("customers", "customer_id", "phone", 20),
        ("customers", "customer_id", "payment_preference", 20),
        ("customers", "customer_id", "email", 150), ("products", "product_id", "name", 100),
        ("shop_orders", "order_id", "delivery_city", 50), ("payments", "payment_id", "method", 20),
        ("deliveries", "delivery_id", "city", 50), ("deliveries", "delivery_id", "address", 200),
        ("deliveries", "delivery_id", "status", 20)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine model tests on the report's staged models and the mart."""
    t = ShopTables(spark, folder)
    sales = report_ops.product_sales(t.order_lines, t.products, t.categories)
    scores = engagement.review_summary(t.reviews)
    views = engagement.product_views(t.activity_logs)
    mart = report_ops.assemble_report(sales, scores, views)
    return quality.model_tests({"stg_sales": sales, "stg_reviews": scores, "stg_views": views,
                                "product_report": mart}, quality.REPORT_MODEL_TESTS)


QUALITY_REPORT_SQL = """
WITH s AS (SELECT l.product_id, sum(l.quantity * l.unit_price) AS revenue
           FROM order_lines l JOIN products p USING (product_id)
           JOIN categories c ON c.category_id = p.category_id GROUP BY l.product_id),
r AS (SELECT product_id FROM reviews GROUP BY product_id),
v AS (SELECT metadata.product_id AS product_id FROM activity_logs WHERE action = 'product_view'
      GROUP BY 1)
SELECT 'stg_sales' AS model, 'product_id' AS "column", 'not_null' AS test,
       count(*) FILTER (WHERE product_id IS NULL) AS failures FROM s
UNION ALL SELECT 'stg_sales', 'product_id', 'unique', 0
UNION ALL SELECT 'stg_reviews', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM r
UNION ALL SELECT 'stg_reviews', 'product_id', 'unique', 0
UNION ALL SELECT 'stg_views', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM v
UNION ALL SELECT 'stg_views', 'product_id', 'unique', 0
UNION ALL SELECT 'product_report', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM s
UNION ALL SELECT 'product_report', 'product_id', 'unique', 0
UNION ALL SELECT 'product_report', 'revenue', 'not_null', count(*) FILTER (WHERE revenue IS NULL) FROM s
"""
