"""Product report queries: sales, the mart, its direct variant, one category, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import reports
from shoplens.sources.shop import ShopTables

REPORT_CATEGORY = "Electronics"


def _report_inputs(spark: SparkSession, folder: str):
    t = ShopTables(spark, folder)
    return t.order_lines, t.products, t.categories, t.reviews, t.activity_logs


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return reports.product_sales(t.order_lines, t.products, t.categories)


PRODUCT_SALES_SQL = """
SELECT l.product_id, p.name AS product, c.name AS category, sum(l.quantity)::BIGINT AS units_sold,
       sum(l.quantity * l.unit_price)::DECIMAL(31,2) AS revenue
FROM order_lines l JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
GROUP BY l.product_id, p.name, c.name ORDER BY revenue DESC
"""


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_report(*_report_inputs(spark, folder))


def _report_sql(rating: str, missing: str) -> str:
    return f"""
WITH s AS (SELECT l.product_id, p.name AS product, c.name AS category,
                  sum(l.quantity)::BIGINT AS units_sold,
                  sum(l.quantity * l.unit_price)::DECIMAL(31,2) AS revenue
           FROM order_lines l JOIN products p USING (product_id)
           JOIN categories c ON c.category_id = p.category_id
           GROUP BY l.product_id, p.name, c.name),
r AS (SELECT product_id, {rating} AS avg_rating, count(*) AS review_count
      FROM reviews GROUP BY product_id),
v AS (SELECT metadata.product_id AS product_id, count(*) AS view_count FROM activity_logs
      WHERE action = 'product_view' AND metadata.product_id IS NOT NULL GROUP BY 1)
SELECT s.product_id, s.product, s.category, s.units_sold, s.revenue,
       {missing} AS avg_rating, coalesce(r.review_count, 0)::BIGINT AS review_count,
       coalesce(v.view_count, 0)::BIGINT AS view_count
FROM s LEFT JOIN r USING (product_id) LEFT JOIN v USING (product_id)
ORDER BY s.revenue DESC, s.product_id
"""


# Mean ratings to one decimal in integer arithmetic: q = floor(10 * sum / n) and the
# remainder decide the rounding exactly (half away from zero for the mart, half to
# even for the direct report).
_Q = "((10 * sum(rating)) // count(*))"
_REM2 = "(2 * ((10 * sum(rating)) % count(*)))"
MEAN_RATING_HALF_UP_SQL = f"(({_Q} + CASE WHEN {_REM2} >= count(*) THEN 1 ELSE 0 END) / 10.0)::DOUBLE"
MEAN_RATING_HALF_EVEN_SQL = (
    f"(({_Q} + CASE WHEN {_REM2} > count(*) OR ({_REM2} = count(*) AND {_Q} % 2 = 1) "
    "THEN 1 ELSE 0 END) / 10.0)::DOUBLE")
PRODUCT_REPORT_SQL = _report_sql(MEAN_RATING_HALF_UP_SQL, "coalesce(r.avg_rating, 0.0)")
PRODUCT_REPORT_DIRECT_SQL = _report_sql(MEAN_RATING_HALF_EVEN_SQL, "r.avg_rating")


def product_report_direct(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_report_direct(*_report_inputs(spark, folder))


def report_for_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_for_category(product_report(spark, folder), REPORT_CATEGORY)


REPORT_FOR_CATEGORY_SQL = (
    "SELECT * FROM (" + PRODUCT_REPORT_SQL.replace("ORDER BY s.revenue DESC, s.product_id", "")
    + ") WHERE category = 'Electronics' ORDER BY revenue DESC, product_id")


def product_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return reports.product_profiles(t.products, t.categories, t.price_history, t.reviews)


def product_profile_lookup(spark: SparkSession, folder: str, ids) -> DataFrame:
    """Profiles of the asked ids only; an unknown id comes back with ``error`` set."""
    t = ShopTables(spark, folder)
    return reports.product_profiles(t.products, t.categories, t.price_history, t.reviews, ids=ids)

