"""Jobs on customers' ways to and from an order, each a function (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import journeys
from shoplens.session import in_parallel, new_run_dir
from shoplens.sources.files import replace_table
from shoplens.sources.shop import ShopTables


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return journeys.customer_cohorts(t.orders, t.order_lines)


CUSTOMER_COHORTS_SQL = """
WITH firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM shop_orders GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT CAST(cohort AS DATE), date_diff('month', cohort, order_date) AS months_later, any_value(size),
       count(DISTINCT customer_id),
       coalesce(sum((SELECT sum(quantity * unit_price) FROM order_lines l WHERE l.order_id = o.order_id)), 0)
FROM shop_orders o JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, months_later
"""


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return journeys.product_funnel(t.products, t.activity_logs, t.orders, t.order_lines)


PRODUCT_FUNNEL_SQL = """
WITH events AS (SELECT user_id, metadata.product_id AS product_id, action, ts FROM activity_logs),
views AS (SELECT product_id, user_id, min(ts) AS viewed FROM events WHERE action = 'product_view' GROUP BY ALL),
carts AS (SELECT product_id, user_id, min(ts) AS added FROM events JOIN views USING (product_id, user_id)
          WHERE action = 'add_to_cart' AND ts >= viewed GROUP BY ALL),
buyers AS (SELECT DISTINCT c.product_id, user_id FROM carts c JOIN shop_orders o ON o.customer_id = c.user_id
           JOIN order_lines l ON l.order_id = o.order_id AND l.product_id = c.product_id
           WHERE o.order_date >= CAST(timezone('UTC', added) AS DATE))
SELECT product_id, name, (SELECT count(*) FROM views v WHERE v.product_id = p.product_id),
       (SELECT count(*) FROM carts c WHERE c.product_id = p.product_id),
       (SELECT count(*) FROM buyers b WHERE b.product_id = p.product_id)
FROM products p
"""


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivery mart and return it as stored."""
    t = ShopTables(spark, folder)
    return replace_table(spark, journeys.delivery_report(t.deliveries, t.orders), new_run_dir(spark, "delivery_report"))


DELIVERY_REPORT_SQL = """
WITH d AS (SELECT nfc_normalize(lower(trim(d.city, E' \\t\\n\\r'))) AS city, d.status,
                  CASE WHEN d.status = 'delivered' THEN delivery_date - order_date END AS days
           FROM deliveries d LEFT JOIN shop_orders o USING (order_id))
SELECT city, count(*), count(*) FILTER (status = 'delivered'), count(*) FILTER (status = 'returned'), avg(days),
       CAST(quantile_disc(days, 0.9) AS INTEGER)
FROM d GROUP BY city
"""


def sales_by_listed_price(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return journeys.sales_by_listed_price(t.price_history, t.order_lines, t.orders)


SALES_BY_LISTED_PRICE_SQL = """
WITH listed AS (SELECT product_id, CAST(timezone('UTC', changed_at) AS DATE) AS valid_from,
                       arg_max(price, (changed_at, price)) AS price FROM price_history GROUP BY ALL),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS following FROM listed)
SELECT p.product_id, valid_from, following - 1 AS valid_to, price, count(DISTINCT s.order_id),
       coalesce(sum(quantity), 0), coalesce(sum(quantity * unit_price), 0)
FROM periods p LEFT JOIN (SELECT * FROM order_lines JOIN shop_orders USING (order_id)) s
  ON s.product_id = p.product_id AND order_date >= valid_from AND (following IS NULL OR order_date < following)
GROUP BY ALL
"""


def sales_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales fact table and its dimensions; return each line with what they say of it."""
    t = ShopTables(spark, folder)
    root = new_run_dir(spark, "sales_star_schema")
    tables = journeys.sales_star(t.order_lines, t.orders, t.customers, t.products, t.categories)
    stored = dict(zip(tables, in_parallel([
        lambda name=name, df=df: replace_table(spark, df, f"{root}/{name}") for name, df in tables.items()]), strict=True))
    sales = stored["sales"]
    for dimension, key in (("days", "day_key"), ("customers", "customer_key"), ("products", "product_key"), ("cities", "city_key")):
        sales = sales.join(stored[dimension], key)
    return sales.select("line_id", "order_date", "customer", "country", "product", "category", "city", "quantity", "revenue")


SALES_STAR_SCHEMA_SQL = """
SELECT line_id, order_date, u.name AS customer, u.country, p.name AS product, c.name AS category,
       nfc_normalize(lower(trim(delivery_city, E' \\t\\n\\r'))) AS city, quantity, quantity * unit_price AS revenue
FROM order_lines l LEFT JOIN shop_orders o USING (order_id) LEFT JOIN customers u ON u.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN categories c ON c.category_id = p.category_id
"""
