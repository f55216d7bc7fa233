"""Jobs that build the dashboard marts and audits from a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, marts
from shoplens.plans.reports import MEAN_RATING_HALF_EVEN_SQL
from shoplens.session import new_run_dir
from shoplens.sources.files import publish_version, replace_table
from shoplens.sources.shop import ShopTables


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customer mart and return it as stored."""
    t = ShopTables(spark, folder)
    report = marts.customer_report(t.customers, t.orders, t.order_lines, t.reviews, t.activity_logs)
    return replace_table(spark, report, new_run_dir(spark, "customer_report"))


CUSTOMER_REPORT_SQL = """
SELECT customer_id, name, city, country,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS order_count,
       (SELECT max(order_date) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS last_order_date,
       coalesce((SELECT sum(quantity * unit_price) FROM order_lines JOIN shop_orders o USING (order_id)
                 WHERE o.customer_id = c.customer_id), 0) AS revenue,
       (SELECT count(*) FROM reviews r WHERE r.customer_id = c.customer_id) AS review_count,
       (SELECT count(*) FROM activity_logs a WHERE a.user_id = c.customer_id) AS event_count,
       (SELECT max(ts) FROM activity_logs a WHERE a.user_id = c.customer_id) AS last_seen
FROM customers c
"""


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily sales mart and return it as stored."""
    t = ShopTables(spark, folder)
    sales = marts.daily_sales(t.order_lines, t.orders, t.products, t.categories)
    return replace_table(spark, sales, new_run_dir(spark, "daily_sales"))


DAILY_SALES_SQL = """
SELECT order_date, c.name AS category, nfc_normalize(lower(trim(delivery_city, E' \\t\\n\\r'))) AS city,
       count(DISTINCT order_id) AS order_count, sum(quantity) AS units_sold, sum(quantity * unit_price) AS revenue
FROM order_lines l JOIN shop_orders o USING (order_id)
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
"""


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store payments that cannot count, with reasons, and return each order's balance."""
    t = ShopTables(spark, folder)
    publish_version(marts.payment_faults(t.payments, t.orders), new_run_dir(spark, "reconcile_orders") + "/quarantine")
    return marts.order_balances(t.orders, t.order_lines, t.payments)


RECONCILE_ORDERS_SQL = """
WITH paid AS (SELECT order_id, sum(amount) FILTER (status = 'succeeded') AS paid,
                     sum(amount) FILTER (status = 'refunded') AS refunded
              FROM payments WHERE amount > 0 GROUP BY order_id),
cost AS (SELECT order_id, sum(quantity * unit_price) AS total FROM order_lines GROUP BY order_id)
SELECT o.order_id, coalesce(total, 0), coalesce(paid, 0), coalesce(refunded, 0), coalesce(total, 0) - coalesce(paid, 0)
FROM shop_orders o LEFT JOIN cost USING (order_id) LEFT JOIN paid USING (order_id)
"""


def line_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return marts.line_price_audit(t.order_lines, t.orders, t.price_history)


LINE_PRICE_AUDIT_SQL = """
WITH listed AS (
    SELECT line_id, arg_max(h.price, (h.changed_at, h.price)) AS price
    FROM order_lines l JOIN shop_orders o USING (order_id)
    JOIN price_history h ON h.product_id = l.product_id AND CAST(h.changed_at AS DATE) <= o.order_date
    GROUP BY line_id)
SELECT l.line_id, l.product_id, l.unit_price, listed.price, l.unit_price - listed.price
FROM order_lines l LEFT JOIN listed USING (line_id)
"""


def shopping_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return marts.shopping_sessions(ShopTables(spark, folder).activity_logs)


SHOPPING_SESSIONS_SQL = """
WITH steps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, false) AS fresh
               FROM activity_logs),
visits AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM steps)
SELECT user_id, min(ts), max(ts), count(*), count(*) FILTER (action = 'product_view'),
       count(*) FILTER (action = 'add_to_cart'), count(*) FILTER (action = 'purchase')
FROM visits GROUP BY user_id, visit
"""


def product_profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reviews and price changes of all products of known categories, each ordered by
    product, and return one summary row per product.

    The stored tables are split by range, so many reviews of one product make several files.
    """
    t = ShopTables(spark, folder)
    root = new_run_dir(spark, "product_profile_summary")
    summary = marts.product_summary(t.products, t.categories, t.reviews)
    known = summary.select("product_id")
    prices = t.price_history.select("product_id", "price", "changed_at")
    for name, rows, order in (("reviews", t.reviews, "review_id"), ("prices", prices, "changed_at")):
        kept = rows.join(known, "product_id", "left_semi").select(*rows.columns)
        publish_version(kept.repartitionByRange("product_id", order).sortWithinPartitions("product_id", order),
                        f"{root}/{name}")
    return summary


PRODUCT_PROFILE_SUMMARY_SQL = f"""
WITH r AS (SELECT product_id, count(*) AS review_count, {MEAN_RATING_HALF_EVEN_SQL} AS avg_rating
           FROM reviews GROUP BY product_id)
SELECT p.product_id, p.name, p.price, p.stock, c.name AS category, coalesce(review_count, 0), avg_rating
FROM products p JOIN categories c USING (category_id) LEFT JOIN r ON r.product_id = p.product_id
"""


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The three products most often bought with each product."""
    return baskets.bought_together(ShopTables(spark, folder).order_lines)


BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS order_count
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id != b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, companion_id) AS position,
       companion_id, order_count
FROM pairs QUALIFY position <= 3
"""
