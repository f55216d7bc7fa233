"""Table upkeep jobs: each computes the next version of a table, writes it under a fresh
run folder in the shared folder and returns it read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import utc_date
from shoplens.operators import changes
from shoplens.session import in_parallel, new_run_dir
from shoplens.sources import documents
from shoplens.sources.daily import DAY, purge_before, read_days, replace_days
from shoplens.sources.files import publish_version
from shoplens.sources.shop import ShopTables

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)
ADDED_ON = dt.date(2026, 7, 1)
STOCK_PRODUCT = 3
NEW_COMMENT = "Updated: fast delivery and careful packing."


def _written(df: DataFrame, root: str, partition_by=()) -> DataFrame:
    """Write ``df`` as the next version under ``root`` and read it back."""
    path = publish_version(df, root, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid exported review documents (with their new fields) to reviews."""
    t = ShopTables(spark, folder)
    incoming = documents.valid_documents(t.raw_documents, "reviews")
    return _written(changes.append_rows(t.reviews, incoming),
                    new_run_dir(spark, "append_documents") + "/reviews")


def insert_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """A default delivery (status 'preparing') for every order that has none."""
    t = ShopTables(spark, folder)
    missing = (t.orders.join(t.deliveries.select("order_id"), "order_id", "left_anti")
               .select("order_id", F.col("delivery_city").alias("city")))
    out = changes.insert_with_defaults(t.deliveries, missing, "delivery_id", ["order_id"],
                                       {"status": F.lit("preparing")})
    return _written(out, new_run_dir(spark, "insert_with_defaults") + "/deliveries")


INSERT_WITH_DEFAULTS_SQL = """
SELECT * FROM deliveries
UNION ALL
SELECT (SELECT max(delivery_id) FROM deliveries) + row_number() OVER (ORDER BY o.order_id),
       o.order_id, o.delivery_city, NULL, 'preparing', NULL
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.order_id = o.order_id)
"""


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Lower product 3's stock by one."""
    products = ShopTables(spark, folder).products
    out = changes.update_where(products, F.col("product_id") == STOCK_PRODUCT,
                               {"stock": F.col("stock") - 1})
    return _written(out, new_run_dir(spark, "update_where") + "/products")


UPDATE_WHERE_SQL = """
SELECT product_id, name, category_id, price,
       CASE WHEN product_id = 3 THEN stock - 1 ELSE stock END AS stock, description
FROM products
"""


def update_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """New comment on the first review (lowest id) of the lowest review's customer and product."""
    reviews = ShopTables(spark, folder).reviews
    first = reviews.orderBy("review_id").limit(1)
    match = ((F.col("customer_id") == first.select("customer_id").scalar())
             & (F.col("product_id") == first.select("product_id").scalar()))
    out = changes.update_first_match(reviews, match, {"comment": F.lit(NEW_COMMENT)},
                                     "review_id", [F.col("review_id").asc()])
    return _written(out, new_run_dir(spark, "update_first_match") + "/reviews")


UPDATE_FIRST_MATCH_SQL = """
SELECT review_id, customer_id, product_id, rating,
       CASE WHEN review_id = (SELECT min(review_id) FROM reviews) THEN
            'Updated: fast delivery and careful packing.' ELSE comment END AS comment,
       reviewed_at, verified_purchase
FROM reviews
"""


def set_field(spark: SparkSession, folder: str) -> DataFrame:
    reviews = ShopTables(spark, folder).reviews
    return _written(changes.set_field(reviews, "verified_purchase", True),
                    new_run_dir(spark, "set_field") + "/reviews")


SET_FIELD_SQL = """
SELECT review_id, customer_id, product_id, rating, comment, reviewed_at, true AS verified_purchase
FROM reviews
"""


def evolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    products = ShopTables(spark, folder).products
    out = changes.evolve_columns(products, add={"added_on": (T.DateType(), ADDED_ON)},
                                 drop=["description"], cast={"stock": T.LongType()})
    return _written(out, new_run_dir(spark, "evolve_columns") + "/products")


EVOLVE_COLUMNS_SQL = """
SELECT product_id, name, category_id, price, stock::BIGINT AS stock, DATE '2026-07-01' AS added_on
FROM products
"""


def extract_city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the city table and the orders keyed by city id; return the orders."""
    orders = ShopTables(spark, folder).orders
    cities, keyed = changes.extract_dimension(orders, "delivery_city", "city_id")
    root = new_run_dir(spark, "extract_city_dimension")
    publish_version(cities, f"{root}/cities")
    return _written(keyed, f"{root}/shop_orders")


EXTRACT_CITY_DIMENSION_SQL = """
WITH c AS (SELECT delivery_city AS name, row_number() OVER (ORDER BY delivery_city COLLATE "C") AS city_id
           FROM (SELECT DISTINCT delivery_city FROM shop_orders WHERE delivery_city IS NOT NULL))
SELECT o.order_id, o.customer_id, o.order_date, o.status, c.city_id AS delivery_city_id
FROM shop_orders o LEFT JOIN c ON c.name = o.delivery_city
"""


def backfill_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return _written(changes.backfill_order_totals(t.orders, t.order_lines),
                    new_run_dir(spark, "backfill_order_totals") + "/shop_orders")


BACKFILL_ORDER_TOTALS_SQL = """
SELECT o.*, coalesce((SELECT sum(l.quantity * l.unit_price) FROM order_lines l
                      WHERE l.order_id = o.order_id), 0)::DECIMAL(12,2) AS total_amount
FROM shop_orders o
"""


def apply_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every line change at once; write the next line table, the change state (which
    keeps the last change of each line, deleted ones included) and the order totals."""
    t = ShopTables(spark, folder)
    result = changes.apply_line_changes(t.orders, t.order_lines, t.line_changes)
    root = new_run_dir(spark, "apply_line_changes")
    state = _written(result["state"], f"{root}/line_state")
    lines = _written(changes.live_lines(state).select(*t.order_lines.columns), f"{root}/order_lines")
    return _written(changes.order_totals(t.orders, lines), f"{root}/order_totals")


APPLY_LINE_CHANGES_SQL = """
WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY seq DESC) AS rn
                             FROM line_changes) WHERE rn = 1),
final AS (SELECT line_id, order_id, quantity, unit_price FROM order_lines
          WHERE line_id NOT IN (SELECT line_id FROM last)
          UNION ALL SELECT line_id, order_id, quantity, unit_price FROM last WHERE op <> 'delete')
SELECT o.order_id, coalesce((SELECT sum(f.quantity * f.unit_price) FROM final f
                             WHERE f.order_id = o.order_id), 0)::DECIMAL(12,2) AS total_amount
FROM shop_orders o
"""


def purge_old_logs(spark: SparkSession, folder: str, as_of: dt.datetime | None = AS_OF, days: int = 90) -> DataFrame:
    """Keep the logs by day, then forget those from before the ``days`` days up to ``as_of``.

    ``as_of`` is the present if None. Purging the kept table again reads the day of the cutoff
    alone. Returns the remaining logs.
    """
    logs = ShopTables(spark, folder).activity_logs
    root = new_run_dir(spark, "purge_old_logs") + "/activity_logs"
    replace_days(logs.withColumn(DAY, utc_date(F.col("ts"))), root)
    purge_before(spark, root, "ts", changes.retention_cutoff(as_of, days))
    return read_days(spark, root).select(*logs.columns)


PURGE_OLD_LOGS_SQL = """
SELECT * FROM activity_logs WHERE ts IS NULL OR ts >= TIMESTAMPTZ '2026-04-02 00:00:00+00'
"""


def apply_stock_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    result = changes.apply_stock_sales(t.products, t.order_lines, t.orders)
    root = new_run_dir(spark, "apply_stock_sales")
    publish_version(result["products"], f"{root}/products")
    return _written(result["decisions"], f"{root}/stock_decisions")


APPLY_STOCK_SALES_SQL = """
WITH s AS (SELECT l.line_id, l.product_id, p.stock,
                  row_number() OVER (PARTITION BY l.product_id ORDER BY o.order_date, l.line_id) AS pos
           FROM order_lines l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
           WHERE o.status = 'pending'),
t AS (SELECT product_id, count(*) FILTER (WHERE pos <= stock) AS taken FROM s GROUP BY product_id)
SELECT s.line_id, s.product_id, s.pos <= s.stock AS accepted, (s.stock - t.taken)::INTEGER AS new_stock
FROM s JOIN t USING (product_id)
"""


ORDER_TOTAL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION order_total(wanted_order BIGINT)
RETURNS DECIMAL(12,2)
RETURN SELECT CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(12,2))
       FROM {lines} WHERE order_id = wanted_order
"""


def register_order_total(spark: SparkSession, order_lines: DataFrame,
                         lines_view: str = "order_total_lines") -> None:
    """Register SQL function ``order_total(order_id)`` over ``order_lines``."""
    order_lines.createOrReplaceTempView(lines_view)
    spark.sql(ORDER_TOTAL_FUNCTION.format(lines=lines_view))


def order_total_function(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    register_order_total(spark, t.order_lines)
    t.orders.createOrReplaceTempView("order_total_orders")
    return spark.sql("SELECT order_id, order_total(order_id) AS total FROM order_total_orders")


ORDER_TOTAL_FUNCTION_SQL = """
SELECT o.order_id, coalesce((SELECT sum(l.quantity * l.unit_price) FROM order_lines l
                             WHERE l.order_id = o.order_id), 0)::DECIMAL(12,2) AS total
FROM shop_orders o
"""


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge customers with the same email; store them, the ids they had, and their orders,
    reviews and logs with the kept ids. Returns each kept customer with what belongs to it."""
    t = ShopTables(spark, folder)
    root = new_run_dir(spark, "merge_customers")
    ids = _written(changes.merged_ids(t.customers), f"{root}/customer_ids")
    kept = t.customers.join(ids.filter("customer_id = kept_id").select("customer_id"), "customer_id", "left_semi")
    tables = {"orders": (t.orders, "customer_id"), "reviews": (t.reviews, "customer_id"), "activity_logs": (t.activity_logs, "user_id")}
    stored = in_parallel([lambda: _written(kept, f"{root}/customers"), *[
        lambda name=name, df=df, column=column: _written(changes.with_kept_id(df, ids, column), f"{root}/{name}")
        for name, (df, column) in tables.items()]])
    out = stored[0]
    counts = {"merged_count": ids.select(F.col("kept_id").alias("customer_id"))} | {
        name: df.select(F.col(column).alias("customer_id")) for name, df, (_, column) in zip(
            ("order_count", "review_count", "event_count"), stored[1:], tables.values(), strict=True)}
    for name, rows in counts.items():
        out = out.join(rows.groupBy("customer_id").agg(F.count("*").alias(name)), "customer_id", "left")
    return out.fillna(0, subset=list(counts))


MERGE_CUSTOMERS_SQL = """
WITH k AS (SELECT *, coalesce(nullif(lower(trim(email, E' \\t\\n\\r')), ''), 'id ' || customer_id) AS same FROM customers),
ids AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY same) AS kept_id FROM k)
SELECT c.*, (SELECT count(*) FROM ids WHERE kept_id = c.customer_id),
       (SELECT count(*) FROM shop_orders o JOIN ids ON o.customer_id = ids.customer_id WHERE kept_id = c.customer_id),
       (SELECT count(*) FROM reviews r JOIN ids ON r.customer_id = ids.customer_id WHERE kept_id = c.customer_id),
       (SELECT count(*) FROM activity_logs a JOIN ids ON a.user_id = ids.customer_id WHERE kept_id = c.customer_id)
FROM customers c JOIN ids i ON i.customer_id = c.customer_id AND kept_id = c.customer_id
"""


def verify_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with their purchases checked against the orders, written as the next review table."""
    t = ShopTables(spark, folder)
    return _written(changes.verify_reviews(t.reviews, t.orders, t.order_lines), new_run_dir(spark, "verify_reviews") + "/reviews")


VERIFY_REVIEWS_SQL = """
SELECT * REPLACE (EXISTS (SELECT 1 FROM shop_orders o JOIN order_lines l USING (order_id)
                          WHERE o.customer_id = r.customer_id AND l.product_id = r.product_id AND o.status != 'cancelled'
                            AND (reviewed_at IS NULL OR order_date <= CAST(timezone('UTC', reviewed_at) AS DATE)))
                  AS verified_purchase)
FROM reviews r
"""


def request_payments(spark: SparkSession, folder: str, paid_at: dt.datetime | None = None) -> DataFrame:
    """Pending payments for what orders still owe, also added to the next payment table."""
    t = ShopTables(spark, folder)
    root = new_run_dir(spark, "request_payments")
    new = _written(changes.request_payments(t.orders, t.order_lines, t.payments, t.customers, paid_at), f"{root}/new_payments")
    kinds = [F.col(f.name).cast(f.dataType) for f in t.payments.schema.fields]
    publish_version(t.payments.unionByName(new.select(*kinds)), f"{root}/payments")
    return new


# All but the time of the payments, which is that of the run.
REQUESTED_PAYMENTS_SQL = """
WITH p AS (SELECT order_id, sum(amount) FILTER (status IN ('succeeded', 'pending')) AS paid,
                  coalesce(sum(amount) FILTER (status = 'refunded'), 0) AS refunded
           FROM payments WHERE amount > 0 GROUP BY order_id),
due AS (SELECT o.order_id, payment_preference AS method, coalesce(paid, 0) AS paid, coalesce(refunded, 0) AS refunded,
               (SELECT coalesce(sum(quantity * unit_price), 0) FROM order_lines l WHERE l.order_id = o.order_id) AS total
        FROM shop_orders o JOIN customers USING (customer_id) LEFT JOIN p ON p.order_id = o.order_id
        WHERE o.status != 'cancelled')
SELECT (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY order_id) AS payment_id,
       order_id, method, total - paid AS amount, 'pending' AS status
FROM due WHERE total > paid AND refunded = 0
"""
