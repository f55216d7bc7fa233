"""Orders and order lines: counts, revenue rollups, order-level views and top-k.

Revenue is always aggregated per order (or per product) before it meets another
table, so the join moves one row per order instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import line_amount, revenue_sum
from shoplens.operators.ranking import ranked
from shoplens.schemas import AMOUNT


def shop_counts(orders: DataFrame, customers: DataFrame, activity_logs: DataFrame,
                country: str, delivered: str = "delivered",
                country_measure: str = "customers_in_country") -> DataFrame:
    """Headline counts as (measure, value) rows; each table is scanned once, with partial
    counts per executor. ``country_measure`` names the count of customers in ``country``."""
    order_counts = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == delivered).alias("delivered_orders")
    ).selectExpr("stack(2, 'orders', orders, 'delivered_orders', delivered_orders) "
                 "AS (measure, value)")
    in_country = customers.agg(F.count_if(F.col("country") == country).alias("value")).select(
        F.lit(country_measure).alias("measure"), "value")
    logs = activity_logs.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("activity_logs").alias("measure"), "value")
    return (order_counts.unionByName(in_country).unionByName(logs)
            .select("measure", F.col("value").cast("bigint")))


def count_rows(df: DataFrame, where=None) -> DataFrame:
    """One row, ``rows``: the rows of ``df`` matching ``where`` (all rows without it)."""
    counted = F.count(F.lit(1)) if where is None else F.count_if(where)
    return df.agg(counted.alias("rows"))


def total_revenue(order_lines: DataFrame) -> DataFrame:
    return order_lines.agg(revenue_sum().alias("revenue"))


def revenue_per_order(order_lines: DataFrame) -> DataFrame:
    """Exact line revenue per order id (unknown orders included)."""
    return order_lines.groupBy("order_id").agg(revenue_sum().alias("revenue"))


def revenue_by_product(order_lines: DataFrame) -> DataFrame:
    return (order_lines.groupBy("product_id").agg(revenue_sum().alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last()))


def revenue_by_order(order_lines: DataFrame, above=None) -> DataFrame:
    out = revenue_per_order(order_lines)
    if above is not None:
        out = out.filter(F.col("revenue") > F.lit(above))
    return out.orderBy(F.col("revenue").desc(), F.col("order_id").asc())


def orders_by_status(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("status").asc()))


def revenue_by_city(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    per_order = revenue_per_order(order_lines)
    return (per_order.join(orders.select("order_id", "delivery_city"), "order_id")
            .groupBy("delivery_city").agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("delivery_city").asc()))


def orders_with_customer(orders: DataFrame, customers: DataFrame,
                         status: str | None = None) -> DataFrame:
    if status is not None:
        orders = orders.filter(F.col("status") == status)
    return (orders.join(customers.select("customer_id", "name"), "customer_id")
            .select("order_id", "name", "order_date", "status"))


def order_revenue_with_customer(order_lines: DataFrame, orders: DataFrame,
                                customers: DataFrame) -> DataFrame:
    per_order = revenue_per_order(order_lines)
    return (per_order.join(orders.select("order_id", "customer_id"), "order_id")
            .join(customers.select("customer_id", "name"), "customer_id")
            .select("order_id", "name", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("order_id").asc()))


def delivered_orders_above_average(orders: DataFrame, customers: DataFrame,
                                   order_lines: DataFrame, status: str = "delivered") -> DataFrame:
    """Delivered orders (known customer, at least one line) above the exact mean order.

    ``revenue > sum / n`` is tested as ``revenue * n > sum``, so no mean is rounded.
    """
    delivered = (orders.filter(F.col("status") == status)
                 .join(customers.select("customer_id", "name"), "customer_id")
                 .select("order_id", "name", "order_date"))
    revenue = revenue_per_order(order_lines).join(delivered, "order_id")
    total = revenue.agg(F.sum("revenue")).scalar()
    count = revenue.agg(F.count(F.lit(1))).scalar()
    return (revenue.filter(F.col("revenue") * count > total)
            .select("order_id", "name", "order_date", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("order_id").asc()))


def order_totals(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``(order_id, total_amount)`` for every order: its lines' exact total, 0.00 without lines."""
    per_order = order_lines.groupBy("order_id").agg(F.sum(line_amount()).alias("_t"))
    return (orders.select("order_id").join(per_order, "order_id", "left")
            .select("order_id", F.coalesce(F.col("_t"), F.lit(0)).cast(AMOUNT).alias("total_amount")))


def order_details(orders: DataFrame, customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    totals = order_totals(orders, order_lines)
    return (orders.join(customers.select("customer_id", "name"), "customer_id")
            .join(totals, "order_id")
            .select("order_id", "name", "order_date", "status", "delivery_city", "total_amount"))


def latest_order_per_customer(orders: DataFrame) -> DataFrame:
    """Newest order per customer, ties on the date going to the highest id.

    A max over a (date, id) struct is a plain aggregate with map-side partial
    results, so a customer with millions of orders costs one row per partition.
    """
    return (orders.groupBy("customer_id")
            .agg(F.max(F.struct("order_date", "order_id")).alias("_last"))
            .select("customer_id", F.col("_last.order_id").alias("order_id"),
                    F.col("_last.order_date").alias("order_date")))


def recent_orders(orders: DataFrame, n: int = 5, status: str | None = None) -> DataFrame:
    if status is not None:
        orders = orders.filter(F.col("status") == status)
    return (orders.orderBy(F.col("order_date").desc(), F.col("order_id").desc()).limit(n)
            .select("order_id", "customer_id", "order_date"))


def units_per_product(order_lines: DataFrame) -> DataFrame:
    return order_lines.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))


def best_sellers(products: DataFrame, order_lines: DataFrame, n: int = 3) -> DataFrame:
    units = units_per_product(order_lines).join(
        products.select("product_id", "name"), "product_id")
    return (units.orderBy(F.col("units_sold").desc(), F.col("product_id").asc()).limit(n)
            .select("product_id", "name", F.col("units_sold").cast("bigint")))


def products_never_ordered(products: DataFrame, order_lines: DataFrame,
                           null_aware: bool = False) -> DataFrame:
    """Products no line refers to (anti-join; null product ids in the lines match nothing).

    With ``null_aware`` the SQL ``NOT IN`` rule applies instead: a single null product
    id among the lines makes the answer empty.
    """
    referenced = (order_lines.select("product_id").filter(F.col("product_id").isNotNull())
                  .distinct())
    out = products.join(referenced, "product_id", "left_anti").select("product_id", "name")
    if not null_aware:
        return out
    nulls = order_lines.agg(F.count_if(F.col("product_id").isNull())).scalar()
    return out.filter(nulls == 0)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column`` (null, if present, is one value)."""
    return df.select(column).distinct()


def distinct_delivery_cities(orders: DataFrame) -> DataFrame:
    return distinct_values(orders, "delivery_city")


def product_city_grid(products: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` (product, delivery city) pairs in (product id, city) order.

    Only the ``n`` lowest product ids and the ``n`` first cities can appear, so both
    sides are cut to ``n`` rows by top-k first. Pair number ``(r - 1) * k + c`` (the
    r-th product, c-th city, k cities kept) is then matched by an equi-join on the
    city position; no product is ever paired with every city.
    """
    cities = (orders.select("delivery_city").distinct()
              .orderBy(F.col("delivery_city").asc_nulls_first()).limit(n))
    first = Window.orderBy(F.col("delivery_city").asc_nulls_first())
    cities = cities.select("delivery_city", F.row_number().over(first).alias("_c"),
                           F.count(F.lit(1)).over(Window.partitionBy()).alias("_k"))
    top_products = (products.select("product_id", F.col("name").alias("product"))
                    .orderBy("product_id").limit(n))
    by_id = Window.orderBy("product_id")
    top_products = (top_products.select("product_id", "product",
                                        F.row_number().over(by_id).alias("_r"))
                    .select("product_id", "product", "_r",
                            F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_c")))
    return (top_products.join(cities, "_c")
            .withColumn("_pos", (F.col("_r") - 1) * F.col("_k") + F.col("_c"))
            .filter(F.col("_pos") <= n)
            .orderBy("_pos")
            .select("product_id", "product", "delivery_city"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Position of each order among its customer's orders by (date, id).

    Numbered by ``ranked``, which splits a customer with very many orders over
    several tasks instead of sorting all of them in one.
    """
    base = orders.select("order_id", "customer_id", "order_date")
    out = ranked(base, [("order_date", True), ("order_id", True)], partition_by=["customer_id"],
                 method="row_number", out="seq")
    return out.select("order_id", "customer_id", "order_date", F.col("seq").cast("int"))
