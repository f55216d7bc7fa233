"""Customer questions: filters, the four outer-join shapes, semi/anti joins and revenue ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import revenue_sum
from shoplens.operators.ranking import ranked


def customers_by_country_and_payment(customers: DataFrame, country: str,
                                     methods: Sequence[str]) -> DataFrame:
    return (customers.filter((F.col("country") == country)
                             & F.col("payment_preference").isin(list(methods)))
            .select("customer_id", "name", "city", "payment_preference"))


def customers_by_payment(customers: DataFrame, method: str,
                         collation: str | None = None) -> DataFrame:
    """Customers preferring ``method``, by city then id.

    Cities sort in UTF-8 byte order unless a ``collation`` (such as ``"fr"``) is
    given, which sorts them as that language does (café, Écran, Sac).
    """
    city = F.col("city") if collation is None else F.collate(F.col("city"), collation)
    return (customers.filter(F.col("payment_preference") == method)
            .select("customer_id", "name", "city")
            .orderBy(city.asc_nulls_last(), F.col("customer_id").asc()))


def _names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "name")


def _ordering_customers(orders: DataFrame) -> DataFrame:
    """Distinct customer ids of the orders: a customer with a third of all orders
    becomes one row (partial aggregation), so semi and anti joins see no hot key."""
    return orders.select("customer_id").distinct()


# The outer-join shapes are written so that the orders side, where one customer may
# hold a large share of the rows, is always the side the adaptive planner can split:
# an inner join (either side splits) or the left side of a left outer join. A full
# outer join cannot split a hot key on either side, so it is built from those parts.

def customers_left_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (customer, order) match, plus each customer without orders with a null order."""
    matched = (orders.select("customer_id", "order_id").join(_names(customers), "customer_id")
               .select("customer_id", "name", "order_id"))
    alone = (_names(customers).join(_ordering_customers(orders), "customer_id", "left_anti")
             .select("customer_id", "name", F.lit(None).cast("bigint").alias("order_id")))
    return matched.unionByName(alone)


def customers_right_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its customer's name, null when the customer is unknown."""
    return (orders.select("customer_id", "order_id").join(_names(customers), "customer_id", "left")
            .select("order_id", "name"))


def customers_full_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Matches both ways: every order (customer columns null when unknown) plus every
    customer without orders."""
    c = _names(customers).withColumnRenamed("customer_id", "_known")
    every_order = (orders.select("customer_id", "order_id")
                   .join(c, F.col("customer_id") == F.col("_known"), "left")
                   .select(F.col("_known").alias("customer_id"), "name", "order_id"))
    alone = (_names(customers).join(_ordering_customers(orders), "customer_id", "left_anti")
             .select("customer_id", "name", F.lit(None).cast("bigint").alias("order_id")))
    return every_order.unionByName(alone)


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return _names(customers).join(_ordering_customers(orders), "customer_id", "left_semi")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return _names(customers).join(_ordering_customers(orders), "customer_id", "left_anti")


def order_count_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders are counted per customer first, then attached: one row per customer."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (_names(customers).join(counts, "customer_id", "left")
            .select("customer_id", "name",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("order_count")))


def repeat_customers(orders: DataFrame, customers: DataFrame | None = None,
                     more_than: int = 1) -> DataFrame:
    """Customer ids with more than ``more_than`` orders; with ``customers``, their names
    too (null for an unknown customer)."""
    counts = (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
              .filter(F.col("order_count") > more_than))
    if customers is None:
        return counts
    return (counts.join(_names(customers), "customer_id", "left")
            .select("customer_id", "name", "order_count"))


def revenue_per_customer(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Exact line revenue per customer id of the orders (known customer or not)."""
    per_order = order_lines.groupBy("order_id").agg(revenue_sum().alias("_r"))
    return (per_order.join(orders.select("order_id", "customer_id"), "order_id")
            .groupBy("customer_id").agg(F.sum("_r").cast("decimal(31,2)").alias("revenue")))


def customers_above_average_revenue(customers: DataFrame, orders: DataFrame,
                                    order_lines: DataFrame) -> DataFrame:
    """Customers above the exact mean customer revenue, tested as ``revenue * n > sum``."""
    revenue = revenue_per_customer(orders, order_lines)
    total = revenue.agg(F.sum("revenue")).scalar()
    count = revenue.agg(F.count(F.lit(1))).scalar()
    above = revenue.filter(F.col("revenue") * count > total).select("customer_id", "revenue")
    return above.join(_names(customers), "customer_id").select("customer_id", "name", "revenue")


def customer_revenue_rank(customers: DataFrame, orders: DataFrame,
                          order_lines: DataFrame) -> DataFrame:
    """Global revenue rank of every customer with a line (ties share, gaps follow)."""
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    revenue = revenue_per_customer(known, order_lines).join(_names(customers), "customer_id")
    out = ranked(revenue.select("customer_id", "name", "revenue"), [("revenue", False)],
                 method="rank", out="revenue_rank")
    return out.select("customer_id", "name", "revenue",
                      F.col("revenue_rank").cast("int").alias("revenue_rank"))


def pair_counts(df: DataFrame, key: str, member: str) -> DataFrame:
    """Per non-null ``key``: members and the number of unordered pairs of distinct members,
    ``n * (n - 1) / 2``, counted without listing any pair (one aggregate)."""
    members = (df.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count_distinct(member).alias("members")))
    return members.select(key, "members",
                          F.expr("members * (members - 1) div 2").alias("pairs"))
