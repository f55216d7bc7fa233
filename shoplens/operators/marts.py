"""Dashboard marts and audits: customers, daily sales, payments, listed prices and visits.

Facts are reduced to the key they are joined on before any join, so figures of different
tables never multiply each other.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import revenue_sum, utc_date
from shoplens.operators.catalog import with_category_name
from shoplens.operators.engagement import review_summary
from shoplens.schemas import REVENUE
from shoplens.session import ship_by_value

PAYMENT_STATUSES = ("pending", "succeeded", "failed", "refunded")

ship_by_value(sys.modules[__name__])


def _or_zero(name: str, kind: T.DataType | str) -> Column:
    return F.coalesce(name, F.lit(0)).cast(kind).alias(name)


def customer_report(customers: DataFrame, orders: DataFrame, order_lines: DataFrame, reviews: DataFrame,
                    activity_logs: DataFrame) -> DataFrame:
    """One row per customer: orders, revenue, reviews and activity, 0 or null where there are none."""
    per_order = order_lines.groupBy("order_id").agg(revenue_sum().alias("revenue"))
    bought = (orders.join(per_order, "order_id", "left").groupBy("customer_id")
              .agg(F.count("*").alias("order_count"), F.max("order_date").alias("last_order_date"),
                   F.sum("revenue").alias("revenue")))
    reviewed = reviews.groupBy("customer_id").agg(F.count("*").alias("review_count"))
    seen = (activity_logs.groupBy(F.col("user_id").alias("customer_id"))
            .agg(F.count("*").alias("event_count"), F.max("ts").alias("last_seen")))
    out = customers.select("customer_id", "name", "city", "country")
    for facts in (bought, reviewed, seen):
        out = out.join(facts, "customer_id", "left")
    return out.select("customer_id", "name", "city", "country", _or_zero("order_count", "bigint"), "last_order_date",
                      _or_zero("revenue", REVENUE), _or_zero("review_count", "bigint"),
                      _or_zero("event_count", "bigint"), "last_seen")


@F.arrow_udf(T.StringType())
def place_name(names: pa.Array) -> pa.Array:
    """Names without outer white space, in lower case and composed (NFC) form."""
    coded = names.dictionary_encode()
    plain = [unicodedata.normalize("NFC", name.strip().lower()) for name in coded.dictionary.to_pylist()]
    return pa.array(plain, pa.string()).take(coded.indices)


def with_place_name(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the plain form of the place in ``column``, worked out once for each spelling."""
    names = df.select(F.col(column).alias("_spelt")).filter("_spelt is not null").distinct().withColumn(out, place_name("_spelt"))
    return df.drop(out).join(names, F.col(column) == F.col("_spelt"), "left").drop("_spelt")


def daily_sales(order_lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, units and revenue per day, category and delivery city.

    Covers the lines of known orders. Lines of unknown products or categories have a null
    category. Spellings of a city that differ in case, outer space or composition are one.
    """
    dated = with_place_name(orders.select("order_id", "order_date", "delivery_city"), "delivery_city", "city")
    named = (products.select("product_id", "category_id")
             .join(categories.select("category_id", F.col("name").alias("category")), "category_id"))
    # One row per order and category first: counting these counts distinct orders.
    per_order = (order_lines.join(named, "product_id", "left").groupBy("order_id", "category")
                 .agg(F.sum("quantity").alias("units"), revenue_sum().alias("revenue")))
    return (per_order.join(dated, "order_id").groupBy("order_date", "category", "city")
            .agg(F.count("*").alias("order_count"), F.sum("units").cast("bigint").alias("units_sold"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def payment_faults(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments that cannot count, with their ``reasons``."""
    known = orders.select("order_id", F.lit(True).alias("_known")).distinct()
    reasons = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), "unknown order_id"),
        F.when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "amount not above 0"),
        F.when(~F.coalesce(F.col("status").isin(*PAYMENT_STATUSES), F.lit(False)), "unknown status")))
    return (payments.join(known, "order_id", "left").select(*payments.columns, reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def order_balances(orders: DataFrame, order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order cost, what was paid and refunded, and what is still owed.

    Payments with an amount of 0 or less count nowhere, nor do those of unknown orders.
    """
    cost = order_lines.groupBy("order_id").agg(revenue_sum().alias("total_amount"))
    amount_of = lambda status: F.sum(F.when(F.col("status") == status, F.col("amount")))
    paid = payments.filter("amount > 0").groupBy("order_id").agg(
        amount_of("succeeded").alias("paid_amount"), amount_of("refunded").alias("refunded_amount"))
    out = orders.select("order_id").join(cost, "order_id", "left").join(paid, "order_id", "left")
    out = out.select("order_id", *[_or_zero(c, REVENUE) for c in ("total_amount", "paid_amount", "refunded_amount")])
    return out.withColumn("balance", (F.col("total_amount") - F.col("paid_amount")).cast(REVENUE))


def line_price_audit(order_lines: DataFrame, orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each line's price beside the product's listed price on the day of the order.

    The listed price is that of the latest change up to the end of that day (UTC), the highest
    of several at one instant. It is looked up once per product and day, not per line, so a
    best seller's lines are never gathered in one task.
    """
    dated = (order_lines.select("line_id", "order_id", "product_id", "unit_price")
             .join(orders.select("order_id", F.col("order_date").alias("day")), "order_id", "left"))
    latest = F.max(F.struct("changed_at", "price"))
    changes = (price_history.groupBy("product_id", utc_date(F.col("changed_at")).alias("day"))
               .agg(latest["price"].alias("price")))
    asked = dated.select("product_id", "day").dropna().distinct()
    days = (changes.withColumn("asked", F.lit(False))
            .unionByName(asked.withColumns({"price": F.lit(None), "asked": F.lit(True)})))
    # The window's frame ends with the rows of the same day, so a change on that day counts.
    so_far = Window.partitionBy("product_id").orderBy("day")
    listed = (days.withColumn("listed_price", F.last("price", ignorenulls=True).over(so_far))
              .filter("asked").select("product_id", "day", "listed_price"))
    gap = (F.col("unit_price") - F.col("listed_price")).cast("decimal(11,2)")
    return (dated.join(listed, ["product_id", "day"], "left")
            .select("line_id", "product_id", "unit_price", "listed_price", gap.alias("difference")))


def _joined_spans(spans: DataFrame, within: list[str], gap_minutes: int) -> DataFrame:
    """Join spans of time that follow one another by at most the gap; their counts add up."""
    in_order = Window.partitionBy(*within).orderBy("session_start")
    latest_end = F.lag("session_end").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = F.coalesce((F.col("session_start") > latest_end).cast("int"), F.lit(0))
    counts = [c for c in spans.columns if c.endswith("_count")]
    return (spans.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(in_order))
            .groupBy(*within, "_visit")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *[F.sum(c).alias(c) for c in counts]).drop("_visit"))


def shopping_sessions(activity_logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: events that follow one another by at most ``gap_minutes``.

    Events are first joined within each hour, then these few spans across hours, so even a
    user with a large part of all events is dealt to many tasks.
    """
    count = lambda action: F.coalesce((F.col("action") == action).cast("bigint"), F.lit(0))
    events = activity_logs.select(
        "user_id", F.date_trunc("hour", "ts").alias("_hour"), F.col("ts").alias("session_start"),
        F.col("ts").alias("session_end"), F.lit(1).cast("bigint").alias("event_count"),
        count("product_view").alias("view_count"), count("add_to_cart").alias("cart_count"),
        count("purchase").alias("purchase_count"))
    by_hour = _joined_spans(events, ["user_id", "_hour"], gap_minutes).drop("_hour")
    return _joined_spans(by_hour, ["user_id"], gap_minutes)


def product_summary(products: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each product of a known category with its number of reviews and exact mean rating."""
    scores = review_summary(reviews, half_even=True).select("product_id", "review_count", "avg_rating")
    return (with_category_name(products, categories).join(scores, "product_id", "left")
            .select("product_id", "name", "price", "stock", "category", _or_zero("review_count", "bigint"), "avg_rating"))
