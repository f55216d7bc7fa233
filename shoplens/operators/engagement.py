"""Activity logs, reviews and price history: counts, summaries and per-entity timelines.

Group-bys here run on the largest table (activity logs) and on skewed keys (one
crawler account, one best-selling product); all are plain aggregates, so each
executor pre-aggregates its share and a hot key shuffles one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import mean_rating

PRODUCT_VIEW = "product_view"


def product_views(activity_logs: DataFrame, action: str = PRODUCT_VIEW) -> DataFrame:
    """View count per viewed product id; views without a product form one null group."""
    return (activity_logs.filter(F.col("action") == action)
            .groupBy(F.col("metadata.product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("view_count")))


def _count_by_metadata(activity_logs: DataFrame, field: str) -> DataFrame:
    key = F.col(f"metadata.{field}")
    return (activity_logs.filter(key.isNotNull())
            .groupBy(key.alias(field)).agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("events").desc(), F.col(field).asc()))


def activity_by_city(activity_logs: DataFrame) -> DataFrame:
    return _count_by_metadata(activity_logs, "city")


def activity_by_device(activity_logs: DataFrame) -> DataFrame:
    return _count_by_metadata(activity_logs, "device")


def review_summary(reviews: DataFrame, half_even: bool = False) -> DataFrame:
    """Mean rating (one decimal) and review count per reviewed product id."""
    return reviews.groupBy("product_id").agg(
        mean_rating("rating", half_even).alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"))


def reviews_at_least(reviews: DataFrame, rating: int = 4) -> DataFrame:
    return reviews.filter(F.col("rating") >= rating)


def product_review_texts(reviews: DataFrame, product_id: int) -> DataFrame:
    return (reviews.filter(F.col("product_id") == product_id)
            .select("review_id", "comment", "rating"))


def user_timeline(activity_logs: DataFrame, user_id: int) -> DataFrame:
    return activity_logs.filter(F.col("user_id") == user_id).orderBy(F.col("ts").desc())


def price_timeline(price_history: DataFrame, product_id: int) -> DataFrame:
    return (price_history.filter(F.col("product_id") == product_id)
            .select("product_id", "price", "changed_at").orderBy(F.col("changed_at").asc()))


def most_viewed_products(activity_logs: DataFrame, products: DataFrame) -> DataFrame:
    """View counts left-joined to products: unknown or missing ids keep null product columns."""
    views = product_views(activity_logs).withColumnRenamed("product_id", "_viewed")
    p = products.select("product_id", "name", "category_id")
    return (views.join(p, views["_viewed"] == p["product_id"], "left")
            .select("product_id", "name", "category_id", "view_count")
            .orderBy(F.col("view_count").desc(), F.col("product_id").asc()))
