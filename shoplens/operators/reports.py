"""The product performance report, its direct variant and nested product profiles.

Each source is reduced to one row per product before any join (sales from lines,
scores from reviews, counts from logs), so the joins are product-sized and reviews
or views never multiply sales rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import mean_rating, revenue_sum, utc_date
from shoplens.operators.catalog import with_category_name
from shoplens.operators.engagement import product_views, review_summary

def product_sales(order_lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and revenue per known product of a known category, every line counted."""
    per_product = order_lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), revenue_sum().alias("revenue"))
    named = with_category_name(products.select("product_id", "name", "category_id"), categories)
    return (per_product.join(named, "product_id")
            .select("product_id", F.col("name").alias("product"), "category", "units_sold",
                    "revenue")
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc()))


def assemble_report(sales: DataFrame, reviews_summary: DataFrame, views: DataFrame,
                    missing_rating: float | None = 0.0) -> DataFrame:
    """Sales left-joined to review scores and view counts; absent counts become 0.

    ``missing_rating`` is what an unreviewed product shows (0.0 in the mart, null
    in the direct report).
    """
    scored = reviews_summary.select("product_id", "avg_rating", "review_count")
    viewed = views.filter(F.col("product_id").isNotNull()).select("product_id", "view_count")
    rating = F.col("avg_rating")
    if missing_rating is not None:
        rating = F.coalesce(rating, F.lit(missing_rating))
    return (sales.join(scored, "product_id", "left").join(viewed, "product_id", "left")
            .select("product_id", "product", "category", "units_sold", "revenue",
                    rating.cast(T.DoubleType()).alias("avg_rating"),
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
                    F.coalesce("view_count", F.lit(0)).cast("bigint").alias("view_count"))
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc()))


def product_report(order_lines: DataFrame, products: DataFrame, categories: DataFrame,
                   reviews: DataFrame, activity_logs: DataFrame) -> DataFrame:
    """The mart: ratings rounded half away from zero, 0.0 when unreviewed."""
    return assemble_report(product_sales(order_lines, products, categories),
                           review_summary(reviews), product_views(activity_logs))


def product_report_direct(order_lines: DataFrame, products: DataFrame, categories: DataFrame,
                          reviews: DataFrame, activity_logs: DataFrame) -> DataFrame:
    """The report straight from the raw tables: ratings rounded half to even, null when none."""
    return assemble_report(product_sales(order_lines, products, categories),
                           review_summary(reviews, half_even=True), product_views(activity_logs),
                           missing_rating=None)


def report_for_category(report: DataFrame, category: str) -> DataFrame:
    return (report.filter(F.col("category") == category)
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc()))


PRICE_POINT = T.StructType([T.StructField("price", T.DecimalType(10, 2)),
                            T.StructField("date", T.StringType())])
REVIEW_ITEM = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("rating", T.IntegerType()), T.StructField("comment", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("verified_purchase", T.BooleanType())])


def product_profiles(products: DataFrame, categories: DataFrame, price_history: DataFrame,
                     reviews: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """One nested profile per product: current data, dated prices, reviews and mean rating.

    Each child table is grouped by product first (partial aggregation), then joined
    once. Prices are sorted by change time; the mean rating covers every review and
    is rounded half to even, null without reviews. With ``ids``, one row per asked
    id is returned and an unknown id gives a row whose ``error`` is set.
    """
    prices = (price_history
              .groupBy("product_id")
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.col("changed_at"), F.col("price"),
                  F.date_format(utc_date(F.col("changed_at")), "yyyy-MM-dd").alias("date"))))
                  .alias("_prices"))
              .select("product_id", F.transform("_prices", lambda p: F.struct(
                  p["price"].alias("price"), p["date"].alias("date"))).alias("price_history")))
    scored = (reviews
              .groupBy("product_id")
              .agg(F.collect_list(F.struct(*[F.col(f.name) for f in REVIEW_ITEM.fields]))
                   .alias("reviews"),
                   mean_rating("rating", half_even=True).alias("avg_rating")))
    base = with_category_name(products, categories)
    if ids is not None:
        base = base.filter(F.col("product_id").isin(list(ids)))
    profiles = (base.join(prices, "product_id", "left").join(scored, "product_id", "left")
                .select("product_id", "name", "price", "stock", "category",
                        F.coalesce("price_history", F.array().cast(T.ArrayType(PRICE_POINT)))
                        .alias("price_history"),
                        F.coalesce("reviews", F.array().cast(T.ArrayType(REVIEW_ITEM)))
                        .alias("reviews"),
                        "avg_rating"))
    if ids is None:
        return profiles
    asked = products.sparkSession.createDataFrame([(int(i),) for i in ids], "product_id bigint")
    return (asked.join(profiles, "product_id", "left")
            .withColumn("error", F.when(F.col("name").isNull(), F.lit("product not found"))))


def profiles_as_json(profiles: DataFrame) -> DataFrame:
    """Each profile as one JSON document (``product_id``, ``document``), nulls and accents kept."""
    body = F.to_json(F.struct(*[F.col(c) for c in profiles.columns]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return profiles.select("product_id", body.alias("document"))
