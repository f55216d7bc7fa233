"""Product and category questions: filters, category aggregates, price ranks and extremes.

Category-level answers aggregate first (partial aggregation on each executor, so a
category holding most products costs no more than any other) and join the small
per-category result back; the adaptive planner broadcasts it once its measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import exact_mean, mean_decimal
from shoplens.operators.ranking import ranked


def with_category_name(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category exists, with ``category`` = the category's name."""
    names = categories.select("category_id", F.col("name").alias("category"))
    return products.join(names, "category_id", "inner")


def products_in_category(products: DataFrame, categories: DataFrame, category: str) -> DataFrame:
    wanted = categories.filter(F.col("name") == category).select("category_id")
    return (products.join(wanted, "category_id", "left_semi")
            .select("product_id", "name", "price", "stock"))


def products_below_price(products: DataFrame, limit) -> DataFrame:
    return products.filter(F.col("price") < F.lit(limit)).select("product_id", "name", "price")


def average_price(products: DataFrame) -> DataFrame:
    total, count = F.sum("price"), F.count("price")
    return products.agg(exact_mean(total, count, 6, 14, total_scale=2).alias("avg_price"),
                        exact_mean(total, count, 2, 14, total_scale=2).alias("avg_price_2dp"))


def product_count_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    return (with_category_name(products, categories).groupBy("category")
            .agg(F.count(F.lit(1)).alias("product_count")))


def average_price_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    return (with_category_name(products, categories).groupBy("category")
            .agg(mean_decimal("price", 2, 14, column_scale=2).alias("avg_price")))


def large_categories(products: DataFrame, categories: DataFrame, more_than: int = 3) -> DataFrame:
    return product_count_by_category(products, categories).filter(
        F.col("product_count") > more_than)


def products_above_average_price(products: DataFrame) -> DataFrame:
    """Price strictly above the exact mean, tested as ``price * n > sum`` (no rounding).

    Sum and count are scalar subqueries: computed once, used as constants by every task.
    """
    total = products.agg(F.sum("price")).scalar()
    count = products.agg(F.count("price")).scalar()
    return (products.filter(F.col("price") * count > total)
            .select("product_id", "name", "price"))


def price_gap_to_average(products: DataFrame) -> DataFrame:
    mean = products.agg(exact_mean(F.sum("price"), F.count("price"), 6, 14,
                                   total_scale=2)).scalar()
    return products.select("product_id", "name", "price",
                           (F.col("price") - mean).cast(T.DecimalType(15, 6)).alias("gap"))


def price_with_category_average(products: DataFrame, categories: DataFrame) -> DataFrame:
    named = with_category_name(products, categories)
    averages = named.groupBy("category_id").agg(
        mean_decimal("price", 2, 14, column_scale=2).alias("category_avg"))
    return (named.join(averages, "category_id")
            .select("product_id", "name", "category", "price", "category_avg"))


def price_rank_in_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    named = with_category_name(products, categories).select(
        "product_id", "name", "category", "category_id", "price")
    out = ranked(named, [("price", False)], partition_by=["category_id"], method="rank",
                 out="price_rank")
    return out.select("product_id", "name", "category", "price",
                      F.col("price_rank").cast("int").alias("price_rank"))


def most_expensive_per_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    named = with_category_name(products, categories)
    top = named.groupBy("category_id").agg(F.max("price").alias("price"))
    return (named.join(top, ["category_id", "price"], "left_semi")
            .select("category", "product_id", "name", "price"))


def category_price_extremes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Dearest and cheapest product name per category; a tie goes to the greatest name."""
    named = with_category_name(products, categories)
    return (named.groupBy("category")
            .agg(F.max(F.struct(F.col("price"), F.col("name"))).alias("_hi"),
                 F.max(F.struct((-F.col("price")).alias("p"), F.col("name"))).alias("_lo"))
            .select("category", F.col("_hi.name").alias("most_expensive"),
                    F.col("_lo.name").alias("cheapest")))


def cheapest_products(products: DataFrame, n: int = 3) -> DataFrame:
    return (products.orderBy(F.col("price").asc(), F.col("product_id").asc()).limit(n)
            .select("product_id", "name", "price"))


def products_by_price(products: DataFrame) -> DataFrame:
    return (products.select("product_id", "name", "price")
            .orderBy(F.col("price").desc(), F.col("product_id").asc()))


def product_lookup(products: DataFrame, categories: DataFrame, product_id: int) -> DataFrame:
    one = products.filter(F.col("product_id") == product_id)
    return (with_category_name(one, categories)
            .select("product_id", "name", "price", "stock", "category"))
