"""Reproducible synthetic shop data, generated as distributed jobs.

Every random draw is a hash of (seed, row id, field name), so the rows do not depend
on how the work is partitioned, and the same parameters always give the same rows.
Values that must exist in other tables (customer ids, cities, product ids) are drawn
by position: the table is numbered densely (skew-safe ``ranked``) and a drawn
position is matched by an equi-join, which the adaptive planner broadcasts when the
numbered side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranked
from shoplens.schemas import ACTIONS, DEVICES, METADATA, PAYMENT_METHODS

# Invented given names and family names for generated customers.
GIVEN_NAMES = ("Amani", "Bérénice", "Chidi", "Dalia", "Eloi", "Fatou", "Gaspard", "Hana",
               "Idris", "Jeanne", "Kofi", "Léa", "Malik", "Noémie", "Oumar", "Pauline")
FAMILY_NAMES = ("Aubert", "Bamba", "Coulibaly", "Diallo", "Émery", "Fofana", "Guérin", "Haidara",
                "Ibrahim", "Joly", "Koné", "Lemaire", "Mensah", "N'Diaye", "Ouattara", "Perrin")
# A review comment names a part of the product and says, by tone, how it fared.
REVIEWED_PARTS = ("The handle", "The zip", "The colour", "The packaging", "The strap", "The lid", "The finish", "The size")
POSITIVE_VERDICTS = ("is even nicer than in the photo", "still looks new after a rough winter", "made my neighbours ask for the shop")
NEUTRAL_VERDICTS = ("is fine but took some getting used to", "could be better and could be worse", "is what you get at this price")
NEGATIVE_VERDICTS = ("came loose within a week", "looks nothing like the picture", "is why I am sending it back")
# Rating weights 1:1:1:2:4 for ratings 1 to 5, as cumulative upper bounds out of 9.
RATING_BOUNDS = ((1, 1), (2, 2), (3, 3), (5, 4), (9, 5))

_MICROS_PER_DAY = 86_400_000_000


def draw(seed: int, row_id: Column, field: str) -> Column:
    """Uniform double in [0, 1) determined by (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(field))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def pick(values, u: Column) -> Column:
    """One of ``values`` chosen by the uniform draw ``u``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(u * len(values)) + 1).cast("int"))


def position(u: Column, count: Column) -> Column:
    """A 1-based position in ``[1, count]`` chosen by ``u``."""
    return (F.floor(u * count) + 1).cast("bigint")


def _with_count(df: DataFrame, counted: DataFrame, name: str) -> DataFrame:
    """``df`` with the row count of ``counted`` (a scalar subquery) as column ``name``."""
    return df.withColumn(name, counted.agg(F.count(F.lit(1))).scalar())


def instant_before(as_of: dt.datetime | None, days: int, u: Column) -> Column:
    """An instant in the ``days`` days before ``as_of``, by default the present (never ``as_of`` itself)."""
    end = int((as_of or dt.datetime.now(dt.timezone.utc)).timestamp() * 1_000_000)
    span = days * _MICROS_PER_DAY
    return F.timestamp_micros(F.lit(end) - 1 - F.floor(u * (span - 1)).cast("bigint"))


def generate_customers(customers: DataFrame, n: int, seed: int, as_of: dt.date | None = None) -> DataFrame:
    """``n`` new customers with ids after the highest existing one.

    (city, country) is drawn from the pairs the table holds; payment preference from
    the five methods; email is built from the id, so it is unique; signup within the
    730 days ending at ``as_of``, by default today (UTC).
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    spark = customers.sparkSession
    top = customers.agg(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    places = customers.select("city", "country").distinct()
    places = ranked(places, [("city", True), ("country", True)], method="row_number",
                    out="_place")
    rows = spark.range(n).withColumn("customer_id", top + F.col("id") + 1)
    rid = F.col("customer_id")
    rows = _with_count(rows, places, "_places").withColumn(
        "_place", position(draw(seed, rid, "place"), F.col("_places")))
    phone = F.format_string("+225 07 %08d", F.pmod(F.xxhash64(F.lit(seed), rid, F.lit("phone")),
                                                    F.lit(100_000_000)))
    return (rows.join(places, "_place")
            .select("customer_id",
                    F.concat_ws(" ", pick(GIVEN_NAMES, draw(seed, rid, "given")),
                                pick(FAMILY_NAMES, draw(seed, rid, "family"))).alias("name"),
                    "city", "country", phone.alias("phone"),
                    pick(PAYMENT_METHODS, draw(seed, rid, "payment")).alias("payment_preference"),
                    F.concat(F.lit("customer"), rid.cast("string"),
                             F.lit("@example.test")).alias("email"),
                    F.date_sub(F.lit(as_of), F.floor(draw(seed, rid, "signup") * 730).cast("int"))
                    .alias("signup_date")))


def generate_activity(customers: DataFrame, products: DataFrame, n: int, seed: int,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """``n`` activity rows for existing customers, cities and products.

    Actions are equally likely; every row has a device and a city; views add a
    product; cart adds a product and a quantity 1-5; purchases an amount from 2000
    to 100000 (two decimals) and a payment method. Times lie in the 90 days before
    ``as_of``.
    """
    spark = customers.sparkSession
    users = ranked(customers.select("customer_id").distinct(), [("customer_id", True)],
                   method="row_number", out="_user")
    cities = ranked(customers.select("city").filter(F.col("city").isNotNull()).distinct(),
                    [("city", True)], method="row_number", out="_city")
    items = ranked(products.select("product_id").distinct(), [("product_id", True)],
                   method="row_number", out="_item")
    rows = spark.range(n)
    rows = _with_count(rows, users, "_users")
    rows = _with_count(rows, cities, "_cities")
    rows = _with_count(rows, items, "_items")
    rid = F.col("id")
    rows = rows.select(
        "id",
        position(draw(seed, rid, "user"), F.col("_users")).alias("_user"),
        position(draw(seed, rid, "city"), F.col("_cities")).alias("_city"),
        position(draw(seed, rid, "item"), F.col("_items")).alias("_item"),
        pick(ACTIONS, draw(seed, rid, "action")).alias("action"),
        instant_before(as_of, 90, draw(seed, rid, "ts")).alias("ts"),
        pick(DEVICES, draw(seed, rid, "device")).alias("device"))
    joined = (rows.join(users, "_user").join(cities, "_city").join(items, "_item"))
    action = F.col("action")
    with_item = action.isin("product_view", "add_to_cart")
    bought = action == "purchase"
    amount = F.round(F.lit(2000.0) + draw(seed, rid, "amount") * 98000.0, 2)
    metadata = F.struct(
        F.col("device").alias("device"), F.col("city").alias("city"),
        F.when(with_item, F.col("product_id")).alias("product_id"),
        F.when(action == "add_to_cart",
               (F.floor(draw(seed, rid, "quantity") * 5) + 1).cast("int")).alias("quantity"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.when(bought, amount).alias("amount"),
        F.when(bought, pick(PAYMENT_METHODS, draw(seed, rid, "method"))).alias("payment_method"),
        F.lit(None).cast("string").alias("app_version")).cast(METADATA)
    return joined.select(F.col("customer_id").alias("user_id"), "action", "ts",
                         metadata.alias("metadata"))


def _rating(u: Column) -> Column:
    scaled = u * 9
    out = None
    for bound, rating in RATING_BOUNDS:
        out = (F.when(scaled < bound, F.lit(rating)) if out is None
               else out.when(scaled < bound, F.lit(rating)))
    return out.otherwise(F.lit(5))


def generate_reviews(customers: DataFrame, products: DataFrame, rate: float, seed: int,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """One review from each of exactly ``floor(rate * distinct customers)`` customers.

    Customers are chosen by ranking them on a seeded hash and keeping the first k, so
    the choice is exact without sampling; ratings follow weights 1:1:1:2:4 and the
    comment's tone follows the rating.
    """
    ids = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    k = F.floor(F.lit(rate) * F.col("_customers")).cast("bigint")
    scored = ids.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id"), F.lit("chosen")))
    chosen = ranked(scored, [("_h", True), ("customer_id", True)], method="row_number",
                    out="_order")
    chosen = _with_count(chosen, ids, "_customers").filter(F.col("_order") <= k)
    items = ranked(products.select("product_id").distinct(), [("product_id", True)],
                   method="row_number", out="_item")
    rid = F.col("customer_id")
    rows = _with_count(chosen, items, "_items").withColumn(
        "_item", position(draw(seed, rid, "item"), F.col("_items")))
    rating = _rating(draw(seed, rid, "rating"))
    said = draw(seed, rid, "verdict")
    verdict = (F.when(F.col("rating") >= 4, pick(POSITIVE_VERDICTS, said))
               .when(F.col("rating") == 3, pick(NEUTRAL_VERDICTS, said))
               .otherwise(pick(NEGATIVE_VERDICTS, said)))
    comment = F.concat(pick(REVIEWED_PARTS, draw(seed, rid, "part")), F.lit(" "), verdict, F.lit("."))
    return (rows.join(items, "_item")
            .select("customer_id", "product_id", rating.cast("int").alias("rating"), rid.alias("_rid"))
            .select("customer_id", "product_id", "rating", comment.alias("comment"),
                    instant_before(as_of, 90, draw(seed, F.col("_rid"), "when")).alias("reviewed_at"),
                    (draw(seed, F.col("_rid"), "verified") < 0.8).alias("verified_purchase")))

