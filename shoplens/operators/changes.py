"""Table changes as bulk transforms that return the next version of a table.

Parquet tables cannot be updated in place, so every change here is a DataFrame that
a job writes as a new version (``shoplens.sources.files``). Incremental changes only
touch what they must: line changes rewrite the changed lines and recompute the
totals of the orders they touch, with the unchanged rows kept by an anti-join whose
small side (the changed keys) is broadcast by the adaptive planner when it is small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import line_amount, utc_date
from shoplens.operators.marts import order_balances
from shoplens.operators.ranking import ranked
from shoplens.operators.sales import order_totals
from shoplens.schemas import AMOUNT, REVENUE


def append_rows(df: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``df`` then ``new``; columns only one side has are null on the other."""
    return df.unionByName(new, allowMissingColumns=True)


def insert_with_defaults(df: DataFrame, new: DataFrame, key: str, order_by: Sequence[str],
                         defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Append ``new`` with the next ids and defaults for omitted columns.

    New keys are ``max(existing key) + position``, positions taken in ``order_by``
    order by the skew-safe ``ranked`` numbering (no single-task window). A column
    ``new`` carries, even as null, keeps its value; an absent one takes its default,
    else null.
    """
    defaults = dict(defaults or {})
    top = df.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    numbered = ranked(new, [(c, True) for c in order_by], method="row_number", out="_pos")
    filled = numbered.withColumn(key, (top + F.col("_pos")).cast(df.schema[key].dataType))
    columns = []
    for field in df.schema.fields:
        if field.name in filled.columns:
            columns.append(F.col(field.name).cast(field.dataType))
        else:
            columns.append(defaults.get(field.name, F.lit(None)).cast(field.dataType)
                           .alias(field.name))
    return df.unionByName(filled.select(*columns))


def update_where(df: DataFrame, condition: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set ``values`` on the rows matching ``condition``; other rows are unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value.cast(df.schema[name].dataType))
                           .otherwise(F.col(name)) for name, value in values.items()})


def update_first_match(df: DataFrame, condition: Column, values: Mapping[str, Column],
                       key: str, order: Sequence[Column]) -> DataFrame:
    """Change at most one row: the first match of ``condition`` in ``order``.

    The key of that row is found with a top-1 scalar subquery, then a plain
    ``update_where`` on the key.
    """
    first = df.filter(condition).orderBy(*order).limit(1).select(key).scalar()
    return update_where(df, F.col(key) == first, values)


def set_field(df: DataFrame, name: str, value) -> DataFrame:
    """Set ``name`` to ``value`` on every row, adding the column when missing."""
    dtype = df.schema[name].dataType if name in df.columns else None
    column = F.lit(value) if dtype is None else F.lit(value).cast(dtype)
    return df.withColumn(name, column)


def evolve_columns(df: DataFrame, add: Mapping[str, tuple[T.DataType, object]] | None = None,
                   drop: Sequence[str] = (), cast: Mapping[str, T.DataType] | None = None
                   ) -> DataFrame:
    """Add columns with a default every existing row receives, drop some, retype others."""
    out = df.drop(*drop)
    for name, dtype in (cast or {}).items():
        out = out.withColumn(name, F.col(name).cast(dtype))
    for name, (dtype, default) in (add or {}).items():
        out = out.withColumn(name, F.lit(default).cast(dtype))
    return out


def extract_dimension(df: DataFrame, column: str, id_column: str, name_column: str = "name",
                      ) -> tuple[DataFrame, DataFrame]:
    """Move the distinct non-null values of ``column`` into a keyed table.

    Ids number the values from 1 in ascending byte order. Returns the dimension
    ``(id_column, name_column)`` and ``df`` with ``column`` replaced by
    ``<column>_id`` (null where the value was null).
    """
    values = df.select(F.col(column).alias(name_column)).filter(
        F.col(name_column).isNotNull()).distinct()
    dimension = ranked(values, [(name_column, True)], method="row_number", out=id_column)
    dimension = dimension.select(F.col(id_column).cast("bigint"), name_column)
    keyed = df.join(dimension.withColumnRenamed(name_column, "_value"),
                    F.col(column) == F.col("_value"), "left")
    replaced = [F.col(id_column).alias(f"{column}_id") if c == column else F.col(c)
                for c in df.columns]
    return dimension, keyed.select(*replaced)


def backfill_order_totals(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order with ``total_amount``: its lines' exact total, 0.00 without lines."""
    return orders.join(order_totals(orders, order_lines), "order_id")


# --- order-line changes ------------------------------------------------------------------

LINE_VALUES = ("order_id", "product_id", "quantity", "unit_price")


def line_state(order_lines: DataFrame) -> DataFrame:
    """Stored lines as change-tracking state: no change applied yet, not deleted."""
    return order_lines.select("line_id", *LINE_VALUES, F.lit(None).cast("bigint").alias("last_seq"),
                              F.lit(False).alias("deleted"))


def live_lines(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("deleted")).select("line_id", *LINE_VALUES)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest seq per line (repeated copies collapse).

    A max over a struct led by seq is a plain aggregate, so a line changed very
    often costs one row per partition in the shuffle.
    """
    last = F.max(F.struct("seq", "op", *LINE_VALUES)).alias("c")
    return changes.groupBy("line_id").agg(last).select("line_id", "c.*")


def merge_line_changes(state: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply ``changes`` to the line ``state``.

    A change applies when its seq is above the line's last applied seq, so late,
    repeated or replayed changes do nothing. Deletes leave a tombstone carrying the
    seq. Returns ``state`` (the next state), ``touched`` (distinct order ids whose
    total may change: old and new order of every applied change).
    """
    latest = latest_changes(changes)
    changed_ids = latest.select("line_id")
    before = state.join(changed_ids, "line_id", "left_semi").select(
        "line_id", F.col("order_id").alias("_old_order"), F.col("last_seq").alias("_old_seq"))
    applied = (latest.join(before, "line_id", "left")
               .filter(F.col("_old_seq").isNull() | (F.col("seq") > F.col("_old_seq"))))
    deleted = F.col("op") == "delete"
    new_rows = applied.select(
        "line_id", *[F.when(~deleted, F.col(c)).alias(c) for c in LINE_VALUES],
        F.col("seq").alias("last_seq"), deleted.alias("deleted"))
    kept = state.join(applied.select("line_id"), "line_id", "left_anti")
    next_state = kept.unionByName(new_rows)
    touched = (applied.select(F.col("_old_order").alias("order_id"))
               .unionByName(applied.filter(~deleted).select("order_id"))
               .filter(F.col("order_id").isNotNull()).distinct())
    return {"state": next_state, "touched": touched}


def refresh_totals(totals: DataFrame, state: DataFrame, touched: DataFrame) -> DataFrame:
    """Order totals with the ``touched`` orders recomputed from the live lines."""
    lines = live_lines(state).join(touched, "order_id", "left_semi")
    sums = lines.groupBy("order_id").agg(F.sum(line_amount()).alias("_t"))
    recomputed = (totals.select("order_id").join(touched, "order_id", "left_semi")
                  .join(sums, "order_id", "left")
                  .select("order_id", F.coalesce("_t", F.lit(0)).cast(AMOUNT).alias("total_amount")))
    return totals.join(touched, "order_id", "left_anti").unionByName(recomputed)


def apply_line_changes(orders: DataFrame, order_lines: DataFrame,
                       changes: DataFrame) -> dict[str, DataFrame]:
    """One batch of line changes: next line state and every order's current total."""
    merged = merge_line_changes(line_state(order_lines), changes)
    totals = refresh_totals(order_totals(orders, order_lines), merged["state"], merged["touched"])
    return {"state": merged["state"], "totals": totals}


# --- retention and stock -----------------------------------------------------------------

def retention_cutoff(as_of: dt.datetime | None = None, days: int = 90) -> dt.datetime:
    """The instant ``days`` days before ``as_of``, by default before now."""
    return (as_of or dt.datetime.now(dt.timezone.utc)) - dt.timedelta(days=days)


def purge_old_logs(activity_logs: DataFrame, as_of: dt.datetime | None = None, days: int = 90) -> DataFrame:
    """Logs at or after the cutoff, and logs without a time; older ones go."""
    return activity_logs.filter(F.col("ts").isNull() | (F.col("ts") >= F.lit(retention_cutoff(as_of, days))))


def apply_stock_sales(products: DataFrame, order_lines: DataFrame, orders: DataFrame,
                      status: str = "pending") -> dict[str, DataFrame]:
    """Take one unit of stock per pending sale, in (order date, line id) order per
    product; a sale is accepted while its position is within the stored stock.

    Positions come from the skew-safe ``ranked`` numbering, so a best seller with
    a third of all sales is still numbered by many tasks.
    """
    pending = orders.filter(F.col("status") == status).select("order_id", "order_date")
    sales = (order_lines.select("line_id", "order_id", "product_id")
             .join(pending, "order_id")
             .join(products.select("product_id", "stock"), "product_id"))
    numbered = ranked(sales, [("order_date", True), ("line_id", True)], partition_by=["product_id"],
                      method="row_number", out="_pos")
    decided = numbered.withColumn("accepted", F.col("_pos") <= F.col("stock"))
    taken = decided.groupBy("product_id").agg(F.count_if("accepted").alias("_taken"))
    stock = (products.join(taken, "product_id", "left")
             .withColumn("stock", (F.col("stock") - F.coalesce("_taken", F.lit(0))).cast("int"))
             .drop("_taken"))
    decisions = (decided.join(stock.select("product_id", F.col("stock").alias("new_stock")),
                              "product_id")
                 .select("line_id", "product_id", "accepted", "new_stock"))
    return {"decisions": decisions, "products": stock.select(*products.columns)}


# --- customers, reviews and payments ----------------------------------------------------------

def merged_ids(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``kept_id`` of every customer: the lowest id with the same email.

    Emails are the same apart from case and outer white space. One that is null or blank
    matches no other.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    known = customers.select("customer_id", F.when(email != "", email).alias("_email"))
    kept = known.filter("_email is not null").groupBy("_email").agg(F.min("customer_id").alias("kept_id"))
    return known.join(kept, "_email", "left").select("customer_id", F.coalesce("kept_id", "customer_id").alias("kept_id"))


def with_kept_id(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``df`` with merged customers' ids in ``column`` replaced; only these few ids are joined."""
    changed = ids.filter("customer_id != kept_id").select(F.col("customer_id").alias("_old"), F.col("kept_id").alias("_kept"))
    joined = df.join(changed, F.col(column) == F.col("_old"), "left")
    return joined.withColumn(column, F.coalesce("_kept", column)).select(*df.columns)


def verify_reviews(reviews: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Set ``verified_purchase``: whether the customer had ordered the product by the day of the review.

    Cancelled orders don't count. A review without a time may follow from an order of any date.
    """
    bought = (order_lines.select("order_id", "product_id").join(orders.filter("status != 'cancelled'"), "order_id")
              .groupBy("customer_id", "product_id").agg(F.min("order_date").alias("_first")))
    by_then = F.col("reviewed_at").isNull() | (F.col("_first") <= utc_date(F.col("reviewed_at")))
    verified = F.coalesce(F.col("_first").isNotNull() & by_then, F.lit(False))
    return (reviews.join(bought, ["customer_id", "product_id"], "left").withColumn("verified_purchase", verified)
            .select(*reviews.columns))


def request_payments(orders: DataFrame, order_lines: DataFrame, payments: DataFrame, customers: DataFrame,
                     paid_at: dt.datetime | None = None) -> DataFrame:
    """A pending payment for each order that still owes money beyond its pending payments.

    Cancelled and refunded orders and those of unknown customers owe nothing. Ids go on after
    the highest one in order of ``order_id``. ``paid_at`` is a local time, by default now.
    """
    pending = payments.filter("status = 'pending' and amount > 0").groupBy("order_id").agg(F.sum("amount").alias("_pending"))
    owed = (F.col("balance") - F.coalesce("_pending", F.lit(0))).cast(REVENUE)
    due = (order_balances(orders, order_lines, payments).filter("refunded_amount = 0").join(pending, "order_id", "left")
           .select("order_id", owed.alias("amount")).filter("amount > 0"))
    buyers = orders.filter("status != 'cancelled'").select("order_id", "customer_id").join(
        customers.select("customer_id", F.col("payment_preference").alias("method")), "customer_id")
    numbered = ranked(due.join(buyers, "order_id"), [("order_id", True)], method="row_number", out="_place")
    top = payments.agg(F.coalesce(F.max("payment_id"), F.lit(0))).scalar()
    at = F.lit((paid_at or dt.datetime.now()).isoformat()).cast("timestamp_ntz")
    return numbered.select((top + F.col("_place")).alias("payment_id"), "order_id", "method", "amount",
                           F.lit("pending").alias("status"), at.alias("paid_at"))
