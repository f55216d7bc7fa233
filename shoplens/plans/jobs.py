"""Jobs that write: staging loads, the daily refresh, publishing, reloads, snapshots,
format round trips, clustered layouts, quarantines and document sorting.

Each ``(spark, folder)`` entry point writes under a fresh run folder inside the
shared folder named by ``spark.checkpoint.dir`` and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import utc_date
from shoplens.operators import reports as report_ops
from shoplens.operators import staging
from shoplens.schemas import PRODUCT_REPORT_COLUMNS, RELATIONAL_TABLES, SCHEMAS
from shoplens.session import in_parallel, new_run_dir
from shoplens.sources import documents
from shoplens.sources.files import (publish_version, read_current, register_table, replace_table,
                                    scan)
from shoplens.sources.shop import ShopTables, load_table


def stage_reviews(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load reviews into the staging table at ``root`` (a fresh run folder by default)."""
    root = root or new_run_dir(spark, "stage_reviews")
    table, _ = staging.stage_reviews(ShopTables(spark, folder).reviews, root)
    return table


def stage_activity(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the flattened logs into the staging table at ``root``."""
    root = root or new_run_dir(spark, "stage_activity")
    table, _ = staging.stage_activity(ShopTables(spark, folder).activity_logs, root)
    return table


def refresh_product_report(spark: SparkSession, folder: str, root: str | None = None,
                           days: Sequence[dt.date] | None = None) -> DataFrame:
    """Run the daily refresh into ``root``; returns the mart as written.

    With ``days``, only the activity logs of these days are read; the first refresh needs all.
    """
    t = ShopTables(spark, folder)
    root = root or new_run_dir(spark, "refresh_product_report")
    result = staging.refresh_product_report(spark, t.order_lines, t.products, t.categories,
                                            t.reviews, t.activity_logs, root, days)
    return result["mart"].orderBy(F.col("revenue").desc(), F.col("product_id").asc())


def publish_csv(df: DataFrame, root: str, schema: T.StructType) -> DataFrame:
    """Publish ``df`` as a CSV folder with a header; it becomes visible only once
    complete, and a failed write keeps the previous report. Returns the published
    report read back with ``schema``."""
    publish_version(df, root, fmt="csv")
    return read_current(df.sparkSession, root, "csv", schema)


def publish_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    report = report_ops.product_report_direct(t.order_lines, t.products, t.categories, t.reviews,
                                              t.activity_logs)
    return publish_csv(report, new_run_dir(spark, "publish_report_csv"), PRODUCT_REPORT_COLUMNS)


def reload_staging_table(spark: SparkSession, folder: str, table: str = "price_history_staging",
                         view: str = "price_history_staging_view") -> DataFrame:
    """Reload the price history into a staging table twice; a view on it keeps answering."""
    root = new_run_dir(spark, "reload_staging_table")
    prices = ShopTables(spark, folder).price_history
    replace_table(spark, prices, root, table)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT * FROM {table}")
    replace_table(spark, prices, root, table)
    return spark.table(view)


def snapshot_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the seven relational tables as Parquet, registered as ``snapshot_<table>``."""
    root = new_run_dir(spark, "snapshot_shop_tables")

    def snapshot(name: str):
        return lambda: staging.load_counted(load_table(spark, folder, name), f"{root}/{name}")

    written = in_parallel([snapshot(name) for name in RELATIONAL_TABLES])
    for name, (path, _) in zip(RELATIONAL_TABLES, written):
        register_table(spark, f"snapshot_{name}", path)
    counts = [(name, rows) for name, (_, rows) in zip(RELATIONAL_TABLES, written)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def format_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write reviews as Parquet, JSON lines and CSV; read each back with the schema and
    compare with the source as multisets (``exceptAll`` both ways)."""
    reviews = ShopTables(spark, folder).reviews
    schema = SCHEMAS["reviews"]
    root = new_run_dir(spark, "format_round_trip")

    def round_trip(fmt: str):
        def run():
            path = publish_version(reviews, f"{root}/{fmt}", fmt=fmt)
            back = scan(spark, path, fmt, schema)
            equal = back.exceptAll(reviews).isEmpty() and reviews.exceptAll(back).isEmpty()
            return fmt, back.count(), equal
        return run

    rows = in_parallel([round_trip(fmt) for fmt in ("parquet", "json", "csv")])
    return spark.createDataFrame(rows, "format string, row_count bigint, equal boolean")


def interleaved(df: DataFrame, columns: Sequence[str], bits: int = 16) -> Column:
    """A sort key that keeps rows near each other that are near in all of ``columns`` (numbers).

    Each column's place between its least and greatest value gives ``bits`` bits, and the key
    takes one from each column in turn. Null counts as the least value.
    """
    ends = df.agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))]).first()
    key = F.lit(0).cast("long")
    for n, c in enumerate(columns):
        least, most = ends[f"least_{c}"] or 0, ends[f"most_{c}"] or 0
        place = F.floor((F.coalesce(c, F.lit(least)) - least) / (most - least + 1) * 2**bits).cast("long")
        for bit in range(bits):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)), bit * len(columns) + n))
    return key


def write_clustered(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write ``df`` so that a lookup by any one of the columns ``by`` can skip most files.

    Parquet keeps the least and greatest value of each file and row group.
    """
    key = interleaved(df, by)
    df.withColumn("_key", key).repartitionByRange("_key").sortWithinPartitions("_key").drop("_key").write.parquet(path)


def write_bucketed(df: DataFrame, path: str, by: Sequence[str], table: str, buckets: int | None = None) -> None:
    """Write ``df`` in ``buckets`` files by the hash of ``by``, as the catalog table ``table``.

    Joins and aggregations on these columns then need no shuffle. There are as many buckets as
    shuffle partitions unless given.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *by).write.bucketBy(buckets, *by).sortBy(*by).option("path", path).saveAsTable(table))


def write_clustered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Logs by UTC day, orders by status, lines clustered by order and product; returns the
    logs read back from their day layout."""
    t = ShopTables(spark, folder)
    root = new_run_dir(spark, "write_clustered_tables")
    # Range-partitioning on (day, time) before the partitioned write gives each task a
    # run of consecutive days, so a day is written by one or a few tasks (one or a few
    # files per day) and a busy day is still split across tasks.
    logs = t.activity_logs.withColumn("log_date", utc_date(F.col("ts")))
    in_parallel([
        lambda: logs.repartitionByRange("log_date", "ts").write.partitionBy("log_date").parquet(f"{root}/activity_logs"),
        lambda: t.orders.repartitionByRange("status", "order_id").write.partitionBy("status").parquet(f"{root}/shop_orders"),
        lambda: write_clustered(t.order_lines, f"{root}/order_lines", by=["order_id", "product_id"])])
    schema = T.StructType(SCHEMAS["activity_logs"].fields
                          + [T.StructField("log_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{root}/activity_logs")


def flag_bad_order_lines(order_lines: DataFrame, orders: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Lines with ``reasons``: the schema rules each breaks (empty when clean)."""
    known_orders = orders.select("order_id", F.lit(True).alias("_order_known")).distinct()
    known_products = products.select("product_id", F.lit(True).alias("_product_known")).distinct()
    flagged = (order_lines.join(known_orders, "order_id", "left")
               .join(known_products, "product_id", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("product_id").isNull(), F.lit("product_id is null")),
        F.when(F.col("_order_known").isNull(), F.lit("unknown order_id")),
        F.when(F.col("product_id").isNotNull() & F.col("_product_known").isNull(),
               F.lit("unknown product_id")),
        F.when(F.col("quantity") <= 0, F.lit("quantity <= 0")),
        F.when(F.col("unit_price") <= 0, F.lit("unit_price <= 0"))))
    return flagged.select(*order_lines.columns, reasons.alias("reasons"))


def quarantine_order_lines(order_lines: DataFrame, orders: DataFrame, products: DataFrame,
                           root: str) -> DataFrame:
    """Write clean lines to ``root/clean`` and bad ones with reasons to ``root/quarantine``.

    Returns (line_id, quarantined) read back from both, so every line appears once.
    """
    spark = order_lines.sparkSession
    flagged = flag_bad_order_lines(order_lines, orders, products).persist(
        StorageLevel.MEMORY_AND_DISK)
    bad = F.size("reasons") > 0
    clean_path = publish_version(flagged.filter(~bad).drop("reasons"), f"{root}/clean")
    bad_path = publish_version(flagged.filter(bad), f"{root}/quarantine")
    flagged.unpersist()
    clean = spark.read.parquet(clean_path).select("line_id", F.lit(False).alias("quarantined"))
    quarantined = spark.read.parquet(bad_path).select("line_id", F.lit(True).alias("quarantined"))
    return clean.unionByName(quarantined)


def quarantine_bad_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return quarantine_order_lines(t.order_lines, t.orders, t.products,
                                  new_run_dir(spark, "quarantine_bad_order_lines"))


def sort_documents(raw: DataFrame, root: str) -> DataFrame:
    """Validate exported documents; write each collection's valid documents with their
    declared types under ``root/<collection>`` and invalid rows with their reason under
    ``root/quarantine``. Returns the validation result."""
    spark = raw.sparkSession
    parsed = documents.with_variant(raw)
    valid, reason = documents.validation_columns(F.col("collection"), F.col("_doc"))
    checked = parsed.select("object_id", "collection", "body", "exported_at", "_doc",
                            valid.alias("valid"), reason.alias("reason")).persist(
        StorageLevel.MEMORY_AND_DISK)
    for name, decode in documents.DECODERS.items():
        publish_version(decode(checked.filter(F.col("valid") & (F.col("collection") == name))),
                        f"{root}/{name}")
    publish_version(
        checked.filter(~F.col("valid")).select("object_id", "collection", "body", "exported_at",
                                                "reason"), f"{root}/quarantine")
    result = publish_version(checked.select("object_id", "collection", "valid", "reason"),
                             f"{root}/validation")
    checked.unpersist()
    return spark.read.parquet(result)


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    raw = ShopTables(spark, folder).raw_documents
    return sort_documents(raw, new_run_dir(spark, "validate_documents"))



STAGE_REVIEWS_SQL = "SELECT * FROM reviews"

STAGED_ACTIVITY_SQL = """
SELECT user_id, action, ts, metadata.device AS metadata_device, metadata.city AS metadata_city,
       metadata.product_id AS metadata_product_id, metadata.quantity AS metadata_quantity,
       metadata.order_id AS metadata_order_id, metadata.amount AS metadata_amount,
       metadata.payment_method AS metadata_payment_method,
       metadata.app_version AS metadata_app_version
FROM activity_logs
"""

RELOADED_PRICE_HISTORY_SQL = "SELECT product_id, price, changed_at FROM price_history"

SNAPSHOT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in RELATIONAL_TABLES)

FORMAT_ROUND_TRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fmt}' AS format, count(*) AS row_count, true AS equal FROM reviews"
    for fmt in ("parquet", "json", "csv"))

LOGS_BY_DAY_SQL = "SELECT *, CAST(timezone('UTC', ts) AS DATE) AS log_date FROM activity_logs"

QUARANTINED_LINES_SQL = """
SELECT l.line_id,
       (l.product_id IS NULL
        OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
        OR (l.product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
        OR l.quantity <= 0 OR l.unit_price <= 0) AS quarantined
FROM order_lines l
"""


def product_profile_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export every product profile as JSON lines for a document store; return them as written."""
    t = ShopTables(spark, folder)
    profiles = report_ops.product_profiles(t.products, t.categories, t.price_history, t.reviews)
    path = new_run_dir(spark, "product_profile_json") + "/documents"
    report_ops.profiles_as_json(profiles).select("document").write.text(path)
    return spark.read.text(path).select(
        F.get_json_object("value", "$.product_id").cast("bigint").alias("product_id"), F.col("value").alias("document"))


def read_stored_report(spark: SparkSession, root: str, category: str) -> DataFrame:
    """One category of the report that the refresh into ``root`` last stored, highest revenue first."""
    mart = read_current(spark, f"{root}/product_report")
    return mart.filter(F.col("category") == category).orderBy(F.desc("revenue"), "product_id")
