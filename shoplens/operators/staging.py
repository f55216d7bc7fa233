"""Staging loads and the daily report refresh, as functions of DataFrames and target folders.

Loads replace their target through a new committed version (see
``shoplens.sources.files``), so rerunning a load never doubles rows, a missing
target is created, and a failed load leaves the old contents readable.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import utc_date
from shoplens.operators.engagement import PRODUCT_VIEW, review_summary
from shoplens.operators.quality import REPORT_MODEL_TESTS, model_tests
from shoplens.operators.reports import assemble_report, product_sales
from shoplens.session import in_parallel
from shoplens.sources.daily import DAY, read_days, replace_days
from shoplens.sources.documents import flatten_documents
from shoplens.sources.files import (current_version, publish_version, read_current, register_partitioned, register_table,
                                    version_number)

log = logging.getLogger(__name__)


def load_counted(df: DataFrame, root: str, table: str | None = None,
                 partition_by: Sequence[str] = ()) -> tuple[str, int]:
    """Replace ``root`` with ``df``; returns the new version's path and its row count.

    The count is observed while writing, so the data is read once. It is logged, and stored
    under ``row_counts`` with the number of the table's version.
    """
    spark = df.sparkSession
    observed = Observation(f"load-{abs(hash(root))}")
    path = publish_version(df.observe(observed, F.count(F.lit(1)).alias("rows")), root,
                           partition_by=partition_by)
    if table and partition_by:
        register_partitioned(spark, table, path)
    elif table:
        register_table(spark, table, path)
    rows = int(observed.get["rows"])
    log.info("loaded %d rows into %s", rows, path)
    publish_version(spark.range(0, 1, 1, 1).select(F.lit(rows).cast("bigint").alias("row_count")),
                    f"{root}/row_counts", version=version_number(path))
    return path, rows


def stage_reviews(reviews: DataFrame, root: str, table: str | None = None) -> tuple[DataFrame, int]:
    """Copy the review collection into the staging table at ``root``; returns it and its count."""
    path, rows = load_counted(reviews, root, table)
    return reviews.sparkSession.read.schema(reviews.schema).parquet(path), rows


def stage_activity(activity_logs: DataFrame, root: str,
                   table: str | None = None) -> tuple[DataFrame, int]:
    """Flatten the logs (``metadata_<field>`` columns) into the staging table at ``root``."""
    flat = flatten_documents(activity_logs)
    path, rows = load_counted(flat, root, table)
    return activity_logs.sparkSession.read.schema(flat.schema).parquet(path), rows


def stage_activity_days(activity_logs: DataFrame, root: str, days: Sequence[dt.date] | None = None) -> int:
    """Flatten the logs of ``days``, or all, into the table kept by day at ``root``; returns its row count.

    Logs laid out by ``log_date`` are read for these days only; others are skipped by time.
    """
    logs = activity_logs
    if DAY not in logs.columns:
        if days:
            first, last = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (min(days), max(days)))
            logs = logs.filter(F.col("ts").between(F.lit(first), F.lit(last + dt.timedelta(days=1))))
        logs = logs.withColumn(DAY, utc_date(F.col("ts")))
    if days is not None:
        logs = logs.filter(F.col(DAY).isin(list(days)))
    return replace_days(flatten_documents(logs), root, days).agg(F.sum("row_count")).first()[0] or 0


def views_by_day(staged_activity: DataFrame) -> DataFrame:
    """Views of each product on each day: what the report adds up."""
    return (staged_activity.filter(F.col("action") == PRODUCT_VIEW)
            .groupBy(DAY, F.col("metadata_product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("view_count")))


def refresh_product_report(spark: SparkSession, order_lines: DataFrame, products: DataFrame,
                           categories: DataFrame, reviews: DataFrame, activity_logs: DataFrame,
                           root: str, days: Sequence[dt.date] | None = None) -> dict:
    """The daily refresh: stage both collections, rebuild the mart, run its nine tests.

    Targets live under ``root`` (``stage_reviews``, ``stage_activity``,
    ``product_report``, ``report_tests``). Logs and their view counts are kept by day: with
    ``days``, those on which logs have arrived since the last refresh, only these days are read
    and counted anew. Each model is computed once and stored. The
    new mart is written aside and tested, and becomes current as the last step: whatever
    fails before, the previous mart stays. Failed tests are recorded, not fatal. Returns
    the mart as written, the staged row counts and the test results.
    """
    # The two loads are independent, so they run as concurrent jobs.
    (staged_reviews, review_rows), activity_rows = in_parallel([
        lambda: stage_reviews(reviews, f"{root}/stage_reviews"),
        lambda: stage_activity_days(activity_logs, f"{root}/stage_activity", days)])

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(publish_version(df, f"{root}/{name}"))

    def views() -> DataFrame:
        # At most a row for each product and day, so one plain table holds the counts.
        counts, root_counts = views_by_day(read_days(spark, f"{root}/stage_activity", days)), f"{root}/models/views_by_day"
        if days is not None and current_version(spark, root_counts):
            other_days = ~F.coalesce(F.col(DAY).isin(list(days)), F.lit(False))
            counts = read_current(spark, root_counts).filter(other_days).unionByName(counts)
        by_day = stored(counts, "models/views_by_day")
        return stored(by_day.groupBy("product_id").agg(F.sum("view_count").alias("view_count")), "models/views")

    sales, scores, views = in_parallel([
        lambda: stored(product_sales(order_lines, products, categories), "models/sales"),
        lambda: stored(review_summary(staged_reviews), "models/reviews"),
        views])
    candidate = stored(assemble_report(sales, scores, views), "models/product_report")
    tests = model_tests({"stg_sales": sales, "stg_reviews": scores, "stg_views": views,
                         "product_report": candidate}, REPORT_MODEL_TESTS)
    tests_path = publish_version(tests, f"{root}/report_tests")
    return {"mart": stored(candidate, "product_report"), "review_rows": review_rows, "activity_rows": activity_rows,
            "tests": spark.read.parquet(tests_path)}
