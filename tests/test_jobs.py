"""Jobs that write: reruns change nothing, failures keep the previous output."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import changes, staging
from shoplens.plans import jobs
from shoplens.schemas import PRODUCT_REPORT_COLUMNS, SCHEMAS
from shoplens.sources import documents, files
from shoplens.sources.shop import ShopTables
from support import folder

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def shop(spark):
    return ShopTables(spark, folder("sf0.001"))


def test_reloads_are_repeatable(spark, tmp_path):
    path = folder("sf0.001")
    first = rows(jobs.stage_reviews(spark, path, str(tmp_path / "r")))
    assert rows(jobs.stage_reviews(spark, path, str(tmp_path / "r"))) == first
    logs = rows(jobs.stage_activity(spark, path, str(tmp_path / "a")))
    assert rows(jobs.stage_activity(spark, path, str(tmp_path / "a"))) == logs
    assert len(logs) == ShopTables(spark, path).activity_logs.count()


def test_load_reports_row_count(shop, tmp_path):
    _, count = staging.stage_reviews(shop.reviews, str(tmp_path / "reviews"))
    assert count == shop.reviews.count()


def test_refresh_reruns_and_survives_failure(spark, shop, tmp_path):
    path, root = folder("sf0.001"), str(tmp_path / "refresh")
    first = rows(jobs.refresh_product_report(spark, path, root))
    assert rows(jobs.refresh_product_report(spark, path, root)) == first
    mart_before = files.current_version(spark, f"{root}/product_report")
    broken_lines = shop.order_lines.withColumn(
        "quantity", F.when(F.col("line_id") % 7 == 3, F.raise_error(F.lit("boom")))
        .otherwise(F.col("quantity")))
    with pytest.raises(Exception):
        staging.refresh_product_report(spark, broken_lines, shop.products, shop.categories,
                                       shop.reviews, shop.activity_logs, root)
    assert files.current_version(spark, f"{root}/product_report") == mart_before
    assert rows(files.read_current(spark, f"{root}/product_report")) == first
    tests = files.read_current(spark, f"{root}/report_tests")
    assert tests.count() == 9


def test_publish_csv_keeps_previous_report_on_failure(spark, shop, tmp_path):
    root = str(tmp_path / "csv")
    report = jobs.publish_csv(spark.range(3).select(
        F.col("id").alias("product_id"), F.lit("Café, \"best\"").alias("product"),
        F.lit("Épicerie").alias("category"), F.lit(1).cast("bigint").alias("units_sold"),
        F.lit(12.5).cast("decimal(31,2)").alias("revenue"), F.lit(None).cast("double").alias("avg_rating"),
        F.lit(0).cast("bigint").alias("review_count"), F.lit(0).cast("bigint").alias("view_count")),
        root, PRODUCT_REPORT_COLUMNS)
    before = rows(report)
    broken = spark.range(3).select(F.raise_error(F.lit("boom")).alias("product_id"))
    with pytest.raises(Exception):
        jobs.publish_csv(broken, root, PRODUCT_REPORT_COLUMNS)
    assert rows(files.read_current(spark, root, "csv", PRODUCT_REPORT_COLUMNS)) == before
    assert before[0][1] == 'Café, "best"' and before[0][5] is None


def test_purge_twice_changes_nothing(shop):
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    once = changes.purge_old_logs(shop.activity_logs, as_of)
    assert rows(changes.purge_old_logs(once, as_of)) == rows(once)


def test_quarantine_splits_every_line_once(spark, shop, tmp_path):
    result = jobs.quarantine_order_lines(shop.order_lines, shop.orders, shop.products,
                                         str(tmp_path / "q"))
    assert result.count() == shop.order_lines.count()
    assert result.select("line_id").distinct().count() == shop.order_lines.count()
    bad = files.read_current(spark, str(tmp_path / "q" / "quarantine"))
    assert bad.filter(F.size("reasons") == 0).count() == 0


def test_sorted_documents_are_typed(spark, shop, tmp_path):
    root = str(tmp_path / "docs")
    validation = jobs.sort_documents(shop.raw_documents, root)
    valid = validation.filter("valid").count()
    typed = sum(files.read_current(spark, f"{root}/{c}").count() for c in documents.DECODERS)
    assert typed == valid
    quarantined = files.read_current(spark, f"{root}/quarantine")
    assert quarantined.count() == validation.count() - valid
    reviews = files.read_current(spark, f"{root}/reviews")
    assert reviews.schema["rating"].dataType == SCHEMAS["reviews"]["rating"].dataType


def test_document_scan_reads_export_lines(spark, tmp_path):
    # made-up export lines for the test
    lines = ['{"customer_id": 1, "product_id": 2, "rating": 5, "date": {"$date": "2026-01-02T03:04:05Z"}}',
             '{"customer_id": 1, "product_id": 2, "rating": "5"}']
    path = tmp_path / "reviews.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    (row,) = documents.document_scan(spark, str(path), "reviews").collect()
    assert (row.customer_id, row.rating) == (1, 5)
    assert row.reviewed_at == dt.datetime(2026, 1, 2, 3, 4, 5)
