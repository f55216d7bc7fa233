"""Round trips keep every value; versioned replacement survives failures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs
from shoplens.schemas import SCHEMAS
from shoplens.sources import files

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd_reviews(spark):
    at = dt.datetime(2026, 1, 2, 3, 4, 5, 678901, tzinfo=UTC)
    rows = [(1, 1, 1, 5, 'He said "great", twice', at, True),
            (2, 1, 2, 4, "line one\nline two\n", at, False),
            (3, 2, 2, 3, "", None, None),
            (4, 2, 3, 1, None, at, None),
            (5, 3, 3, 2, "  padded, with comma  ", at, True),
            (6, 3, 4, 5, "Écran café \\ back\\slash", at, False)]
    return spark.createDataFrame(rows, SCHEMAS["reviews"])


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_round_trip_keeps_values(spark, tmp_path, odd_reviews, fmt):
    path = files.publish_version(odd_reviews, str(tmp_path / fmt), fmt=fmt)
    back = files.scan(spark, path, fmt, SCHEMAS["reviews"])
    assert sorted(map(tuple, back.collect()), key=str) == \
        sorted(map(tuple, odd_reviews.collect()), key=str)


def test_csv_keeps_decimals_and_null_doubles(spark, tmp_path):
    df = spark.createDataFrame([(1, Decimal("12345678901234567890.12"), None), (2, None, 4.5)],
                               "id long, revenue decimal(31,2), rating double")
    path = files.publish_version(df, str(tmp_path / "csv"), fmt="csv")
    assert sorted(map(tuple, files.scan(spark, path, "csv", df.schema).collect()), key=str) == \
        sorted(map(tuple, df.collect()), key=str)


def test_failed_write_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path / "table")
    good = spark.range(5)
    first = files.publish_version(good, root)
    broken = spark.range(100).select(
        F.when(F.col("id") == 57, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        files.publish_version(broken, root)
    assert files.current_version(spark, root) == first
    assert files.read_current(spark, root).count() == 5


def test_replace_table_keeps_views_working(spark, tmp_path):
    root = str(tmp_path / "staging")
    files.replace_table(spark, spark.range(3), root, "test_staging_table")
    spark.sql("CREATE OR REPLACE TEMP VIEW test_staging_view AS SELECT * FROM test_staging_table")
    files.replace_table(spark, spark.range(3), root, "test_staging_table")
    assert spark.table("test_staging_view").count() == 3
    files.replace_table(spark, spark.range(7), root, "test_staging_table")
    assert spark.table("test_staging_view").count() == 7


def test_numbered_versions_are_written_once(spark, tmp_path):
    root = str(tmp_path / "numbered")
    first = files.publish_version(spark.range(2), root, version=3)
    again = files.publish_version(spark.range(9), root, version=3)
    assert first == again and files.read_current(spark, root).count() == 2
    assert files.latest_before(spark, root, 3) is None


def test_materialize(spark, tmp_path):
    view = files.materialize(spark.range(4), "test_materialized_view")
    assert view.count() == 4 and spark.table("test_materialized_view").count() == 4
    table = files.materialize(spark.range(6), "test_materialized_table", "table", str(tmp_path / "t"))
    assert table.count() == 6 and spark.table("test_materialized_table").count() == 6


def test_in_parallel_keeps_order_and_raises(spark):
    from shoplens.session import in_parallel
    counts = in_parallel([lambda n=n: spark.range(n).count() for n in (3, 1, 2)])
    assert counts == [3, 1, 2]
    broken = spark.range(3).select(F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        in_parallel([lambda: spark.range(2).count(), lambda: broken.collect()])


def test_lookups_by_either_column_skip_most_files(spark, tmp_path):
    rows = spark.range(60_000).select(F.col("id").alias("a"), F.when(F.col("id") % 99 > 0, F.xxhash64("id") % 5000).alias("b"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        jobs.write_clustered(rows, str(tmp_path / "t"), by=["a", "b"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 60_000
    ranges = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{n}_{c}") for c in "ab" for n, f in (("min", F.min), ("max", F.max))]).collect()
    assert len(ranges) > 40
    for column, value in (("a", 31_000), ("b", 1234)):
        assert sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in ranges) <= len(ranges) / 4
