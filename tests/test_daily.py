"""Tables kept by day: what a job on some days reads, writes and leaves alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.money import utc_date
from shoplens.operators import reports, staging
from shoplens.plans import upkeep
from shoplens.sources import daily
from shoplens.sources.documents import flatten_documents
from shoplens.sources.shop import ShopTables
from support import folder

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3)]
ROWS = "log_date date, ts timestamp, n int"


def at(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour), dt.timezone.utc)


def runs(spark, root):
    return {r.log_date: r.run for r in daily.stored_days(spark, root).collect()}


@pytest.fixture
def table(spark, tmp_path):
    rows = [(d, at(d, h), h) for d in DAYS for h in (1, 12)] + [(None, None, 7)]
    daily.replace_days(spark.createDataFrame(rows, ROWS), str(tmp_path))
    return str(tmp_path)


def numbers(spark, root, **kwargs):
    return sorted((str(r.log_date), r.n) for r in daily.read_days(spark, root, **kwargs).collect())


def test_replacing_a_day_leaves_the_others(spark, table):
    before = runs(spark, table)
    daily.replace_days(spark.createDataFrame([(DAYS[1], at(DAYS[1], 5), 5)], ROWS), table)
    after = runs(spark, table)
    assert {d for d in after if after[d] != before[d]} == {DAYS[1]}
    assert numbers(spark, table, only=DAYS[:2]) == [("2026-03-01", 1), ("2026-03-01", 12), ("2026-03-02", 5)]
    daily.replace_days(spark.createDataFrame([], ROWS), table, days=[DAYS[0], None])
    assert numbers(spark, table) == [("2026-03-02", 5), ("2026-03-03", 1), ("2026-03-03", 12)]
    assert numbers(spark, table, only=[DAYS[0]]) == []


def test_purge_writes_the_day_of_the_cutoff_alone(spark, table):
    before = runs(spark, table)
    for _ in range(2):  # the second time changes nothing
        daily.purge_before(spark, table, "ts", at(DAYS[1], 12))
        assert numbers(spark, table) == [("2026-03-02", 12), ("2026-03-03", 1), ("2026-03-03", 12), ("None", 7)]
    after = runs(spark, table)
    assert after[DAYS[2]] == before[DAYS[2]] and after[None] == before[None]


def test_purge_takes_the_present_when_no_time_is_given(spark):
    assert upkeep.purge_old_logs(spark, folder("sf0.001"), as_of=None, days=36_500).count() == ShopTables(
        spark, folder("sf0.001")).activity_logs.count()


def test_refresh_reads_the_new_day_and_equals_a_full_rebuild(spark, tmp_path):
    t = ShopTables(spark, folder("sf0.001"))
    by_day, root = f"{tmp_path}/logs", f"{tmp_path}/report"
    t.activity_logs.withColumn("log_date", utc_date(F.col("ts"))).write.partitionBy("log_date").parquet(by_day)
    logs = spark.read.parquet(by_day)
    new = logs.agg(F.max("log_date")).first()[0]
    shop = (t.order_lines, t.products, t.categories, t.reviews)
    staging.refresh_product_report(spark, *shop, logs.filter(F.col("log_date") < new), root)
    before = runs(spark, f"{root}/stage_activity")

    # The logs of any other day would fail the refresh if they were read.
    guarded = logs.withColumn("action", F.when(F.col("log_date") == new, F.col("action")).otherwise(F.raise_error(F.lit("read"))))
    result = staging.refresh_product_report(spark, *shop, guarded, root, days=[new])
    plan = logs.filter(F.col("log_date").isin([new]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [log_date" in plan or "PartitionFilters: [isnotnull(log_date" in plan
    after = runs(spark, f"{root}/stage_activity")
    assert {d for d in after if after[d] != before.get(d)} == {new}
    full = reports.product_report(*shop, t.activity_logs)
    assert result["mart"].exceptAll(full).isEmpty() and full.exceptAll(result["mart"]).isEmpty()
    staged = daily.read_days(spark, f"{root}/stage_activity").drop("log_date")
    expected = flatten_documents(t.activity_logs)
    assert result["activity_rows"] == expected.count()
    assert staged.exceptAll(expected).isEmpty() and expected.exceptAll(staged).isEmpty()
    assert result["tests"].count() == 9
