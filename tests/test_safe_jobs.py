"""Jobs that replace tables: what readers find after failures, reloads and odd inputs."""

from __future__ import annotations

import json

import pytest

from shoplens.operators import customers, staging
from shoplens.plans import jobs, streams, upkeep
from shoplens.sources import documents, files
from shoplens.sources.shop import ShopTables
from support import folder


def test_a_failed_refresh_keeps_the_report(spark, tmp_path, monkeypatch):
    root, small = str(tmp_path), folder("sf0.001")
    jobs.refresh_product_report(spark, small, root)
    before = files.current_version(spark, f"{root}/product_report")

    def broken(*_):
        raise RuntimeError("tests cannot run")

    monkeypatch.setattr(staging, "model_tests", broken)
    with pytest.raises(RuntimeError):
        jobs.refresh_product_report(spark, small, root)
    assert files.current_version(spark, f"{root}/product_report") == before
    assert jobs.read_stored_report(spark, root, "Electronics").count() > 0


def test_the_written_line_table_holds_live_lines(spark, monkeypatch):
    written = {}
    real = upkeep._written

    def noted(df, root, partition_by=()):
        written[root.rpartition("/")[2]] = out = real(df, root, partition_by)
        return out

    monkeypatch.setattr(upkeep, "_written", noted)
    upkeep.apply_line_changes(spark, folder("sf0.001"))
    lines = written["order_lines"]
    assert lines.columns == ShopTables(spark, folder("sf0.001")).order_lines.columns
    assert lines.filter("order_id is null").count() == 0


def test_a_partitioned_table_shows_all_rows_after_each_load(spark, tmp_path):
    for rows in (10, 25):
        data = spark.range(rows).selectExpr("id", "id % 3 AS part")
        files.replace_table(spark, data, str(tmp_path), "parts_by_three", partition_by=["part"])
        assert spark.table("parts_by_three").count() == rows
    spark.sql("DROP VIEW parts_by_three")


def test_logs_stored_as_many_files_are_staged(spark, tmp_path):
    logs = ShopTables(spark, folder("sf0.001")).activity_logs
    logs.repartition(3).write.parquet(f"{tmp_path}/activity_logs.parquet")
    assert streams.stream_stage_activity(spark, str(tmp_path)).count() == logs.count()


def test_document_rules(spark):
    # Bodies made up for the test, some broken on purpose.
    price = lambda amount, date: json.dumps({"product_id": 1, "price": {"$numberDecimal": amount}, "changed_at": {"$date": date}})
    good = price("12.50", "2026-01-02T03:04:05Z")
    cases = {good: True, good + " \n": True, good + " rest": False, good + good: False, f"{good},{good}": False,
             price("12.5", "12:30:00"): False, price("12.5", " 2026-01-02 "): False, price("12.5", "2026-01-02"): True,
             price("1234567890123456789012345", "2026-01-02"): False, price("123456789012.5", "2026-01-02"): False,
             price("a lot", "2026-01-02"): False}
    raw = spark.createDataFrame([(str(i), "price_history", body) for i, body in enumerate(cases)],
                                "object_id string, collection string, body string")
    got = {int(r.object_id): r.valid for r in documents.validate_documents(raw).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    reasons = [r.reason for r in documents.validate_documents(raw).collect() if r.reason]
    assert reasons.count("price does not fit decimal(10,2)") == 2
    typed = documents.valid_documents(raw, "price_history").collect()
    assert len(typed) == sum(cases.values()) and all(r.price is not None and r.changed_at for r in typed)


def test_pair_counts_are_exact(spark):
    rows = spark.range(101).selectExpr("'x' AS city", "id")
    assert customers.pair_counts(rows, "city", "id").first().pairs == 5050
