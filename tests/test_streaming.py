"""Streams give the batch answers, across restarts and replays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import changes
from shoplens.schemas import SCHEMAS
from shoplens.sources.documents import flatten_documents
from shoplens.sources.files import read_current
from shoplens.sources.shop import ShopTables
from shoplens.streaming import hourly_activity, order_totals, stage_activity
from support import folder


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name,per_batch", [("sf0.001", None), ("odd", 2)])
def test_order_totals_stream_restart_and_replay(spark, tmp_path, name, per_batch):
    t = ShopTables(spark, folder(name))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = sorted(r[0] for r in t.line_changes.select("batch_id").distinct().collect())
    for batch_id in batches[:2]:
        t.line_changes.filter(F.col("batch_id") == batch_id).coalesce(1).write.mode("append").parquet(landing)
    order_totals.run_order_totals(spark, landing, folder(name), root, files_per_batch=1)
    first = t.line_changes.filter(F.col("batch_id").isin(batches[:2]))
    expected = changes.apply_line_changes(t.orders, t.order_lines, first)
    assert same(read_current(spark, f"{root}/order_totals"), expected["totals"])
    late = t.line_changes.filter(F.col("batch_id").isin(batches[2:] + batches[:1]))  # the first one arrives again
    late.repartition(3).write.mode("append").parquet(landing)
    order_totals.run_order_totals(spark, landing, folder(name), root, files_per_batch=per_batch)
    expected = changes.apply_line_changes(t.orders, t.order_lines, t.line_changes)
    assert same(read_current(spark, f"{root}/order_totals"), expected["totals"])
    assert same(read_current(spark, f"{root}/order_lines"), changes.live_lines(expected["state"]))


def test_order_totals_of_moved_late_and_repeated_changes(spark, tmp_path):
    """The second run starts with a change older than the one applied before it stopped."""
    lines = [(1, 10, 5, 2, Decimal("1.50")), (2, 10, 5, 1, Decimal("4.00")), (3, 11, None, None, Decimal("9.00"))]
    tables, landing, root = str(tmp_path), str(tmp_path / "landing"), str(tmp_path / "state")
    spark.createDataFrame(lines, SCHEMAS["order_lines"]).write.parquet(f"{tables}/order_lines.parquet")
    orders = [(n, 1, dt.date(2026, 6, 1), "delivered", None) for n in (10, 11, 12)]
    spark.createDataFrame(orders, SCHEMAS["shop_orders"]).write.parquet(f"{tables}/shop_orders.parquet")
    totals = []
    for arrival in ([(8, 1, "update", 1, 11, 5, 3, Decimal("1.00")), (5, 1, "delete", 2, None, None, None, None)],
                    [(7, 2, "update", 1, 10, 5, 9, Decimal("9.00")), (5, 2, "delete", 2, None, None, None, None)],
                    [(9, 3, "insert", 2**60, 12, 2**60 + 1, 1, Decimal("0.01"))]):
        rows = [(*change, dt.datetime(2026, 6, 2)) for change in arrival]
        spark.createDataFrame(rows, SCHEMAS["line_changes"]).write.mode("append").parquet(landing)
        order_totals.run_order_totals(spark, landing, tables, root)
        totals.append({r.order_id: str(r.total_amount) for r in read_current(spark, f"{root}/order_totals").collect()})
    assert totals == [{10: "0.00", 11: "3.00", 12: "0.00"}] * 2 + [{10: "0.00", 11: "3.00", 12: "0.01"}]
    assert (2**60, 12, 2**60 + 1, 1, Decimal("0.01")) in {tuple(r) for r in order_totals.current_lines(spark, root).collect()}


def test_order_totals_keep_state_of_changed_lines_only(spark, tmp_path):
    tables, landing, root = str(tmp_path), str(tmp_path / "landing"), str(tmp_path / "state")
    line = F.expr("id line_id"), F.expr("id % 50 order_id"), F.expr("1L product_id"), F.expr("2 quantity"), F.expr("1.50 unit_price")
    typed = [F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_lines"].fields]
    spark.range(1000).select(*line).select(*typed).write.parquet(f"{tables}/order_lines.parquet")
    orders = [(n, 1, dt.date(2026, 6, 1), "delivered", None) for n in range(50)]
    spark.createDataFrame(orders, SCHEMAS["shop_orders"]).write.parquet(f"{tables}/shop_orders.parquet")
    rows = [(1, 1, "delete", 7, None, None, None, None, dt.datetime(2026, 6, 2)),
            (2, 1, "update", 8, 9, 1, 4, Decimal("1.00"), dt.datetime(2026, 6, 2))]
    spark.createDataFrame(rows, SCHEMAS["line_changes"]).write.parquet(landing)
    query = order_totals.run_order_totals(spark, landing, tables, root)
    assert sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) == 2
    expected = {n: Decimal(60) for n in range(50)} | {7: Decimal(57), 8: Decimal(57), 9: Decimal(64)}
    assert {r.order_id: r.total_amount for r in read_current(spark, f"{root}/order_totals").collect()} == expected
    before = sorted(order_totals.current_lines(spark, root).collect())
    spark.read.parquet(f"{root}/versions").localCheckpoint().write.mode("append").parquet(f"{root}/versions")  # run again
    assert sorted(order_totals.current_lines(spark, root).collect()) == before


def test_stage_activity_stream_restart(spark, tmp_path):
    source = folder("sf0.001")
    target, checkpoint = str(tmp_path / "staged"), str(tmp_path / "checkpoint")
    for _ in range(2):
        stage_activity.run_stage_activity(spark, source, target, checkpoint,
                                          file_glob="activity_logs.parquet")
    logs = ShopTables(spark, source).activity_logs
    assert stage_activity.staged(spark, target).count() == logs.count()


def test_stage_activity_stream_with_late_arrivals(spark, tmp_path):
    logs = ShopTables(spark, folder("sf0.001")).activity_logs
    stored = logs.withColumn("_i", F.monotonically_increasing_id())
    middle = stored.agg(F.percentile_approx("_i", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    target, checkpoint = str(tmp_path / "staged"), str(tmp_path / "checkpoint")
    # split in stored order: rows stored late land in the second file, older than
    # many rows of the first
    stored.filter(F.col("_i") <= middle).drop("_i").write.mode("append").parquet(landing)
    stage_activity.run_stage_activity(spark, landing, target, checkpoint)
    stored.filter(F.col("_i") > middle).drop("_i").write.mode("append").parquet(landing)
    stage_activity.run_stage_activity(spark, landing, target, checkpoint)
    stage_activity.run_stage_activity(spark, landing, target, checkpoint)
    assert same(stage_activity.staged(spark, target), flatten_documents(logs))


def test_hourly_activity_with_late_and_repeated_arrivals(spark, tmp_path):
    logs = ShopTables(spark, folder("sf0.001")).activity_logs.select("user_id", "action", "ts")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = logs.randomSplit([1.0, 1.0, 0.2], seed=3)  # each part has events of all days
    arrived = None
    for number, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        hourly_activity.run_hourly_activity(spark, landing, root, logs.schema)
        if number == 1:  # as if the run had failed after its last arrival and worked on it again
            hourly_activity.add_arrival(part, number, root)
        arrived = part if arrived is None else arrived.unionByName(part)
        expected = arrived.groupBy(F.date_trunc("hour", "ts").alias("hour"), "action").agg(
            F.count("*").alias("event_count"), F.count_distinct("user_id").alias("user_count"))
        assert same(hourly_activity.hourly_activity(spark, root), expected)
