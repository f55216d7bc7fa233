"""Physical plans: filters reach the scan, only needed columns are read, top-k stays a
top-k, and no analytics query runs Python row by row."""

from __future__ import annotations

import re

import pytest

from shoplens.plans import analytics, quality, reports
from support import folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_is_pushed_to_scan(spark):
    plan = plan_of(analytics.product_lookup(spark, folder("sf0.001")))
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", plan)
    assert any("EqualTo(product_id,3)" in p for p in pushed)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(analytics.total_revenue(spark, folder("sf0.001")))
    assert "ReadSchema: struct<quantity:int,unit_price:decimal(10,2)>" in plan


def test_nested_field_pruning(spark):
    plan = plan_of(analytics.activity_by_city(spark, folder("sf0.001")))
    assert "ReadSchema: struct<metadata:struct<city:string>>" in plan


@pytest.mark.parametrize("query", [analytics.cheapest_products, analytics.recent_orders,
                                   analytics.best_sellers])
def test_top_k_is_take_ordered(spark, query):
    assert "TakeOrderedAndProject" in plan_of(query(spark, folder("sf0.001")))


@pytest.mark.parametrize("query", [
    analytics.revenue_by_city, analytics.order_details, analytics.latest_order_per_customer,
    analytics.category_price_extremes, reports.product_report, reports.product_profiles,
    quality.check_unique, quality.check_foreign_key])
def test_no_python_and_no_single_partition_window(spark, query):
    plan = plan_of(query(spark, folder("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_report_aggregates_before_joining(spark):
    df = reports.product_report(spark, folder("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # sales, review scores and view counts are each aggregated below the joins
    assert optimized.count("Aggregate") >= 3


def test_hot_customer_join_is_split(spark):
    """One customer with a third of the orders: the adaptive planner splits it."""
    from pyspark.sql import functions as F

    from shoplens.operators import customers as customer_ops
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        orders = spark.range(60000).select(
            F.col("id").alias("order_id"),
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000).alias("customer_id"))
        people = spark.range(5000).select(F.col("id").alias("customer_id"),
                                          F.concat(F.lit("c"), F.col("id")).alias("name"))
        for df in (customer_ops.customers_right_orders(people, orders),
                   customer_ops.customers_full_orders(people, orders),
                   customer_ops.customers_left_orders(people, orders)):
            assert len(df.collect()) >= 60000
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "isFinalPlan=true" in plan and "skew=true" in plan, plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _query_functions():
    import inspect
    found = []
    for module in (analytics, reports, quality):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and params == ["spark", "folder"]
                    and not name.startswith("_")):
                found.append(fn)
    return found


@pytest.mark.parametrize("query", _query_functions(), ids=lambda f: f.__name__)
def test_no_cartesian_or_nested_loop_join(spark, query):
    df = query(spark, folder("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    # a full outer join cannot split a hot key on either side
    assert "FullOuter" not in plan


@pytest.mark.parametrize("query,pushed", [(analytics.user_timeline, "EqualTo(user_id,7)"),
                                          (analytics.price_timeline, "EqualTo(product_id,3)")])
def test_timeline_filters_reach_the_scan(spark, query, pushed):
    plan = plan_of(query(spark, folder("sf0.001")))
    assert any(pushed in p for p in re.findall(r"PushedFilters: \[[^\]]*\]", plan))


def test_day_layout_prunes_partitions(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from shoplens.plans import jobs
    logs = jobs.write_clustered_tables(spark, folder("sf0.001"))
    day = logs.agg(F.min("log_date")).first()[0]
    one_day = logs.filter(F.col("log_date") == F.lit(day))
    plan = plan_of(one_day)
    assert re.search(r"PartitionFilters: \[[^\]]*log_date", plan)
    assert isinstance(day, dt.date) and one_day.count() > 0


def test_bucketed_lines_aggregate_without_shuffle(spark, tmp_path):
    from shoplens.plans import jobs
    from shoplens.sources.shop import ShopTables
    lines = ShopTables(spark, folder("sf0.001")).order_lines
    jobs.write_bucketed(lines, str(tmp_path / "lines"), ["order_id"], "test_bucketed_lines", buckets=4)
    per_order = spark.table("test_bucketed_lines").groupBy("order_id").count()
    per_order.collect()
    plan = plan_of(per_order)
    assert "Exchange hashpartitioning" not in plan.split("== Initial Plan ==")[0]
    assert per_order.count() == lines.select("order_id").distinct().count()
