"""The skew-safe ranking equals Spark's window functions, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranked


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # group 0 holds about a third of the rows; values repeat to create ties
        group = 0 if rng.random() < 0.35 else rng.choice([1, 2, 3, None])
        value = rng.choice([None, *range(40)])
        rows.append((i, group, value))
    return spark.createDataFrame(rows, "id long, grp int, v int")


@pytest.mark.parametrize("partitions", [1, 3, 17])
@pytest.mark.parametrize("method", ["rank", "row_number", "dense_rank"])
def test_partitioned_matches_window(skewed, partitions, method):
    order = [("v", False), ("id", True)] if method == "row_number" else [("v", False)]
    got = ranked(skewed, order, partition_by=["grp"], method=method, out="r", num_partitions=partitions)
    window = Window.partitionBy("grp").orderBy(*[F.col(c).desc() if not a else F.col(c).asc()
                                                 for c, a in order])
    want = skewed.withColumn("r", getattr(F, method)().over(window))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("method", ["rank", "dense_rank"])
def test_global_matches_window(skewed, method):
    got = ranked(skewed, [("v", True)], method=method, out="r", num_partitions=7)
    want = skewed.withColumn("r", getattr(F, method)().over(Window.orderBy(F.col("v").asc())))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_rejects_unknown_method(skewed):
    with pytest.raises(ValueError):
        ranked(skewed, [("v", True)], method="percent_rank")


@pytest.mark.parametrize("partitions", [1, 5])
def test_global_row_number(skewed, partitions):
    got = ranked(skewed, [("v", True), ("id", True)], method="row_number", out="r",
                 num_partitions=partitions)
    want = skewed.withColumn("r", F.row_number().over(Window.orderBy("v", "id")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("method,last", [("rank", 2001), ("dense_rank", 2), ("row_number", 2002)])
def test_a_tie_of_most_rows_and_ids_beyond_double_precision(spark, method, last):
    big = 2**53 + 1
    rows = [(None if i % 2 else big, 1, 5) for i in range(2000)] + [(big, 1, 9), (big + 2, 1, 9)]
    order = [("v", True), ("id", True)] if method == "row_number" else [("v", True)]
    got = ranked(spark.createDataFrame(rows, "id long, grp int, v int"), order, ["grp"], method, "r", num_partitions=4)
    assert got.filter("v = 9 and id is not null").agg(F.max("r")).first()[0] == last
    assert {r.id for r in got.collect()} == {None, big, big + 2}


def test_ranks_use_sql_functions_only(skewed):
    plan = ranked(skewed, [("v", False)], partition_by=["grp"], out="r")._jdf.queryExecution().toString()
    assert "Python" not in plan and "MapInPandas" not in plan and "NestedLoop" not in plan
