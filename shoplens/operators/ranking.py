"""Ranks and row numbers that never put a whole group, or the whole table, in one task.

An ordinary window runs each group in one task, and a ranking without groups in a single
one. ``ranked`` splits the work at every size in the same way:

1. Rows are range-partitioned on the group and sort keys, so a large group is spread over
   several ranges, and written to the shared folder with the number of their range.
2. A window within each range and group adds up what comes before a row there.
3. What earlier ranges hold of the same group is added. Only the first group of a range can
   have begun in an earlier one, so these sums are at most one row per range: a broadcast
   with a proven bound.

``rank`` and ``dense_rank`` are worked out on the distinct sort values with their number of
rows, then joined to the rows, so a value that many rows share is one row in these steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import new_run_dir

_RANGE, _ROWS, _BEFORE = "_rk_range", "_rk_rows", "_rk_before"
METHODS = ("rank", "row_number", "dense_rank")


def _sort_expr(name: str, ascending: bool) -> Column:
    # Spark's defaults: nulls first when ascending, last when descending.
    return F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()


def _join_on(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on equal keys, null matching null; the other side's keys are left out."""
    names = {c: f"_rk_key{i}" for i, c in enumerate(keys)}
    other = other.withColumnsRenamed(names)
    match = F.lit(True)
    for key, renamed in names.items():
        match = match & F.col(key).eqNullSafe(F.col(renamed))
    return df.join(other, match, "left").drop(*names.values())


def ranked(df: DataFrame, order_by: Sequence[tuple[str, bool]], partition_by: Sequence[str] = (),
           method: str = "rank", out: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``rank``, ``row_number`` or ``dense_rank`` of each row.

    ``order_by`` is a list of ``(column, ascending)``; ``partition_by`` the group columns.
    For ``row_number`` put a unique key last in ``order_by``: it makes the numbering
    deterministic and lets rows with equal values be split. ``num_partitions`` is the number
    of ranges, by default the session's shuffle partitions.
    """
    if method not in METHODS:
        raise ValueError(f"unknown ranking method {method!r}")
    groups = list(partition_by)
    if method == "row_number":
        numbered = _with_place(df.withColumn(_ROWS, F.lit(1)), order_by, groups, out, num_partitions)
        return numbered.select(*[c for c in df.columns if c != out], out)
    keys = list(dict.fromkeys([*groups, *[c for c, _ in order_by]]))
    rows = F.count("*") if method == "rank" else F.lit(1)
    values = _with_place(df.groupBy(*keys).agg(rows.alias(_ROWS)), order_by, groups, _BEFORE, num_partitions)
    joined = _join_on(df, values.select(*keys, _BEFORE), keys)
    return joined.select(*[c for c in df.columns if c != out], F.col(_BEFORE).alias(out))


def _with_place(rows: DataFrame, order_by: Sequence[tuple[str, bool]], groups: list[str], out: str,
                num_partitions: int | None) -> DataFrame:
    """Add ``out``: 1 plus the sum of ``_ROWS`` over the rows that come before in the group."""
    spark = rows.sparkSession
    order = [_sort_expr(c, a) for c, a in order_by]
    sort = [F.col(c).asc_nulls_first() for c in groups] + order
    ranges = rows.repartitionByRange(*([num_partitions] if num_partitions else []), *sort)
    ranges = ranges.withColumn(_RANGE, F.spark_partition_id())
    folder = new_run_dir(spark, "ranks")
    ranges.write.parquet(folder)
    stored = spark.read.schema(ranges.schema).parquet(folder)

    def before(window) -> Column:
        return F.sum(_ROWS).over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals = stored.groupBy(_RANGE, *groups).agg(F.sum(_ROWS).alias(_ROWS))
    earlier = (totals.withColumn("_rk_earlier", before(Window.partitionBy(*groups).orderBy(_RANGE)))
               .filter("_rk_earlier > 0").drop(_ROWS))
    here = stored.withColumn("_rk_here", before(Window.partitionBy(_RANGE, *groups).orderBy(*order)))
    place = F.coalesce("_rk_here", F.lit(0)) + F.coalesce("_rk_earlier", F.lit(0)) + 1
    return _join_on(here, F.broadcast(earlier), [_RANGE, *groups]).withColumn(out, place.cast("long"))
