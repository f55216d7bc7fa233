"""Tables kept by day, so that a job reads and writes only the days it works on.

The rows of each day lie in a folder of their own under ``<root>/rows``. The table
``<root>/days``, with one row per day, names the run that wrote the day last and its number of
rows. It is replaced as the last step of a change (see ``shoplens.sources.files``), so readers
find all days as they were before it or all as they are after it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.files import current_version, publish_version, read_current

DAY = "log_date"
_DAYS = f"{DAY} date, run string, row_count long"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """``log_date``, ``run`` and ``row_count`` of each stored day; null is the day of rows without time."""
    if current_version(spark, f"{root}/days") is None:
        return spark.createDataFrame([], _DAYS)
    return read_current(spark, f"{root}/days")


def read_days(spark: SparkSession, root: str, only: Sequence[dt.date | None] | None = None) -> DataFrame:
    """The rows of all stored days, or of ``only`` some; the others' files are not opened."""
    found = [r for r in stored_days(spark, root).collect() if r.row_count and (only is None or r[DAY] in only)]
    paths = [f"{root}/rows/run={r.run}/{DAY}={r[DAY] or _NO_DAY}" for r in found]
    # The schema of any run is that of all: with no day to read, the last run's gives the columns.
    rows = spark.read.option("basePath", f"{root}/rows").parquet(*(paths or [f"{root}/rows"]))
    return (rows if paths else rows.limit(0)).drop("run").withColumn(DAY, F.col(DAY).cast("date"))


def replace_days(rows: DataFrame, root: str, days: Sequence[dt.date | None] | None = None) -> DataFrame:
    """Store ``rows``, which have a column ``log_date``, as the new content of their days.

    ``days`` names the days that are replaced: one without rows becomes empty. By default they
    are those of ``rows``, and a table is created when missing. Returns the list of days.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    path = f"{root}/rows/run={run}"
    # Ranges of (day, row) make few files for a day and still split a busy one.
    rows.repartitionByRange(DAY, F.xxhash64(*rows.columns)).write.partitionBy(DAY).parquet(path)
    written = spark.read.schema(rows.schema).parquet(path).groupBy(DAY).agg(F.count("*").alias("row_count"))
    written = written.select(DAY, F.lit(run).alias("run"), "row_count")
    replaced = written.select(DAY) if days is None else spark.createDataFrame([(d,) for d in days], f"{DAY} date")
    replaced = replaced.withColumnRenamed(DAY, "_day")
    kept = stored_days(spark, root).join(replaced, F.col(DAY).eqNullSafe(F.col("_day")), "left_anti")
    publish_version(kept.unionByName(written).coalesce(1), f"{root}/days")
    return stored_days(spark, root)


def purge_before(spark: SparkSession, root: str, time: str, cutoff: dt.datetime) -> DataFrame:
    """Forget rows whose ``time`` is before ``cutoff``; returns the list of days.

    Only the day of the cutoff is read and written again. Earlier days leave the list, later
    ones and rows without time stay as they are.
    """
    day = cutoff.astimezone(dt.timezone.utc).date()
    if stored_days(spark, root).filter(F.col(DAY) == day).isEmpty():
        rest = stored_days(spark, root)
    else:
        left = read_days(spark, root, only=[day]).filter(F.col(time) >= F.lit(cutoff))
        rest = replace_days(left, root, days=[day])
    publish_version(rest.filter(F.col(DAY).isNull() | (F.col(DAY) >= F.lit(day))).coalesce(1), f"{root}/days")
    return stored_days(spark, root)
