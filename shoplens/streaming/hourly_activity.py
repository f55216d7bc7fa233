"""Events and active users per hour and action, current after each arrival of log files.

An arrival is reduced to one row per hour, action and user and added to the rows of its days;
then the figures of these days are worked out anew. Rows carry the number of their arrival, so
one that is processed again after a failure replaces what it left. Late events are part of
their own hour whenever they come; days without news are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.functions.money import utc_date
from shoplens.sources.daily import DAY, read_days, replace_days, stored_days


def add_arrival(logs: DataFrame, arrival: int, root: str) -> None:
    """Add the events of ``logs`` to the tables under ``root`` as arrival number ``arrival``."""
    spark, users = logs.sparkSession, f"{root}/users"
    # From micros, so that hours are those of UTC whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600).alias("hour")
    new = logs.groupBy(utc_date(F.col("ts")).alias(DAY), hour, "action", "user_id").agg(
        F.count("*").alias("events")).withColumn("arrival", F.lit(arrival).cast("long"))
    days = [r[0] for r in new.select(DAY).distinct().collect()]
    if not days:
        return
    if not stored_days(spark, users).isEmpty():
        new = read_days(spark, users, days).filter(F.col("arrival") != arrival).unionByName(new)
    replace_days(new, users, days)
    figures = read_days(spark, users, days).groupBy(DAY, "hour", "action").agg(
        F.sum("events").alias("event_count"), F.count_distinct("user_id").alias("user_count"))
    replace_days(figures, f"{root}/hours", days)


def run_hourly_activity(spark: SparkSession, landing: str, root: str, schema: StructType, available_now: bool = True):
    """Keep the figures under ``root`` current with the log files that land in ``landing``.

    With ``available_now`` the query processes every file present and stops; running it again
    resumes where it stopped. Returns the streaming query.
    """
    logs = spark.readStream.schema(schema).parquet(landing).select("user_id", "action", "ts")
    writer = logs.writeStream.foreachBatch(lambda batch, number: add_arrival(batch, number, root)).option(
        "checkpointLocation", f"{root}/_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """The stored figures: ``hour``, ``action``, ``event_count`` and ``user_count``."""
    return read_days(spark, f"{root}/hours").drop(DAY)
