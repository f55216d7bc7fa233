"""Relational tables over JDBC, read in parallel slices and written in batches.

A plain ``spark.read.jdbc(url, table)`` reads the whole table through one connection
in one task. ``jdbc_table_scan`` instead splits the read on a numeric key into
``num_partitions`` ranges, each read by its own task and connection; bounds not given
are taken from the table with one ``min``/``max`` query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _options(url: str, properties: Mapping[str, str] | None) -> dict[str, str]:
    return {"url": url, **(properties or {})}


def jdbc_query_scan(spark: SparkSession, url: str, query: str,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``query``, computed by the database (aggregates stay there)."""
    return spark.read.format("jdbc").options(**_options(url, properties)).option(
        "query", query).load()


def jdbc_table_scan(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into key ranges."""
    reader = (spark.read.format("jdbc").options(**_options(url, properties))
              .option("dbtable", table).option("fetchsize", fetch_size))
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = jdbc_query_scan(
                spark, url, f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                            f"FROM {table}", properties).first()
            lower_bound = bounds["lo"] if lower_bound is None else lower_bound
            upper_bound = bounds["hi"] if upper_bound is None else upper_bound
        if lower_bound is not None and upper_bound is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", int(lower_bound))
                      .option("upperBound", int(upper_bound) + 1)
                      .option("numPartitions", num_partitions))
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str,
                properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Insert ``df`` into ``table`` in batches, with at most ``num_partitions`` connections."""
    writer = (df.write.format("jdbc").options(**_options(url, properties))
              .option("dbtable", table).option("batchsize", batch_size).mode("append"))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.save()
