"""Order totals kept current while order-line changes arrive as a stream.

Spark keeps the last applied change of every changed line in the state of a streaming
aggregate, so a late or repeated change, whose seq is not above it, does nothing. Stored lines
need no state. They and the lines that a batch touches go to the table ``versions``, so a batch
costs work in proportion to its changes.

The version with the highest seq is the line as it is now. A batch that is run again after a
stop writes the same versions again, which changes nothing, and the stream's checkpoint sees
to it that none is left out. Totals are sums over the lines as they are now, so an order that
a line has left loses its amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import line_amount
from shoplens.operators.changes import LINE_VALUES
from shoplens.schemas import AMOUNT, SCHEMAS
from shoplens.sources.files import publish_version
from shoplens.sources.shop import table_path


def _newest(versions: DataFrame) -> DataFrame:
    """The version of each line with the highest seq.

    A maximum for each column, rather than one of a struct, lets Spark aggregate by hash
    without sorting. All columns come from the same row, as they compare the same seqs.
    """
    values = [F.max_by(name, "seq").alias(name) for name in ("live", *LINE_VALUES)]
    return versions.groupBy("line_id").agg(F.max("seq").alias("seq"), *values)


def run_order_totals(spark: SparkSession, changes_folder: str, tables_folder: str, root: str,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Apply the change files in ``changes_folder`` to the order lines of ``tables_folder``.

    With ``available_now`` the query processes every file present and stops; run it again (or
    without it, as a long-running query) to pick up new files. Each run that stops stores the
    order totals and the live lines as tables under ``root``. Results do not depend on how
    files are grouped into micro-batches. Returns the streaming query.
    """
    def files(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)

    def add_versions(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(f"{root}/versions")

    # As a pattern the path may name a file as well as a folder of files.
    stored = files("order_lines", table_path(tables_folder, "order_lines")[:-1] + "[t]").select(
        "line_id", F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("live"), *LINE_VALUES)
    changes = files("line_changes", changes_folder).select(
        "line_id", "seq", (F.col("op") != "delete").alias("live"), *LINE_VALUES)
    writer = (stored.unionByName(_newest(changes)).writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(add_versions))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(table_path(tables_folder, "shop_orders"))
        lines = spark.read.parquet(publish_version(current_lines(spark, root), f"{root}/order_lines"))
        publish_version(_totals(orders, lines), f"{root}/order_totals")
    return query


def _totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("order_id").agg(F.sum(line_amount()).alias("total"))
    return orders.select("order_id").join(totals, "order_id", "left").select(
        "order_id", F.coalesce("total", F.lit(0)).cast(AMOUNT).alias("total_amount"))


def current_totals(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """The total of each of ``orders``, 0 without lines, at any time while the stream runs."""
    return _totals(orders, current_lines(spark, root))


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The live order lines, at any time while the stream runs."""
    return _newest(spark.read.parquet(f"{root}/versions")).filter("live").select("line_id", *LINE_VALUES)
