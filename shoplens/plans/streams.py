"""Streaming jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_dir
from shoplens.streaming import order_totals, stage_activity
from shoplens.sources.files import read_current


def stream_stage_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the activity logs of ``folder``, one file or many, as a stream, then restart the
    stream (which finds nothing new) and return the staged rows."""
    root = new_run_dir(spark, "stream_stage_activity")
    # As a pattern the path may name a file as well as a folder of files.
    table = f"{folder}/activity_logs.parque[t]"
    for _ in range(2):
        stage_activity.run_stage_activity(spark, table, f"{root}/staged", f"{root}/_checkpoint")
    return stage_activity.staged(spark, f"{root}/staged")


def stream_order_totals_from(spark: SparkSession, folder: str, changes_folder: str,
                             root: str) -> DataFrame:
    """Run the order-totals stream over the change files in ``changes_folder``,
    starting from the orders and lines of ``folder``; returns the stored totals."""
    order_totals.run_order_totals(spark, changes_folder, folder, root)
    return read_current(spark, f"{root}/order_totals")
