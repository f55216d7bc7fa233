"""Reading the shop tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One shop table read with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class ShopTables:
    """Lazy accessors for every shop table in ``folder``.

    Each property builds a scan; nothing is read until an action runs, and Catalyst
    prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @cached_property
    def activity_logs(self) -> DataFrame:
        return self.table("activity_logs")

    @cached_property
    def price_history(self) -> DataFrame:
        return self.table("price_history")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def line_changes(self) -> DataFrame:
        return self.table("line_changes")

    @cached_property
    def raw_documents(self) -> DataFrame:
        return self.table("raw_documents")
