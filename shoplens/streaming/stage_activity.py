"""Continuous staging of activity logs: new log files are flattened as they arrive.

A file stream source picks up every new Parquet file under the source folder, the
nested ``metadata`` is flattened into ``metadata_<field>`` columns, and the rows are
appended to a Parquet folder by the file sink. The sink commits each micro-batch in
its metadata log together with the checkpoint, so a stop and restart at any point
neither loses nor repeats a row, and readers (through Spark) see only committed
batches. No watermark is set: late rows are staged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.schemas import SCHEMAS
from shoplens.sources.documents import flatten_documents


def run_stage_activity(spark: SparkSession, source_folder: str, target: str, checkpoint: str,
                       file_glob: str | None = None, files_per_batch: int | None = None,
                       available_now: bool = True, schema: StructType = SCHEMAS["activity_logs"]):
    """Stage the log files of ``source_folder`` (optionally only names matching
    ``file_glob``) into ``target``. Files with further columns need their own ``schema``.
    Returns the streaming query."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    flat = flatten_documents(reader.parquet(source_folder))
    writer = (flat.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def staged(spark: SparkSession, target: str) -> DataFrame:
    """The committed staged rows (read through the sink's metadata log)."""
    return spark.read.parquet(target)
