"""File sources and sinks, and versioned tables that are replaced safely.

Overwriting a Parquet folder in place empties it before the new files exist, and a
failed overwrite leaves it empty. Tables here are instead written as versions:

    <root>/v-<sortable id>/part-*.parquet + _SUCCESS

A version counts only once Spark's job commit has written ``_SUCCESS``; readers take
the newest committed version. A failed or half-written run therefore leaves the
previous version current, and a reader sees either the old table or the complete
new one. Catalog tables are repointed to the new version, so views defined on them
keep answering. One writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV that round-trips every string: RFC 4180 quoting, no trimming on write,
# microsecond timestamps, quoted values may span lines.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
    "multiLine": "true", "encoding": "UTF-8",
}
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# The writer marks null as an unquoted empty field and "" as a quoted one. The reader
# would turn both into null because its null marker defaults to the empty string; a
# marker no field can hold keeps the two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS, "json": JSON_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS, "json": JSON_OPTIONS}


def scan(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder written with ``FORMAT_OPTIONS``; pass ``schema`` to keep exact types."""
    reader = spark.read.format(fmt).options(**READ_OPTIONS[fmt])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# --- versioned folders ---------------------------------------------------------------

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(f"{root.rstrip('/')}/{name}")
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def new_version_path(root: str, version: int | None = None) -> str:
    """A fresh folder for a version; ids sort as numbers (time by default)."""
    number = time.time_ns() if version is None else version
    return f"{root.rstrip('/')}/v-{number:020d}-{uuid.uuid4().hex[:8]}"


def version_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("/", 1)[-1][2:22])


def committed_version(spark: SparkSession, root: str, version: int) -> str | None:
    """The committed folder of numbered ``version``, if one was committed."""
    for path in committed_versions(spark, root):
        if version_number(path) == version:
            return path
    return None


def latest_before(spark: SparkSession, root: str, version: int) -> str | None:
    """The newest committed version numbered below ``version``."""
    older = [p for p in committed_versions(spark, root) if version_number(p) < version]
    return older[-1] if older else None


def publish_version(df: DataFrame, root: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = (),
                    options: Mapping[str, str] | None = None, version: int | None = None) -> str:
    """Write ``df`` as a new version under ``root``; it becomes current on commit.

    With a ``version`` number that is already committed, nothing is written and the
    committed folder is returned, so replaying a numbered step is harmless.
    """
    if version is not None:
        done = committed_version(df.sparkSession, root, version)
        if done:
            return done
    path = new_version_path(root, version)
    writer = df.write.mode("errorifexists").format(fmt).options(
        **{**FORMAT_OPTIONS[fmt], **(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, root: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return scan(spark, path, fmt, schema)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Point catalog table ``name`` at ``path``, creating it when missing."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")


def register_partitioned(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog view ``name`` at a partitioned Parquet table in one step.

    A view finds the partitions of ``path`` by itself; a table would keep its old list.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str | None = None,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` into a new committed version, then expose it (and table ``name``).

    The new contents are fully written before anything points at them, so a failure
    at any step keeps the previous contents readable and unchanged.
    """
    path = publish_version(df, root, partition_by=partition_by)
    if name and partition_by:
        register_partitioned(spark, name, path)
    elif name:
        register_table(spark, name, path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else \
        spark.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Name a result for SQL users: a temp ``view`` (recomputed on use) or a stored
    ``table`` written as a new version under ``root`` and registered as ``name``."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if root is None:
            raise ValueError("a stored table needs a root folder")
        return replace_table(df.sparkSession, df, root, name)
    raise ValueError(f"unknown kind {kind!r}")
