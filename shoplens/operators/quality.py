"""Data-quality checks: each returns the offending rows, so a job can fail or set them aside.

Every check scans a table once: rules on the same table are evaluated together and
their failures exploded into rows, and uniqueness is one aggregate per table over
(column, value) pairs with map-side partial counts, so a value repeated a million
times still shuffles one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import (ALLOWED_VALUES, FOREIGN_KEYS, REQUIRED_COLUMNS, TEXT_WIDTHS,
                              UNIQUE_COLUMNS, VALUE_CHECKS)

Tables = Mapping[str, DataFrame]


def _row_id(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("bigint").alias("row_id")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _by_table(items):
    grouped: dict[str, list] = {}
    for item in items:
        grouped.setdefault(item[0], []).append(item)
    return grouped


def check_not_null(tables: Tables, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
                   ) -> DataFrame:
    """(table_name, column_name, row_id) for every null in a required column."""
    frames = []
    for table, columns in required.items():
        df = tables[table]
        hits = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
        frames.append(df.select(F.lit(table).alias("table_name"), _row_id(df),
                                F.explode(hits).alias("column_name"))
                      .select("table_name", "column_name", "row_id"))
    return _union(frames)


def check_unique(tables: Tables, columns: Sequence[tuple[str, str]] = UNIQUE_COLUMNS) -> DataFrame:
    """(table_name, column_name, value, occurrences) for each non-null repeated value.

    Nearly all values of such columns occur once. So 8-byte hashes are counted first, and only
    values whose hash repeats are compared themselves.
    """
    frames = []
    for table, items in _by_table(columns).items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(c).cast("string").alias("value")) for _, c in items])
        values = (tables[table].select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull())
                  .withColumn("hash", F.xxhash64("column_name", "value")))
        repeated = values.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
        frames.append(values.join(repeated, "hash", "left_semi").groupBy("column_name", "value")
                      .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
                      .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences"))
    return _union(frames)


def check_foreign_key(tables: Tables, references=FOREIGN_KEYS) -> DataFrame:
    """(child_table, child_column, row_id, missing_value) for each dangling non-null reference."""
    frames = []
    for child, column, parent, key in references:
        df = tables[child]
        refs = df.select(_row_id(df), F.col(column).alias("missing_value")).filter(
            F.col("missing_value").isNotNull())
        keys = tables[parent].select(F.col(key).alias("missing_value"))
        frames.append(refs.join(keys, "missing_value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "row_id",
            F.col("missing_value").cast("bigint")))
    return _union(frames)


_COMPARE = {">": lambda c, b: c > b, ">=": lambda c, b: c >= b,
            "<": lambda c, b: c < b, "<=": lambda c, b: c <= b}


def check_condition(tables: Tables, rules=VALUE_CHECKS) -> DataFrame:
    """(rule, row_id) for each row failing a value check; a null value passes."""
    frames = []
    for table, items in _by_table([(t, name, c, op, b) for name, t, c, op, b in rules]).items():
        df = tables[table]
        fails = F.array_compact(F.array(*[
            F.when(~_COMPARE[op](F.col(c), F.lit(b)), F.lit(name)) for _, name, c, op, b in items]))
        frames.append(df.select(_row_id(df), F.explode(fails).alias("rule"))
                      .select("rule", "row_id"))
    return _union(frames)


def check_allowed_values(tables: Tables, lists=ALLOWED_VALUES) -> DataFrame:
    """(table_name, row_id, value) for each value outside its allowed list; null passes."""
    frames = []
    for table, column, allowed in lists:
        df = tables[table]
        frames.append(df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
                      .select(F.lit(table).alias("table_name"), _row_id(df),
                              F.col(column).alias("value")))
    return _union(frames)


def check_type_bounds(tables: Tables, widths=TEXT_WIDTHS) -> DataFrame:
    """(table_name, column_name, row_id, length) for text longer than its declared width.

    Length counts code points as stored, so a decomposed accent counts twice.
    """
    frames = []
    for table, items in _by_table(widths).items():
        df = tables[table]
        hits = F.array_compact(F.array(*[
            F.when(F.length(c) > w, F.struct(F.lit(c).alias("column_name"),
                                             F.length(c).alias("length")))
            for _, c, w in items]))
        frames.append(df.select(_row_id(df), F.explode(hits).alias("h"))
                      .select(F.lit(table).alias("table_name"), "h.column_name", "row_id",
                              F.col("h.length").cast("int").alias("length")))
    return _union(frames)


def model_tests(models: Mapping[str, DataFrame],
                tests: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(model, column, test, failures) for ``not_null`` and ``unique`` column tests.

    A not_null failure is a null row; a unique failure is a distinct non-null value
    seen more than once. A model's tests share one pass: rows are grouped once by the
    model's unique-tested column (partial counts per executor), and every failure
    count is read off that grouping.
    """
    frames = []
    for model, items in _by_table(tests).items():
        df = models[model]
        keys = sorted({column for _, column, test in items if test == "unique"})
        unknown = [test for _, _, test in items if test not in ("unique", "not_null")]
        if unknown:
            raise ValueError(f"unknown test {unknown[0]!r}")
        if len(keys) != 1:
            for _, column, test in items:
                frames.append(model_tests({model: df}, [(model, column, test)]) if len(keys) > 1
                              else _not_null_only(df, model, column))
            continue
        key = keys[0]
        others = [column for _, column, test in items if test == "not_null" and column != key]
        grouped = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(others)])
        failures = {("unique", key): F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)),
                    ("not_null", key): F.coalesce(F.sum(F.when(F.col(key).isNull(),
                                                               F.col("_rows"))), F.lit(0))}
        for i, c in enumerate(others):
            failures[("not_null", c)] = F.coalesce(F.sum(f"_null_{i}"), F.lit(0))
        counts = F.array(*[F.struct(F.lit(column).alias("column"), F.lit(test).alias("test"),
                                    failures[(test, column)].cast("bigint").alias("failures"))
                           for _, column, test in items])
        frames.append(grouped.agg(counts.alias("_c")).select(F.explode("_c").alias("c"))
                      .select(F.lit(model).alias("model"), "c.column", "c.test", "c.failures"))
    return _union(frames)


def _not_null_only(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column"), F.lit("not_null").alias("test"),
        "failures")


# The nine tests on the report's models: product_id not_null and unique on each model,
# revenue not_null on the mart.
REPORT_MODEL_TESTS = (
    ("stg_sales", "product_id", "not_null"), ("stg_sales", "product_id", "unique"),
    ("stg_reviews", "product_id", "not_null"), ("stg_reviews", "product_id", "unique"),
    ("stg_views", "product_id", "not_null"), ("stg_views", "product_id", "unique"),
    ("product_report", "product_id", "not_null"), ("product_report", "product_id", "unique"),
    ("product_report", "revenue", "not_null"),
)
