"""Exported JSON documents: validation against each collection's rules, typed decoding,
and flattening of nested fields.

Exports hold one JSON document per row, with dates as ``{"$date": ISO text}`` and
decimals as ``{"$numberDecimal": text}``. Bodies are parsed once into a Variant with
``try_parse_json``; the JSON kind of each field is read with ``schema_of_variant``,
so the number 5 and the text "5" stay distinguishable. Everything runs as built-in
expressions inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import METADATA

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DATE_KIND = "OBJECT<`$date`: STRING>"
DECIMAL_KIND = "OBJECT<`$numberDecimal`: STRING>"

# Collection rules: (field, kind, required). Kinds: integer, string, date, decimal,
# boolean, object, rating (an integer from 1 to 5).
DOCUMENT_RULES = {
    "activity_logs": (("user_id", "integer", True), ("action", "string", True),
                      ("timestamp", "date", True), ("metadata", "object", False)),
    "reviews": (("customer_id", "integer", True), ("product_id", "integer", True),
                ("rating", "rating", True), ("comment", "string", False),
                ("date", "date", False), ("verified_purchase", "boolean", False)),
    "price_history": (("product_id", "integer", True), ("price", "decimal", True),
                      ("changed_at", "date", True)),
}


# A date with an optional time of day and offset; the text of a decimal number.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?)?$"
# Other forms of ISO-8601: without separators, seconds or minutes, or with a decimal comma.
SHORT_ISO_DATE = r"^(\d{8}|\d{4}-\d{2}-\d{2})([T ]\d{2}(:?\d{2}(:?\d{2}([.,]\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?$"
# The declared type of a price; a document with one that would not be stored exactly is set aside.
PRICE = T.DecimalType(10, 2)


def _path(field: str, *keys: str) -> str:
    return "$." + field + "".join(f"['{k}']" for k in keys)


def _get(v: Column, field: str, dtype: str, *keys: str) -> Column:
    return F.try_variant_get(v, _path(field, *keys), dtype)


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(_get(v, field, "variant"))


def _date_text(v: Column, field: str) -> Column:
    return _get(v, field, "string", "$date")


def _date_value(v: Column, field: str) -> Column:
    text = _date_text(v, field)
    return (F.when(text.rlike(ISO_DATE), text.try_cast(T.TimestampType()))
            .when(text.rlike(SHORT_ISO_DATE), _long_form(text).try_cast(T.TimestampType())))


def _long_form(text: Column) -> Column:
    """A short ISO-8601 text with its separators, minutes and seconds."""
    for short, long in ((r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3"), (r"[T ](\d{2})(?=$|[Z+-])", "T$1:00"),
                        (r"[T ](\d{2})(\d{2})", "T$1:$2"), (r"(T\d{2}:\d{2})(\d{2})", "$1:$2"),
                        (r"([T ]\d{2}:\d{2})(?=$|[Z+-])", "$1:00"), (",", "."),
                        (r"(T.*[+-]\d{2})$", "$1:00")):
        text = F.regexp_replace(text, short, long)
    return text


def _decimal_value(v: Column, field: str, dtype: T.DecimalType = T.DecimalType(38, 18)) -> Column:
    return _get(v, field, "string", "$numberDecimal").try_cast(dtype)


def _kind_ok(v: Column, field: str, kind: str) -> Column:
    k = _kind(v, field)
    if kind == "integer":
        return k.isin(*INTEGER_KINDS)
    if kind == "rating":
        return k.isin(*INTEGER_KINDS) & _get(v, field, "bigint").between(1, 5)
    if kind == "string":
        return k == "STRING"
    if kind == "boolean":
        return k == "BOOLEAN"
    if kind == "object":
        return k.startswith("OBJECT")
    if kind == "date":
        return (k == DATE_KIND) & _date_value(v, field).isNotNull()
    if kind == "decimal":
        return (k == DECIMAL_KIND) & _get(v, field, "string", "$numberDecimal").rlike(DECIMAL_TEXT)
    raise ValueError(kind)


def _failures(v: Column, rules) -> Column:
    checks = []
    for field, kind, required in rules:
        present = _get(v, field, "variant").isNotNull()
        ok = F.coalesce(_kind_ok(v, field, kind), F.lit(False))
        if kind == "decimal":
            stored = _decimal_value(v, field, PRICE)
            changed = stored.isNull() | (stored != _decimal_value(v, field))  # too large, or rounded
            checks.append(F.when(ok & F.coalesce(changed, F.lit(True)), F.lit(f"{field} does not fit {PRICE.simpleString()}")))
        if required:
            checks.append(F.when(~present, F.lit(f"{field} missing"))
                          .when(~ok, F.lit(f"{field} is not {kind}")))
        else:
            checks.append(F.when(present & ~ok, F.lit(f"{field} is not {kind}")))
    return F.array_compact(F.array(*checks))


def with_variant(raw: DataFrame) -> DataFrame:
    """Add the parsed body as ``_doc``: null unless it is one JSON value and nothing else.

    The parser stops after the first value, so the body is read as the only item of a list.
    The session is set to accept objects that repeat a field; the last value counts.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return raw.withColumn("_doc", F.when(alone, F.try_variant_get(listed, "$[0]", "variant")))


def validation_columns(collection: Column, v: Column) -> tuple[Column, Column]:
    """``(valid, reason)`` for a parsed body ``v`` of ``collection``."""
    reasons = F.when(v.isNull(), F.array(F.lit("body is not valid JSON")))
    reasons = reasons.when(~F.schema_of_variant(v).startswith("OBJECT"),
                           F.array(F.lit("body is not a JSON object")))
    for name, rules in DOCUMENT_RULES.items():
        reasons = reasons.when(collection == name, _failures(v, rules))
    reasons = reasons.otherwise(F.array(F.lit("unknown collection")))
    reason = F.when(F.size(reasons) > 0, F.concat_ws("; ", reasons))
    return reason.isNull(), reason


def validate_documents(raw: DataFrame) -> DataFrame:
    """One row per exported row (repeats kept): object_id, collection, valid, reason."""
    parsed = with_variant(raw)
    valid, reason = validation_columns(F.col("collection"), F.col("_doc"))
    return parsed.select("object_id", "collection", valid.alias("valid"), reason.alias("reason"))


def decode_reviews(parsed: DataFrame) -> DataFrame:
    """Valid review documents as review rows (no review id yet) plus ``source_app``."""
    v = F.col("_doc")
    return parsed.select(
        F.lit(None).cast("bigint").alias("review_id"),
        _get(v, "customer_id", "bigint").alias("customer_id"),
        _get(v, "product_id", "bigint").alias("product_id"),
        _get(v, "rating", "int").alias("rating"),
        _get(v, "comment", "string").alias("comment"),
        _date_value(v, "date").alias("reviewed_at"),
        _get(v, "verified_purchase", "boolean").alias("verified_purchase"),
        _get(v, "source_app", "string").alias("source_app"))


def decode_activity_logs(parsed: DataFrame) -> DataFrame:
    v = F.col("_doc")
    meta = F.struct(*[_get(v, "metadata", f.dataType.simpleString(), f.name).alias(f.name)
                      for f in METADATA.fields])
    has_meta = _get(v, "metadata", "variant").isNotNull()
    return parsed.select(
        _get(v, "user_id", "bigint").alias("user_id"),
        _get(v, "action", "string").alias("action"),
        _date_value(v, "timestamp").alias("ts"),
        F.when(has_meta, meta).alias("metadata"))


def decode_price_history(parsed: DataFrame) -> DataFrame:
    v = F.col("_doc")
    return parsed.select(
        _get(v, "product_id", "bigint").alias("product_id"),
        _decimal_value(v, "price", PRICE).alias("price"),
        _date_value(v, "changed_at").alias("changed_at"))


DECODERS = {"reviews": decode_reviews, "activity_logs": decode_activity_logs,
            "price_history": decode_price_history}


def valid_documents(raw: DataFrame, collection: str) -> DataFrame:
    """Rows of one collection that pass its rules, decoded to the declared types."""
    parsed = with_variant(raw.filter(F.col("collection") == collection))
    valid, _ = validation_columns(F.col("collection"), F.col("_doc"))
    return DECODERS[collection](parsed.filter(valid))


def document_scan(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Read a JSON-lines export of one collection (one document per line), keeping the
    documents that meet its rules, decoded to the collection's declared types."""
    lines = spark.read.text(path).select(
        F.lit(collection).alias("collection"), F.col("value").alias("body"))
    return valid_documents(lines, collection)


def flatten_documents(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become ``parent<sep>child`` columns, types unchanged.

    A null parent gives null children. Raises when two flattened names collide.
    """
    columns: list[Column] = []
    names: list[str] = []

    def walk(prefix: str, path: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(f"{prefix}{sep}{field.name}" if prefix else field.name,
                     path + [field.name], field.dataType)
            return
        names.append(prefix)
        columns.append(F.col(".".join(f"`{p}`" for p in path)).alias(prefix))

    for field in df.schema.fields:
        walk(field.name, [field.name], field.dataType)
    if len(set(names)) != len(names):
        raise ValueError(f"flattened names collide: {sorted(n for n in names if names.count(n) > 1)}")
    return df.select(*columns)
