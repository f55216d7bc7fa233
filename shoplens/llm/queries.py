"""Ready-to-run text jobs, each a function (spark, folder) over its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import (
    archives, decontamination, fingerprints, mixing, near_copies, packing, repeats, secrets, shards, toxicity, urls,
)
from shoplens.session import new_run_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack(packing.token_pieces(_read(spark, folder, "documents"), word_tokenizer()))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, at a shingle similarity of 0.85."""
    return near_copies.near_copies(_read(spark, folder, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without windows of 35 words that occur elsewhere."""
    kept = repeats.without_repeats(_read(spark, folder, "documents"), window=35)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"),
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts and places of known forms, and all places."""
    found = secrets.find_secrets(_read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


# Hosts and starts of paths, as a site owner lists them.
URL_RULES = """VALUES ('allow', 'com/'), ('block', 'example.com/en/'), ('allow', 'www.example.com/en/'),
                      ('block', 'net/es/'), ('block', 'net/fr/') AS rules(verdict, rule)"""


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    pages = _read(spark, folder, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, spark.sql(f"SELECT * FROM {URL_RULES}"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal size, through a stored slot map."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        F.col("doc_id").alias("key"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    slot_map = shards.store_map(shards.balanced_map(shards.slot_sizes(docs), 40),
                                new_run_dir(spark, "slot_map"), version=1)
    return shards.assign_shards(docs, slot_map).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: one row per record."""
    records = archives.read_archives(archives.write_archives(_read(spark, folder, "pages")))
    number = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it changes when the last third is replaced.

    The replacement is the start of the next document in descending order of id.
    """
    docs = _read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprints.text_fingerprint("text"))
    rows = fingerprints.with_next(docs, ["text", "fingerprint"])
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("text"))
    rows = rows.withColumn("edited_fingerprint", fingerprints.text_fingerprint("text"))
    alike = lambda other: fingerprints.fingerprint_likeness("fingerprint", other)
    return rows.select("doc_id", "n_chars", F.sha2("text", 256).alias("edited_sha256"),
                       F.lower(F.hex("fingerprint")).alias("fingerprint"),
                       F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
                       alike("edited_fingerprint").alias("near_edited"), alike("next_fingerprint").alias("near_next"))


def label_grades(labels: DataFrame) -> DataFrame:
    """Severity grades of labelled texts: 0 clean, 1 toxic, 2 toxic and of poor quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 0, 0).otherwise(
        F.when(F.col("quality") == 0, 2).otherwise(1)).alias("grade"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic language in each document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, label_grades(_read(spark, folder, "labels")))
    return toxicity.with_severity(docs, model).select("doc_id", "severity", "toxic")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains an item of the benchmark, with the item."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return decontamination.with_leaks(docs, _read(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source into 64 shards: what the mix takes of each, and where it puts it.

    The mix is half as long again as the documents. Sources weigh 5, 2 and 1 in turn, and none
    is read more than twice.
    """
    stored = new_run_dir(spark, "document_sizes")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    _read(spark, folder, "documents").select("doc_id", "source", words.alias("size")).write.parquet(stored)
    docs = spark.read.parquet(stored)
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3
    sources = docs.groupBy("source").agg(F.sum("size").alias("size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, (5, 2, 1))), turn + 1))
    targets = mixing.capped_targets(sources, share=1.5, cap=2.0)
    mixed = mixing.mix(docs, targets, shards=64).withColumnRenamed("source", "_source")
    figures = targets.select("source", F.col("size").alias("source_size"), "target")
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    return mixed.join(figures, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "placements")
