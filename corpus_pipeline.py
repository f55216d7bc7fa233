"""Prepares a document collection for training, stage by stage.

Each stage takes (spark, docs, folder) and returns documents with the columns they came
with, but for the last one, which returns packed sequences. The folder holds the tables that
stages consult: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, near_copies, packing, queries, secrets, toxicity
from shoplens.session import new_run_dir


def _own(docs: DataFrame, *added: str) -> tuple[DataFrame, list[Column]]:
    """Documents whose columns make room for those that a stage adds, and how to name them back."""
    aside = {name: f"_own_{name}" for name in added if name in docs.columns}
    return docs.withColumnsRenamed(aside), [F.col(aside.get(c, c)).alias(c) for c in docs.columns]


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model does not call toxic."""
    grades = queries.label_grades(spark.read.parquet(f"{folder}/labels.parquet"))
    kept, columns = _own(docs, "severity", "toxic")
    graded = toxicity.with_severity(kept, toxicity.fit_severity(docs, grades))
    return graded.filter("not toxic").select(*columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    dropped = near_copies.near_copies(docs).filter("not kept").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    kept, columns = _own(docs, "leaks")
    return decontamination.with_leaks(kept, benchmark).filter(F.size("leaks") == 0).select(*columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in the place of each secret."""
    masked = secrets.without_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in training sequences, one row per piece."""
    return packing.pack_ids(packing.token_pieces(docs, queries.word_tokenizer(), keep_ids=True))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage={number}")
        docs = spark.read.parquet(f"{out}/stage={number}")
    return docs
