"""Each stage of the document pipeline on a few documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, toxic string, leaks int, severity int"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklm", k=r.randint(3, 8))) for _ in range(n))


@pytest.fixture
def documents(spark):
    def make(texts):
        return spark.createDataFrame([(i, x, "en", None, len(x or ""), "own", i, 5) for i, x in enumerate(texts)], DOCS)
    return make


def kept(df, docs):
    """The ids that stay; their rows are as they came."""
    assert df.columns == docs.columns
    assert df.exceptAll(docs).isEmpty()
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, documents, tmp_path):
    # Invented stand-ins for insults.
    docs = documents([words(i, 20) + (" vexnub zorgle" if i % 4 == 0 else "") for i in range(200)] + ["", None])
    labels = [(i, i % 3 % 2, int(i % 4 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept(stages.without_toxic(spark, docs, str(tmp_path)), docs) == [i for i in range(202) if i % 4 or i >= 200]


def test_one_of_each_group_of_copies_stays(spark, documents):
    base = words(1, 200)
    docs = documents([base, words(2, 50), base + " more", base, None, "", "a b", "A B"])
    assert kept(stages.one_of_near_copies(spark, docs, ""), docs) == [0, 1, 4, 5, 6]


def test_documents_with_benchmark_items_go(spark, documents, tmp_path):
    items = [words(k, 25) for k in range(100, 110)]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([words(i, 60) + (f" {items[i % 10]} " if i % 5 == 0 else " ") + words(-i, 9) for i in range(40)] + [None])
    assert kept(stages.without_benchmark(spark, docs, str(tmp_path)), docs) == [i for i in range(41) if i % 5 or i == 40]


def test_secrets_are_masked_and_lengths_follow(spark, documents):
    # A credential made up for the test.
    docs = documents(["see password=hunter2hunter2 now", "nothing here", None])
    found = {r.doc_id: (r.text, r.n_chars, r.toxic) for r in stages.masked_secrets(spark, docs, "").collect()}
    assert found == {0: ("see [secret] now", 16, "own"), 1: ("nothing here", 12, "own"), 2: (None, None, "own")}


def test_all_ids_are_packed(spark, documents):
    from tokenizers import Tokenizer
    texts = [words(i, 10 * i) for i in range(60)] + [None]
    rows = stages.packed(spark, documents(texts), "").withColumn("n", F.octet_length("ids") / 4)
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lengths = {i: len(own.encode(x or "", add_special_tokens=False).ids) + 1 for i, x in enumerate(texts)}
    packed = rows.groupBy("doc_id").agg(F.sum("n").alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == lengths
    assert rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()
