"""Mixing of sources: targets, quotas and places in shards."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing

DOCS = "doc_id long, size long, source string, shard int, placements string"


def filled(sizes, weights, share, cap):
    """Targets by sharing out what exceeds a limit until nothing does."""
    total, targets, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        full = {i for i in open_ if weights[i] * left / sum(weights[j] for j in open_) > cap * sizes[i]}
        for i in open_:
            targets[i] = cap * sizes[i] if i in full else weights[i] * left / sum(weights[j] for j in open_)
        if not full:
            break
        open_ -= full
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [5, 1000, 30, 0, 70], [7], [0, 0], [1, 1, 1, 100000]])
def test_targets(spark, sizes):
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    table = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))],
                                  "source string, size long, weight int")
    found = [r.target for r in mixing.capped_targets(table, 1.5, 2.0).orderBy("source").collect()]
    assert found == pytest.approx(filled(sizes, weights, 1.5, 2.0))


def test_draws_follow_the_hypergeometric_distribution(spark):
    number = lambda n: F.lit(n).cast("long")
    n = 20_000
    drawn = spark.range(n).select(mixing._drawn(number(12), number(40), number(15), F.col("id")).alias("x"))
    counts = Counter(r.x for r in drawn.collect())
    expected = [comb(12, x) * comb(28, 15 - x) / comb(40, 15) for x in range(13)]
    assert sum((counts[x] - n * p) ** 2 / (n * p) for x, p in enumerate(expected) if n * p > 5) < 30


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_quotas_add_up(spark, shards):
    blocks = {"a": 500, "b": 31, "": 1, "d": 0}
    quotas = mixing.shard_quotas(spark.createDataFrame(list(blocks.items()), "source string, blocks long"), shards).collect()
    by_source, by_shard = Counter(), Counter()
    for q in quotas:
        by_source[q.source] += q.blocks
        by_shard[q.shard] += q.blocks
    assert by_source == Counter({s: n for s, n in blocks.items() if n})
    assert set(by_shard) == set(range(shards)) and max(by_shard.values()) - min(by_shard.values()) <= 1


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, i % 50, ("web", "books", None)[i % 3], 1, "old") for i in range(900)]
    rows += [(None, 20, "web", 1, ""), (5, None, "web", 1, ""), (7, 7, "web", 1, ""), (8, 9, "unwanted", 1, ""), (9, 10**6, "one", 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    size = defaultdict(int)
    for _, n, source, *_ in rows:
        size[source] += n or 0
    targets = {"web": size["web"] * 2.0, "books": size["books"] * 0.3, None: size[None] * 1.25, "one": 1234.0, "absent": 5.0}
    wanted = spark.createDataFrame(list(targets.items()), "source string, target double")
    found = mixing.mix(docs, wanted, shards=5).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "size", "source", "shard", "placements"}
    taken = defaultdict(int)
    for r in found:
        words = [p.words for p in r.placements]
        taken[r.source] += sum(words)
        assert all(0 < w <= r["size"] for w in words)
        assert len(words) <= 2
    assert taken == {**{s: round(t) for s, t in targets.items() if s != "absent"}, "unwanted": 0}
    assert {p.shard for r in found for p in r.placements} == set(range(5))
    again = mixing.mix(docs.repartition(7), wanted, shards=5).collect()
    assert Counter(map(str, found)) == Counter(map(str, again))
    assert mixing.mix(docs.limit(0), wanted, shards=5).collect() == []
