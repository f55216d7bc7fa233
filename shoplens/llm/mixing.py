"""Mixes sources to target sizes and spreads the mix evenly over shards.

Each source's documents hash into a fixed number of blocks. A source gives its blocks in a
random order until its target is met, starting again from the first pass's end when the
target exceeds the source. So the mix takes every document equally often, give or take one.

A splitting tree then says how many blocks of each source go to each shard. The root holds
all quotas. Each split draws one half's share of every source from the multivariate
hypergeometric distribution, as if the blocks had been shuffled and cut in two, without
moving any. Shards then draw disjoint runs of each source's permuted blocks, and order their
documents at random. Everything follows from hashes of the ids and a seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 16_384  # for each source
TAILS = 12  # standard deviations on each side of the mode that a draw can reach


def _uniform(*parts: str | Column | int) -> Column:
    """A number from 0 to 1 that follows from ``parts``."""
    values = [F.lit(p) if isinstance(p, int) else p for p in parts]
    return F.pmod(F.xxhash64(*values), F.lit(1 << 52)) / float(1 << 52)


def capped_targets(sources: DataFrame, share: float, cap: float) -> DataFrame:
    """Add ``target``: each source's part, by ``weight``, of ``share`` times all ``size``.

    No target exceeds ``cap`` times the source's size. What would is shared among the other
    sources by weight until none is above its limit. Sources fill up in the order of size to
    weight, so one pass over the table, which has one row per source, finds those that do.
    """
    limit = F.col("size") * cap
    by_fill = Window.orderBy(F.col("size") / F.col("weight"), "source")
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("size").over(Window.partitionBy()) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    # What a unit of weight gets if exactly the sources before this one are full.
    each = left / F.sum("weight").over(after)
    level = F.when(limit >= F.col("weight") * each, each)
    levels = sources.withColumn("_level", level)
    first = F.first("_level", ignorenulls=True).over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("_level", first).withColumn(
        "target", F.least(limit, F.coalesce(F.col("weight") * F.col("_level"), limit))).drop("_level")


def _drawn(good: Column, total: Column, draws: Column, *seed: Column | int) -> Column:
    """How many of ``good`` items are among ``draws`` out of ``total``, drawn at random.

    Walks the distribution from its mode outwards, with weights relative to the mode's, and
    keeps each value with its share of the weight so far.
    """
    k, n, m = (c.cast("double") for c in (good, total, draws))
    mode = F.floor((m + 1) * (k + 1) / (n + 2))
    spread = F.sqrt(m * k / n * (1 - k / n) * (n - m) / F.greatest(n - 1, F.lit(1.0)))
    reach = F.ceil(TAILS * spread) + TAILS
    low = F.greatest(F.lit(0).cast("long"), draws - (total - good), mode - reach)
    high = F.least(good, draws, mode + reach)
    values = F.concat(F.sequence(mode, high), F.when(mode > low, F.sequence(mode - 1, low)).otherwise(
        F.array().cast("array<bigint>")))

    def more(x: Column) -> Column:
        return (k - x) * (m - x) / ((x + 1) * (n - k - m + x + 1))

    def less(x: Column) -> Column:
        return x * (n - k - m + x) / ((k - x + 1) * (m - x + 1))

    def step(s: Column, x: Column) -> Column:
        weight = F.when(x == mode, 1.0).when(x > mode, s["weight"] * more(x - 1)).when(
            x == mode - 1, less(x + 1)).otherwise(s["weight"] * less(x + 1))
        both = F.struct(weight.alias("weight"), s["sum"].alias("sum"), s["value"].alias("value"))
        kept = F.transform(F.array(both), lambda b: F.struct(
            b["weight"].alias("weight"), (b["sum"] + b["weight"]).alias("sum"),
            F.when(_uniform(*seed, x) * (b["sum"] + b["weight"]) < b["weight"], x).otherwise(b["value"]).alias("value")))
        return kept[0]

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), mode.alias("value"))
    return F.aggregate(values, start, step, lambda s: s["value"])


def shard_quotas(blocks: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``source``, ``shard`` and ``blocks``: how many of a source's ``blocks`` each shard takes.

    Quotas of a source add up to its blocks, and shards differ by one block at most.
    """
    quota = F.struct("source", F.col("blocks").cast("long").alias("blocks"))
    nodes = blocks.filter("blocks > 0").agg(F.array_sort(F.collect_list(quota)).alias("quotas"), F.sum("blocks").alias("all"))
    nodes = nodes.filter("all > 0").withColumns({"low": F.lit(0).cast("long"), "high": F.lit(shards).cast("long")})
    end = lambda shard: F.floor(shard * F.col("all") / shards)  # blocks in the shards before this one
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2)

        def draw(s: Column, q: Column) -> Column:
            taken = _drawn(q["blocks"], s["total"], s["draws"], seed, F.col("low"), F.col("high"), q["source"])
            bound = F.transform(F.array(taken), lambda t: F.struct(
                (s["total"] - q["blocks"]).alias("total"), (s["draws"] - t).alias("draws"),
                F.concat(s["taken"], F.array(t)).alias("taken")))
            return bound[0]

        start = F.struct((end(F.col("high")) - end(F.col("low"))).alias("total"), (end(middle) - end(F.col("low"))).alias("draws"),
                         F.array().cast("array<bigint>").alias("taken"))
        split = nodes.withColumn("middle", middle).withColumn("left", F.aggregate("quotas", start, draw, lambda s: s["taken"]))
        part = lambda taken, low, high: F.struct(
            F.filter(F.zip_with("quotas", "left", lambda q, t: F.struct(
                q["source"].alias("source"), (t if taken else q["blocks"] - t).alias("blocks"))),
                lambda q: q["blocks"] > 0).alias("quotas"), F.col(low).alias("low"), F.col(high).alias("high"))
        halves = split.select("all", F.explode(F.array(part(True, "low", "middle"), part(False, "middle", "high"))).alias("half"))
        nodes = halves.select("half.quotas", "all", "half.low", "half.high").filter("low < high")
    return nodes.select(F.inline("quotas"), F.col("low").cast("int").alias("shard")).select("source", "shard", "blocks")


def mix(documents: DataFrame, targets: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``placements``: where the mix takes each document, as (shard, turn, words).

    ``documents`` has ``doc_id``, ``source`` and ``size``; ``targets`` has ``source`` and
    ``target``, the words to take from it, once for each source. Reading a shard in the order
    of ``turn`` reads it shuffled. Every source meets its target to the word: the last
    document taken of a source may be taken in part, with fewer ``words``. Documents of a
    source without target, of size 0 or null are not taken. A null source is a source like
    others. Repeated rows are documents of their own. Other columns are kept; a column named
    ``placements`` is replaced.
    """
    key = lambda: F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source")
    size = F.coalesce("size", F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    docs = documents.drop("placements").withColumns({
        "_source": key(), "_size": size, "_order": order, "_block": F.pmod(order, F.lit(BLOCKS)).cast("int")})
    blocks = docs.groupBy("_source", "_block").agg(F.sum("_size").alias("words"))
    sizes = blocks.groupBy("_source").agg(F.sum("words").alias("all"))
    wanted = (targets.select(key(), F.round("target").cast("long").alias("target")).join(sizes, "_source")
              .filter("all > 0 and target > 0"))
    turns = blocks.join(wanted, "_source").withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(target - 1) div all"))))
    so_far = Window.partitionBy("_source", "copy").orderBy(F.xxhash64(F.lit(seed), "copy", "_block"), "_block")
    start = F.sum("words").over(so_far) - F.col("words") + F.col("copy") * F.col("all")
    taken = turns.withColumn("take", F.least(F.col("words"), F.col("target") - start)).filter("take > 0")

    drawn = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 1), "_block", "copy"), "_block", "copy")
    taken = taken.select("_source", "_block", "copy", "take", F.row_number().over(drawn).alias("rank"))
    quotas = shard_quotas(taken.groupBy(F.col("_source").alias("source")).agg(F.count("*").alias("blocks")), shards, seed)
    last = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    runs = quotas.withColumn("last", last).select(
        F.col("source").alias("_source"), "shard", F.explode(F.sequence(F.col("last") - F.col("blocks") + 1, "last")).alias("rank"))
    placed = taken.join(runs, ["_source", "rank"]).groupBy("_source", "_block").agg(
        F.array_sort(F.collect_list(F.struct("copy", "shard", "take"))).alias("_taken"))

    in_block = Window.partitionBy("_source", "_block").orderBy("_order", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_size").over(in_block), F.lit(0))
    found = F.transform("_taken", lambda t: F.struct(
        t["shard"].alias("shard"), F.xxhash64(F.lit(seed), t["copy"], F.col("_order")).alias("turn"),
        F.least(F.col("_size"), t["take"] - F.col("_before")).alias("words")))
    none = F.array().cast("array<struct<shard:int,turn:bigint,words:bigint>>")
    return (docs.withColumn("_before", before).join(placed, ["_source", "_block"], "left")
            .withColumn("placements", F.coalesce(F.filter(found, lambda p: p["words"] > 0), none))
            .drop("_source", "_block", "_size", "_order", "_before", "_taken"))
