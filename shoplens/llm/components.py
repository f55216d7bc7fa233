"""Connected components of a link table, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import new_run_dir


# A node with more than one in SHARE of all links has them dealt over PARTS tasks. There are
# fewer than SHARE such nodes.
SHARE = 1000
PARTS = 64
FEW_LINKS = 100


def _large_star(links: DataFrame, busy: list[int]) -> DataFrame:
    """Tie each node's larger neighbours to its smallest one; ``busy`` nodes have many links."""
    part = F.when(F.col("b").isin(busy), F.pmod(F.xxhash64("a"), F.lit(PARTS))).otherwise(0)
    parts = F.when(F.col("b").isin(busy), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    low = (links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "b")
           .select("b", "low", F.explode(parts).alias("part")))
    return (links.withColumn("part", part.cast("int")).join(low, ["b", "part"], "left")
            .select("a", F.coalesce("low", "b").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for each linked node.

    ``links`` has the columns ``a`` and ``b`` in either order; null ends, repeated links and
    links of a node with itself change nothing, and such nodes alone are not returned. The
    number of rounds grows with the logarithm of a component's size. Each round's links are
    written to the shared folder.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    now = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, turn = None, 0
    links_of = F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")
    while True:
        path = f"{folder}/round={turn}"
        now.distinct().write.parquet(path)
        now = spark.read.schema(now.schema).parquet(path)
        total = now.count()
        many = F.col("n") > total // SHARE + FEW_LINKS
        checksum, busy = now.groupBy("b").agg(*links_of).agg(F.sum("sum"), F.collect_list(F.when(many, F.col("b")))).first()
        if (total, checksum) == before or not total:
            return (now.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
                    .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
        before, turn = (total, checksum), turn + 1
        now = _small_star(_large_star(now, busy))
