"""Shards of near equal size through a fixed set of virtual slots.

Records hash into thousands of slots, which never change. Bytes are summed per slot, and a
small table says which shard holds each slot. Rebalancing edits that table and stores it as
a new version: only records of slots that change their shard move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record's key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``bytes`` and ``records`` of each filled slot; ``records`` has ``key`` and ``size``."""
    return records.groupBy(slot_of(F.col("key"), slots).alias("vslot")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("records"))


def balanced_map(sizes: DataFrame, shards: int, current: DataFrame | None = None,
                 slots: int = SLOTS) -> DataFrame:
    """Each of the ``slots`` slots' shard, from 0 to ``shards`` - 1, so that shards hold about equal bytes.

    Empty slots are dealt out too, so the map also places records that come later. With a ``current`` map (``vslot``, ``shard``), slots stay where they are as long as their
    shard does not exceed an equal share. All others go, largest first, to the shard with the
    fewest bytes. Returns ``vslot``, ``shard``, ``bytes`` and ``records``. The map has a row
    per slot at most, however many records there are.
    """
    every = sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("vslot"))
    sizes = every.join(sizes, "vslot", "left").select("vslot", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bytes", "records")])
    share = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    known = (sizes.join(current.select("vslot", "shard"), "vslot", "left") if current is not None
             else sizes.withColumn("shard", F.lit(None).cast("int")))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "vslot"))
    # Empty slots move only to shards that the current map does not know.
    even, before = F.col("vslot") % shards, F.coalesce(F.max("shard").over(Window.partitionBy(F.lit(0))), F.lit(-1))
    stays = (F.col("shard") < shards) & F.when(F.col("bytes") == 0, even <= before).otherwise(filled <= F.col("share"))
    placed = known.withColumn("share", share).withColumn(
        "shard", F.when(stays, F.col("shard")).when(F.col("bytes") == 0, even))
    slot = F.struct((-F.col("bytes")).alias("less"), "vslot", "bytes", "records", "shard")
    all_slots = placed.agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.aggregate(
        F.filter("slots", lambda s: s["shard"] == k), F.lit(0).cast("long"), lambda n, s: n + s["bytes"]))
    none = F.array().cast("array<struct<vslot:int,shard:int,bytes:bigint,records:bigint>>")

    def place(now: Column, s: Column) -> Column:
        emptiest = (F.array_position(now["loads"], F.array_min(now["loads"])) - 1).cast("int")
        shard = F.coalesce(s["shard"], emptiest)
        more = F.transform(now["loads"], lambda n, k: F.when(s["shard"].isNull() & (k == emptiest), n + s["bytes"]).otherwise(n))
        entry = F.struct(s["vslot"].alias("vslot"), shard.alias("shard"), s["bytes"].alias("bytes"), s["records"].alias("records"))
        return F.struct(more.alias("loads"), F.concat(now["map"], F.array(entry)).alias("map"))

    start = F.struct(loads.alias("loads"), none.alias("map"))
    return all_slots.select(F.inline(F.aggregate("slots", start, place, lambda x: x["map"])))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a version of the map under ``folder`` and return it as stored."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return read_map(slot_map.sparkSession, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def assign_shards(records: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` and ``place``, a record's number in its shard, without gaps from 0.

    Records are numbered within their slot, in order of ``key`` and ``size``, after those of
    the shard's earlier slots: no task holds more than a slot. Repeated rows each get a place;
    records without a key share a slot. The places follow from the records at hand, so a map
    made for others will do. Columns named ``shard`` and ``place`` are replaced.
    """
    records = records.drop("shard", "place")
    counts = records.groupBy(slot_of(F.col("key"), slots).alias("vslot")).agg(F.count("*").alias("records"))
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("vslot")) - F.col("records")
    slot_map = slot_map.select("vslot", "shard").join(counts, "vslot")
    within = F.row_number().over(Window.partitionBy("vslot").orderBy("key", "size"))
    return (records.withColumn("vslot", slot_of(F.col("key"), slots)).withColumn("_within", within)
            .join(slot_map.select("vslot", "shard", before.alias("_before")), "vslot")
            .withColumn("place", F.col("_before") + F.col("_within") - 1)
            .drop("vslot", "_within", "_before"))
