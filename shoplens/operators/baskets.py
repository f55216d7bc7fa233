"""Products bought in the same orders.

Orders of up to ``listed`` products list their pairs, so the work grows with the lines. A
longer order would list too many. Such orders are few, since each takes many lines: products
are told apart by the set of long orders that hold them, and those in the same ones form a
class. Classes are compared in blocks, and each keeps only its best companions.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import new_run_dir, ship_by_value

LISTED = 100
CLASSES_IN_BLOCK = 1024
ORDERS_AT_ONCE = 4096

ship_by_value(sys.modules[__name__])


def _best(counts: DataFrame, group: str, most: int) -> DataFrame:
    """The companions with the most common orders, the lower id first among equals."""
    order = Window.partitionBy(group).orderBy(F.desc("order_count"), "companion_id")
    return counts.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= most)


def _listed_pairs(held: DataFrame) -> DataFrame:
    """Common orders of the pairs ``product_id`` < ``companion_id`` in short orders."""
    orders = held.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    firsts = orders.select("products", F.posexplode("products").alias("place", "product_id"))
    pairs = firsts.select("product_id", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("companion_id"))
    return pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("order_count"))


def _in_common(asking: pa.Table, others: pa.Table) -> pa.Table:
    """The best companions among ``others`` for each class of ``asking``, by common long orders."""
    classes, products, counts = [], [], []
    if asking.num_rows and others.num_rows:
        most = int(asking["most"][0].as_py())
        lists = [t["orders"].combine_chunks() for t in (asking, others)]
        known = np.unique(np.concatenate([x.flatten().to_numpy() for x in lists]))
        common = np.zeros((len(lists[0]), len(lists[1])))
        places = [(np.repeat(np.arange(len(x)), np.diff(x.offsets.to_numpy())), np.searchsorted(known, x.flatten().to_numpy()))
                  for x in lists]
        for start in range(0, len(known), ORDERS_AT_ONCE):
            sides = []
            for rows, (row, order) in zip(lists, places, strict=True):
                here = (order >= start) & (order < start + ORDERS_AT_ONCE)
                side = np.zeros((len(rows), ORDERS_AT_ONCE), np.float32)
                side[row[here], order[here] - start] = 1
                sides.append(side)
            common += sides[0] @ sides[1].T
        first = others["lowest"].combine_chunks()
        of_class = np.repeat(np.arange(len(first)), np.diff(first.offsets.to_numpy()))
        ids = first.flatten().to_numpy()
        by_id = np.argsort(ids, kind="stable")
        for name, row in zip(asking["class_id"].to_pylist(), common, strict=True):
            found = row[of_class[by_id]]
            top = np.argsort(-found, kind="stable")[:most]
            top = top[found[top] > 0]
            classes += [name] * len(top)
            products += ids[by_id[top]].tolist()
            counts += found[top].astype(int).tolist()
    return pa.table({"class_id": pa.array(classes, pa.int64()), "companion_id": pa.array(products, pa.int64()),
                     "order_count": pa.array(counts, pa.int64())})


def _class_companions(members: DataFrame, companions: int) -> DataFrame:
    """For each class of products in the same long orders, the best companions by these orders.

    One more than wanted is kept, since a product of the class may find itself among them. A
    class offers its lowest ids: the others come after them whichever product asks.
    """
    most = companions + 1
    lowest = Window.partitionBy("class_id").orderBy("product_id")
    offered = members.withColumn("place", F.row_number().over(lowest)).filter(F.col("place") <= most)
    classes = offered.groupBy("class_id").agg(
        F.first("orders").alias("orders"), F.array_sort(F.collect_list("product_id")).alias("lowest"))
    blocks = max(1, -(-members.select("class_id").distinct().count() // CLASSES_IN_BLOCK))
    block = F.pmod(F.xxhash64("class_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = classes.select("class_id", "orders", F.lit(most).alias("most"), block.alias("a")).select("*", every.alias("b"))
    others = classes.select("orders", "lowest", block.alias("b")).select("*", every.alias("a"))
    asking, others = (df.toDF(*df.columns) for df in (asking, others))
    found = asking.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(
        _in_common, "class_id long, companion_id long, order_count long")
    return _best(found, "class_id", most).drop("position")


def bought_together(order_lines: DataFrame, companions: int = 3, listed: int = LISTED) -> DataFrame:
    """For each product, the ``companions`` other products most often in the same orders.

    An order counts once for a pair, whatever its lines. Lines without order or product take
    no part. Equal counts go to the lower id. ``listed`` is the number of products up to which
    an order lists its pairs; it changes the cost, not the result.
    """
    spark = order_lines.sparkSession
    folder = new_run_dir(spark, "bought_together")
    order_lines.select("order_id", "product_id").dropna().distinct().write.parquet(folder)
    held = spark.read.parquet(folder)
    long = held.groupBy("order_id").agg(F.count("*").alias("n")).filter(F.col("n") > listed).select("order_id")
    pairs = _listed_pairs(held.join(long, "order_id", "left_anti"))
    candidates = None
    if not long.isEmpty():
        in_long = held.join(long, "order_id").groupBy("product_id").agg(F.array_sort(F.collect_list("order_id")).alias("orders"))
        names = in_long.groupBy("orders").agg(F.min("product_id").alias("class_id"))
        members = in_long.join(names, "orders")
        other = in_long.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("other"))
        shared = F.coalesce(F.size(F.array_intersect("orders", "other")), F.lit(0))
        shared = F.when(F.col("orders").isNull() | F.col("other").isNull(), 0).otherwise(shared)
        pairs = pairs.join(in_long, "product_id", "left").join(other, "companion_id", "left").select(
            "product_id", "companion_id", (F.col("order_count") + shared).alias("order_count"))
        candidates = members.select("product_id", "class_id").join(_class_companions(members, companions), "class_id").select(
            "product_id", "companion_id", "order_count").filter("product_id != companion_id")
    both = pairs.unionByName(pairs.select(
        F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "order_count"))
    if candidates is not None:  # a pair found both ways has its full count in the list
        both = both.unionByName(candidates).groupBy("product_id", "companion_id").agg(F.max("order_count").alias("order_count"))
    return _best(both, "product_id", companions).select("product_id", "position", "companion_id", "order_count")
