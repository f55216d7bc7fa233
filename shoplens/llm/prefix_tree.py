"""The prefix tree of a collection of conversations, with totals for each subtree.

Conversations that begin with the same turns share those nodes of the tree, so a model's
work on a shared beginning is done once; the tree says how much that saves.

Subtree totals are summed in bands of ``BAND`` depths. A node adds its own figures to the
nodes above it in its band only, so a deep conversation never sends a node to all its
ancestors. The tops of the bands form a tree of their own, a ``BAND`` times shallower, which
is summed in the same way. Completed totals then go back down, from the tops of bands to the
band above them. The number of passes is the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranked
from shoplens.session import new_run_dir

BAND = 8
PIECE_IDS = 256  # ids that one piece of a node's list holds
_TOTALS = ("n_leaves", "saved_tokens")


def _key(first: str | Column, second: str | Column) -> Column:
    return F.struct(F.col(first) if isinstance(first, str) else first, F.col(second) if isinstance(second, str) else second)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's depth, with 128-bit keys of the turns up to it and of those before it.

    A key combines the hashes of (depth, role, text), so it is worked out in bands of depths
    and a conversation of any length is never held by one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    light = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit("turn"), text, role).alias("t2"),
        F.octet_length(text).cast("long").alias("bytes"))
    placed = ranked(light, [("turn", True), ("t1", True), ("t2", True)], ["conv_id"], "row_number", "depth")
    placed = placed.select("conv_id", "depth", "bytes", F.xxhash64("depth", "t1").alias("h1"),
                           F.xxhash64("depth", "t2").alias("h2"), F.expr(f"(depth - 1) div {BAND}").alias("band"))
    bands = placed.groupBy("conv_id", "band").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    carried = bands.select("conv_id", "band", F.bit_xor("b1").over(earlier).alias("c1"),
                           F.bit_xor("b2").over(earlier).alias("c2")).filter("band > 0")
    within = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    here = placed.withColumn("p1", F.bit_xor("h1").over(within)).withColumn("p2", F.bit_xor("h2").over(within))
    full = here.join(carried, ["conv_id", "band"], "left")
    for n in "12":
        full = full.withColumn(f"k{n}", F.col(f"p{n}").bitwiseXOR(F.coalesce(f"c{n}", F.lit(0).cast("long"))))
    return full.select("conv_id", "depth", "bytes", _key("k1", "k2").alias("key"), _key(
        F.col("k1").bitwiseXOR(F.col("h1")).alias("k1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("k2")).alias("parent"))


def _nodes_above(prefixes: DataFrame, step: int) -> DataFrame:
    """The nodes at every ``step``-th depth, with the nodes ``above`` them in their band.

    A node counts as above itself. The top of a band comes a second time with ``hangs``:
    then ``above`` lists the nodes of the band that it hangs from.
    """
    place = F.expr(f"(depth - 1) div {step}")
    at = prefixes.filter((F.col("depth") - 1) % step == 0).select(
        "conv_id", "key", place.alias("place"), F.floor(place / BAND).alias("band"), F.lit(False).alias("hangs"))
    tops = at.filter((F.col("place") % BAND == 0) & (F.col("band") > 0))
    both = at.unionByName(tops.withColumns({"band": F.col("band") - 1, "hangs": F.lit(True)}))
    above = F.collect_list("key").over(Window.partitionBy("conv_id", "band").orderBy("place"))
    listed = both.withColumn("above", above)
    listed = listed.withColumn("above", F.when(F.col("hangs"), F.slice("above", 1, BAND)).otherwise(F.col("above")))
    return listed.groupBy("key", "hangs").agg(F.first("above").alias("above"))


def _summed(figures: DataFrame, above: DataFrame) -> DataFrame:
    """Add each node's figures to the nodes above it."""
    sent = figures.join(above, "key").select(F.explode("above").alias("key"), *_TOTALS)
    return sent.groupBy("key").agg(*[F.sum(c).alias(c) for c in _TOTALS])


def _subtree_totals(own: DataFrame, prefixes: DataFrame, deepest: int) -> DataFrame:
    """``own`` figures of nodes summed over each node's subtree, itself included."""
    spark, folder = own.sparkSession, new_run_dir(own.sparkSession, "subtrees")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    levels, step, figures = [], 1, own
    while True:
        above = stored(_nodes_above(prefixes, step), f"above={step}")
        sums = stored(_summed(figures, above.filter("not hangs").drop("hangs")), f"sums={step}")
        levels.append((above.filter("hangs").drop("hangs"), sums))
        if step * BAND >= deepest:
            break
        step *= BAND
        figures = sums  # only the tops of bands find a node above them at the next step
    totals = levels.pop()[1]
    while levels:
        hanging, sums = levels.pop()
        both = sums.unionByName(_summed(totals, hanging))
        totals = both.groupBy("key").agg(*[F.sum(c).alias(c) for c in _TOTALS])
    return totals


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted rows of one node into texts of at most ``PIECE_IDS`` ids."""
    for batch in batches:
        keys = list(zip(batch["k1"].to_pylist(), batch["k2"].to_pylist(), strict=True))
        ids, rows = batch["conv_id"].to_pylist(), batch["row"].to_pylist()
        starts = [0]
        for i in range(1, len(ids)):
            if keys[i] != keys[i - 1] or i - starts[-1] == PIECE_IDS:
                starts.append(i)
        ends = [*starts[1:], len(ids)] if ids else []
        spans = list(zip(starts, ends, strict=False))
        yield pa.RecordBatch.from_pydict({
            "k1": pa.array([keys[a][0] for a, _ in spans], pa.int64()), "k2": pa.array([keys[a][1] for a, _ in spans], pa.int64()),
            "row": pa.array([rows[a] for a, _ in spans], pa.int64()),
            "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string())})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the texts of each node as they pass; no list of ids is ever held whole."""
    now, digest = None, None

    def done(found: list) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["k1", "k2", "ends_sha256"])

    for batch in batches:
        found = []
        for k1, k2, ids in zip(*(batch[c].to_pylist() for c in ("k1", "k2", "ids")), strict=True):
            if (k1, k2) == now:
                digest.update(b",")
            else:
                if now:
                    found.append((*now, digest.hexdigest()))
                now, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        yield done(found)
    if now:
        yield done([(*now, digest.hexdigest())])


def _ends(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order.

    Ranges of rows sorted by node and id turn ids into texts, so that the one pass over a
    node's texts, which a digest needs, stays light however many conversations end there.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last"))
    ended = ids.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col(f"last.key.k{n}"), F.lit(0).cast("long")).alias(f"k{n}") for n in "12"])
    ranges = ended.repartitionByRange("k1", "k2", "conv_id").sortWithinPartitions("k1", "k2", "conv_id")
    pieces = ranges.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _pieces, "k1 long, k2 long, row long, ids string")
    return pieces.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "row").mapInArrow(
        _digests, "k1 long, k2 long, ends_sha256 string").select(_key("k1", "k2").alias("key"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, null first; turns of one number by a hash of their content.
    A null role or text is empty. Rows without ``conv_id`` take no part, and a row that occurs
    twice is two turns. ``conversations`` (``conv_id``) may name further conversations, which
    have no turns. Without any conversation there is no row.

    Returns for each node ``conv_id`` (its smallest conversation), ``depth`` (0 for the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: over
    its subtree, the bytes of each node's last text times the conversations beyond the first.
    ``ends_sha256`` is a digest of the ids, comma-joined, of conversations that end there.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix_tree")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    prefixes = stored(_prefixes(turns), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").filter("conv_id is not null"))
    ids = ids.distinct()
    nodes = prefixes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"),
        F.max("parent").alias("parent"), F.count("*").alias("n_convs"))
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("key", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    deepest = prefixes.agg(F.max("depth")).first()[0] or 0
    totals = stored(_subtree_totals(own, prefixes, deepest), "totals")

    first = ids.agg(F.min("conv_id"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *_TOTALS]
    figures = nodes.join(totals, "key")
    deeper = figures.filter("depth > 1").join(parents, "parent").select(columns)
    top = figures.filter("depth = 1")
    below = top.withColumn("parent_conv_id", first.scalar()).select(columns)
    none = F.lit(0).cast("long")
    under = top.agg(F.count("*").alias("n_children"), *[F.coalesce(F.sum(c), none).alias(c) for c in _TOTALS])
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        _key(none.alias("k1"), none.alias("k2")).alias("key"), "conv_id", none.alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", under.select("n_children").scalar().alias("n_children"),
        F.greatest(under.select("n_leaves").scalar(), F.lit(1)).alias("n_leaves"),
        under.select("saved_tokens").scalar().alias("saved_tokens"))
    tree = root.unionByName(below).unionByName(deeper).join(_ends(prefixes, ids), "key", "left")
    return tree.select(*columns[1:], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
