"""Near copies by min-max hashing of word shingles, confirmed on the full sets.

Each hash function gives two values of a document's signature, the minimum and the maximum
over its shingles, so half as many functions are evaluated. Rows of the signature form
bands; documents that share a band are candidates, tied to one another through the smallest
id of the band so that links stay as few as documents. Candidate groups are then compared
on their full shingle sets.

With 56 bands of 8 values, two sets with a similarity of 0.8 share no band with a
probability of 3 in 100,000, and of 2 in 100 million at 0.85; two that are half alike share
one in 20 of 100 cases.

Chains of documents that only look alike, such as pages made from one template, can still tie
many of them together. Large groups are therefore split by their members' rarest shingles:
similar sets always share one of these, while what a template gives to all of them is common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.words import mixed, small_batches, split_words, window_hashes
from shoplens.session import new_run_dir

FUNCTIONS = 224
BAND_VALUES = 8
# Members of a candidate group, and their shingles, that form a block. A task compares two blocks.
BLOCK = 2000
BLOCK_SHINGLES = 1 << 20
# Counters that tell common shingles from rare ones; shingles of one counter count together.
COUNTERS = 1 << 16


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words is one shingle; one without words has none. A-Z count as a-z.
    """
    found = split_words(texts)
    hashes = found.hashes(fold_case=True)
    rolling = window_hashes(hashes, words)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(rolling[a:b - words + 1])
        elif b > a:
            yield window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield rolling[:0]


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """The band keys of a set's signature."""
    random = np.random.default_rng(7)
    salt, factor = random.integers(0, 2**64, (2, FUNCTIONS), dtype=np.uint64)
    low = np.full(FUNCTIONS, 2**64 - 1, np.uint64)
    high = np.zeros(FUNCTIONS, np.uint64)
    for i in range(0, len(shingles), 512):
        values = (shingles[i:i + 512] ^ salt[:, None]) * (factor | np.uint64(1))[:, None]
        low = np.minimum(low, values.min(axis=1))
        high = np.maximum(high, values.max(axis=1))
    rows = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
    band = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        band = mixed(band ^ column) + column
    return band.view(np.int64)


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            size, key, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                size.append(len(shingles))
                key.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(min_max_bands(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "key", "bands"])
    return sign


def _sets(words: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = [x.tobytes() for x in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(sets, pa.binary())],
                names=["id", "root", "blocks", "shingles"])
    return gather


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _counts(words: int):
    """How many sets hold a shingle of each counter, for the rows of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches, "text"):
            for shingles in shingle_sets(batch.column(1), words):
                total += np.bincount(_counter(shingles), minlength=COUNTERS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["counter", "n"])
    return count


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest shingles that every similar set has one of them among its own.

    A similar set lacks at most 100 - ``percent`` of 100 shingles, so one more than that is
    enough, as long as all sets rank shingles alike.
    """
    order = np.lexsort((shingles, counts[_counter(shingles)]))
    return shingles[order[:len(shingles) * (100 - percent) // 100 + 1]]


def _rarest(words: int, counts: np.ndarray, percent: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            chosen = [rarest(x, counts, percent).view(np.int64) for x in shingle_sets(batch.column(1), words)]
            row = np.repeat(np.arange(len(chosen)), [len(x) for x in chosen])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)),
                 pa.array(np.concatenate(chosen))], names=["id", "root", "shingle"])
    return choose


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which a chain of similar pairs joins.

    Similar means 100 * intersection >= percent * union. Sets are compared with all others
    through the postings of their shingles, beginning with the most typical set; those that
    it is already joined with need no comparison of their own.
    """
    size = np.array([len(x) for x in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(owner, count[token] > 1, len(sets))
    typical = np.bincount(owner, count[token], len(sets)) / np.maximum(size, 1)
    by_token = np.argsort(token, kind="stable")
    holders = owner[by_token]
    begin = np.cumsum(count) - count
    first = np.cumsum(size) - size
    group = np.arange(len(sets))
    links = []
    # A set whose shared part is too small is similar to none.
    order = np.argsort(-typical, kind="stable")
    order = order[100 * shared[order] >= percent * size[order]]
    for i in order.tolist():
        if i != order[0] and group[i] == group[order[0]]:
            continue
        mine = token[first[i]:first[i] + size[i]]
        n = count[mine]
        at = np.repeat(begin[mine] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        common = np.bincount(holders[at], minlength=len(sets))
        similar = 100 * common >= percent * (size + size[i] - common)
        for j in np.flatnonzero(similar & (group != group[i])).tolist():
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        links = linked_sets(table.column("id").to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def _tied(entries: DataFrame, keys: list[str]) -> DataFrame:
    """``node`` and ``root`` of the ids that agree in ``keys``, directly or through others."""
    lows = entries.groupBy(keys).agg(F.min("id").alias("low"), F.count("*").alias("n")).filter("n > 1")
    return components(entries.join(lows, keys).select(F.col("id").alias("a"), F.col("low").alias("b")))


def _with_blocks(groups: DataFrame, signatures: DataFrame) -> DataFrame:
    """``groups`` with ``n``, the number of blocks that a group's members and shingles fill."""
    load = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    members = groups.select(F.col("node").alias("id"), "root").hint("merge")
    sizes = signatures.select("id", "n_shingles").join(members, "id").groupBy("root").agg(F.ceil(load).alias("n"))
    return groups.join(sizes, "root")


def _split(texts: DataFrame, groups: DataFrame, percent: int, words: int) -> DataFrame:
    """Split groups where no similar pair is lost: members stay tied by their rarest shingles."""
    spark = texts.sparkSession
    members = texts.join(groups.select(F.col("node").alias("id"), "root").hint("merge"), "id").select("id", "text", "root")
    found = (members.mapInArrow(_counts(words), "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    path = new_run_dir(spark, "rarest_shingles")
    members.mapInArrow(_rarest(words, counts, percent), "id long, root long, shingle long").write.parquet(path)
    return _tied(spark.read.parquet(path), ["root", "shingle"])


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked when 100 * intersection >= percent * union of their sets of
    ``words``-word shingles. Returns one row per document: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``kept`` (whether it is that one).

    Texts that are null or hold no word have an empty set and stay alone. Ids are 64-bit
    integers; rows that share an id count as linked, and rows without one stay alone with a
    null group and are kept. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_copies")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (texts.mapInArrow(_signatures(words), "id long, n_shingles long, key binary, bands array<long>")
     .write.parquet(f"{folder}/signatures"))
    signatures = spark.read.parquet(f"{folder}/signatures")

    # Equal sets are one candidate: the smallest id stands for them.
    first = (signatures.filter("key is not null and id is not null")
             .groupBy("key").agg(F.min(F.struct("id", "bands")).alias("one")))
    entries = first.select(F.col("one.id").alias("id"), F.explode("one.bands").alias("band"))
    candidates = _with_blocks(_tied(entries, ["band"]), signatures)
    large = candidates.filter("n > 1")
    if not large.isEmpty():
        split = _with_blocks(_split(texts, large, percent, words), signatures)
        candidates = candidates.filter("n = 1").unionByName(split)

    # Groups beyond a block are compared block by block, each pair of blocks in a task.
    own = F.pmod(F.xxhash64("node"), F.col("n"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1),
                        lambda k: F.struct(F.least(k, F.col("own")).alias("i"), F.greatest(k, F.col("own")).alias("j")))
    members = candidates.withColumn("own", own).select(F.col("node").alias("id"), "root", pairs.alias("blocks"))
    # A merge join at every size: the members are too many to send to each executor.
    sets = (texts.join(members.hint("merge"), "id").select("id", "text", "root", "blocks")
            .mapInArrow(_sets(words), "id long, root long, blocks array<struct<i:long,j:long>>, shingles binary"))
    links = (sets.select("id", "root", "shingles", F.explode("blocks").alias("pair"))
             .groupBy("root", "pair").applyInArrow(_compare(percent), "a long, b long"))

    groups = components(links)
    stands = first.select("key", F.col("one.id").alias("node")).join(groups, "node", "left")
    root = F.coalesce("root", "node", "id")
    return (signatures.join(stands, "key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", root.alias("component_id"),
                    F.coalesce(F.col("id") == root, F.lit(True)).alias("kept")))
