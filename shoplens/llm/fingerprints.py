"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, these into longer phrases, and so on. Deterministic coin
tossing sets the cuts: each symbol gets a small label from how it differs from its left
neighbour, and phrases begin where labels peak. Cuts thus depend on a few neighbours only,
so equal substrings have the same phrases inside, wherever they stand. A phrase is named by
a hash of its parts. The fingerprint is a sketch of the set of names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import BYTE_VALUES, by_small_batches, mixed, span_hashes_of, utf8

LEVELS = 4
# Names of this level and higher ones enter the fingerprint: phrases of about ten bytes on.
FIRST_LEVEL = 2
REGISTERS = 128
# Rounds of coin tossing that bring 64-bit names down to labels below 8.
TOSSES = 3


def _labels(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Small labels that differ between neighbours whose names differ."""
    labels = names
    for _ in range(TOSSES):
        left = np.empty_like(labels)
        left[1:] = labels[:-1]
        left[starts] = ~labels[starts]
        differs = labels ^ left
        place = np.bitwise_count((differs & (~differs + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = 2 * place + ((labels >> place) & np.uint64(1))
    return labels


def _without_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of equal names as one name, so that neighbours differ."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first[:-1][first[:-1] < len(names)]] = True
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(names))).astype(np.uint64)
    runs = names[at]
    return np.where(length > 1, mixed(runs + length), runs), np.searchsorted(at, first)


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of each sequence; sequence i begins at ``first[i]``."""
    if not len(names):
        return names, first
    names, first = _without_runs(names, first)
    starts = first[:-1][first[:-1] < first[1:]]
    labels = _labels(names, starts)
    peak = np.ones(len(labels), bool)
    peak[1:] = labels[1:] > labels[:-1]
    peak[:-1] &= labels[:-1] > labels[1:]
    # What stands beside a text in the batch must not matter.
    peak[first[1:][first[:-1] < first[1:]] - 1] = False
    peak[starts] = True
    begin = np.flatnonzero(peak)
    return span_hashes_of(names, begin, np.append(begin[1:], len(names))), np.searchsorted(begin, first)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``REGISTERS`` bytes for each text."""
    data, first = utf8(texts)
    names = BYTE_VALUES[data]
    found, owner = [], []
    for level in range(1, LEVELS + 1):
        names, first = phrases(names, first)
        # A text that is one phrase already keeps its name on every level.
        if level >= FIRST_LEVEL:
            found.append(names)
            owner.append(np.repeat(np.arange(len(texts)), np.diff(first)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    names, owner = np.concatenate(found)[order], owner[order]
    begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
    out = np.full((len(texts), REGISTERS), 255, np.uint8)
    random = np.random.default_rng(11)
    salt, factor = random.integers(0, 2**64, (2, REGISTERS), dtype=np.uint64)
    if len(names):
        for k in range(REGISTERS):
            low = np.minimum.reduceat((names ^ salt[k]) * (factor[k] | np.uint64(1)), begin)
            out[owner[begin], k] = (mixed(low) >> np.uint64(56)).astype(np.uint8)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of names that two fingerprints have in common, from 0 to 1."""
    same = (a == b).mean(axis=1)
    return np.maximum(0.0, (same - 1 / 256) / (1 - 1 / 256))


def _binary(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(REGISTERS), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


@F.arrow_udf(T.BinaryType())
def text_fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as binary; equal texts have equal ones, null counts as empty."""
    return by_small_batches(texts, lambda part: _binary(fingerprints(part)))


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The likeness of two columns of fingerprints, 0 to 1; 0 where either is null."""
    none = a.isna() | b.isna()
    rows = [np.frombuffer(b"".join(x.where(~none, bytes(REGISTERS))), np.uint8).reshape(-1, REGISTERS) for x in (a, b)]
    return pd.Series(np.where(none, 0.0, likeness(*rows)))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>`` of the document that follows in descending order of id.

    After the last comes the first; a lone document follows itself. Rows are dealt into
    ranges of ids with about equal numbers of rows, 16 times the session's shuffle partitions
    unless given, and each range also gets the first row of the following one, so no task
    sorts all rows. Of rows with the same id, any may come first; rows without an id follow
    one another. Columns named ``next_<column>`` are replaced.
    """
    n = ranges or 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(k / n) for k in range(1, n)]) if n > 1 else F.array(F.lit(0.5))
    ends = docs.agg(F.percentile_approx(id_col, shares, F.lit(20 * n))).first()[0] or []
    bounds = F.lit(sorted(set(ends))) if ends else F.array().cast("array<bigint>")
    # The number of bounds below an id, by halving steps.
    steps = F.array(*[F.lit(1 << k) for k in range(len(ends).bit_length(), -1, -1)])
    number = F.when(F.col(id_col).isNotNull(), F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) < F.col(id_col), at + step).otherwise(at))).cast("long")
    # One row per range: its highest id goes to the range above, the last one's to the lowest.
    heads = docs.select(id_col, number.alias("_range")).filter("_range is not null").groupBy("_range").agg(F.max(id_col).alias("_head"))
    above = Window.partitionBy(F.lit(0)).orderBy("_range")
    to = F.coalesce(F.lead("_range").over(above), F.min("_range").over(Window.partitionBy(F.lit(0))))
    guests = F.broadcast(heads.select("_head", to.alias("_to")))
    dealt = (docs.join(guests, F.col(id_col) == F.col("_head"), "left")
             .withColumn("_at", F.explode(F.when(F.col("_to").isNull(), F.array(F.struct(number.alias("range"), F.lit(False).alias("guest"))))
                                          .otherwise(F.array(F.struct(number.alias("range"), F.lit(False).alias("guest")),
                                                             F.struct(F.col("_to").alias("range"), F.lit(True).alias("guest")))))))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc(id_col))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter("not _at.guest").drop("_head", "_to", "_at"))
