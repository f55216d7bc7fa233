"""Hard negatives for training embeddings: rows near an anchor that have another label.

Rows are dealt into blocks, stored by dimension. For an anchor, a block's dimensions are read
in the descending order of the anchor's magnitudes, because those decide the score. After
each few dimensions, the least and greatest values of the unread ones bound what a score can
still become. Rows whose bounds leave every wanted window of scores, or that enough better
rows beat for certain, are not read further. Those that remain have exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import new_run_dir

SCALE = 256
LONGEST = 2**22  # of a scaled vector: sums of products then stay exact in double precision
DIMENSIONS_AT_ONCE = 8
ANCHORS_IN_TASK = 100_000
_FOUND = "anchor_id long, window int, row_id long, score long"


@dataclass(frozen=True)
class Scores:
    """Wanted rows: the ``most`` best with a score from ``low`` to ``high``."""

    low: float
    high: float
    most: int


def scaled_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: components times 256, rounded down to whole numbers.

    Rows with a null id, label, vector or component, or one that is not finite, are left out,
    and so are vectors longer than 2 ** 22 once scaled, whose scores could not be exact.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST / SCALE))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    known = rows.filter("vec_id is not null and label is not null").filter(F.coalesce(whole, F.lit(False)))
    return known.select("vec_id", "label", scaled.alias("vector")).filter(square <= float(LONGEST) ** 2)


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing last components are 0."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def _best(scores: np.ndarray, ids: np.ndarray, window: Scores) -> np.ndarray:
    """Places of the window's best rows, equal scores by id."""
    inside = np.flatnonzero((scores >= window.low) & (scores <= window.high))
    if len(inside) > window.most:
        least = -np.partition(-scores[inside], window.most - 1)[window.most - 1]
        inside = inside[scores[inside] >= least]
    return inside[np.lexsort((ids[inside], -scores[inside]))][:window.most]


def _scan(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, candidates: np.ndarray,
          windows: Sequence[Scores]) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that can be in a window, with their scores.

    ``columns`` holds a dimension in each row, ``low`` and ``high`` their extreme values.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = np.sort(np.stack([weights * low[order], weights * high[order]]), axis=0)
    rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in ends)
    scores = np.zeros(len(candidates))
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        end = min(start + DIMENSIONS_AT_ONCE, len(order))
        scores += weights[start:end] @ columns[order[start:end]][:, candidates]
        least, most = scores + rest_low[end], scores + rest_high[end]
        alive = np.zeros(len(candidates), bool)
        for window in windows:
            can = (most >= window.low) & (least <= window.high)
            sure = least[(least >= window.low) & (most <= window.high)]
            if len(sure) > window.most:
                can &= most >= -np.partition(-sure, window.most - 1)[window.most - 1]
            alive |= can
        candidates, scores = candidates[alive], scores[alive]
        if not len(candidates):
            break
    return candidates, scores


def _search(block: pa.Table, anchors: pa.Table, same_label: bool) -> pa.Table:
    """The best rows of one block for each window of each anchor."""
    found: list[tuple] = []
    if block.num_rows and anchors.num_rows:
        width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (block, anchors))
        columns = np.ascontiguousarray(_matrix(block["vector"], width).T)
        low, high = columns.min(axis=1), columns.max(axis=1)
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        vectors = _matrix(anchors["vector"], width)
        for anchor, name, label, wanted in zip(vectors, anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                               anchors["windows"].to_pylist(), strict=True):
            windows = [Scores(w["low"], w["high"], w["most"]) for w in wanted]
            candidates = np.flatnonzero(((labels == label) == same_label) & (ids != name))
            places, scores = _scan(anchor, columns, low, high, candidates, windows)
            for number, window in enumerate(windows):
                found += [(name, number, int(ids[places[i]]), int(scores[i]))
                          for i in _best(scores, ids[places], window)]
    columns = list(zip(*found, strict=True)) or [()] * 4
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                ["anchor_id", "window", "row_id", "score"])


def _search_same(block: pa.Table, anchors: pa.Table) -> pa.Table:
    return _search(block, anchors, True)


def _search_other(block: pa.Table, anchors: pa.Table) -> pa.Table:
    return _search(block, anchors, False)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The best rows of each window over all blocks, numbered in ``rank``."""
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest others.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` names in ``vec_id`` the
    rows to search for. A score is the inner product of scaled vectors (see
    ``scaled_vectors``, which also says which rows take no part); higher ones come first, ties
    by smaller ``vec_id``. The ``positives`` best rows of an anchor's label each get the
    ``negatives`` best rows of other labels whose score is from ``window[0]`` to ``window[1]``
    percent of the positive's. Fewer are returned where there are fewer. Components that the
    shorter of two vectors lacks count as 0. Rows that share the anchor's id are taken for the
    anchor; of several, the first by label and vector is it. Other columns are ignored.

    Anchors meet rows block by block. Blocks grow with the square root of the table, so that
    neither the rows nor the anchors are sent too often.
    """
    folder = new_run_dir(rows.sparkSession, "vectors")
    scaled_vectors(rows).write.parquet(folder)
    vectors = rows.sparkSession.read.parquet(folder)
    wanted = anchors.select("vec_id").distinct()
    whole = vectors.join(wanted, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    whole = whole.select("vec_id", "row.label", "row.vector")
    n_rows, n_anchors = vectors.count(), wanted.count()
    blocks = max(1, round(n_rows**0.5 / 16))
    chunks = max(1, -(-n_anchors // ANCHORS_IN_TASK))
    part = lambda n, name: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    dealt = vectors.select("*", part(blocks, "block")).select("*", every(chunks, "chunk")).groupBy("block", "chunk")

    def search(asking: DataFrame, find) -> DataFrame:
        sent = asking.select("vec_id", "label", "vector", "windows", part(chunks, "chunk")).select("*", every(blocks, "block"))
        sent = sent.toDF(*sent.columns)  # columns of its own, apart from those of the rows
        return dealt.cogroup(sent.groupBy("block", "chunk")).applyInArrow(find, _FOUND)

    def scores(low: Column, high: Column, most: int) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"), F.lit(most).alias("most"))

    everything = F.array(scores(F.lit(float("-inf")), F.lit(float("inf")), positives))
    near = _ranked(search(whole.withColumn("windows", everything), _search_same), positives)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "row_id", "score"))).alias("positives"))
    asking = whole.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("windows", F.transform(
        "positives", lambda p: scores(F.ceil(p["score"] * window[0] / 100), F.floor(p["score"] * window[1] / 100), negatives)))
    others = _ranked(search(asking, _search_other), negatives)
    positive = F.get("positives", F.col("window"))
    return others.join(near, "anchor_id").select(
        "anchor_id", positive["row_id"].alias("positive_id"), "rank", F.col("row_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
