"""Severity of toxic language by ordinal regression on sparse word features.

Grades are ordered: 0 is clean. A cumulative-link model gives a text one score, the weighted
sum of its features, and compares it with one threshold per step between grades, so all
steps share the weights. Features are words and their beginnings, which also catch
compounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import by_small_batches, letter_words, small_batches

BEGINNINGS = (4, 6, 8, 10)
TRAINING_ROWS = 20_000
FEATURES = 2000
# Texts that hold a feature before it may be chosen.
LEAST_TEXTS = 4
# Clean texts rarely reach a tenth, so texts with few signs of toxicity are caught below a half.
TOXIC_FROM = 0.3


class SeverityModel(NamedTuple):
    """``weights`` of the ``features`` (sorted hashes) and the rising ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reached(self, scores: np.ndarray) -> np.ndarray:
        """The probability of reaching each grade from 1 on, one column per grade."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and word beginning, and the text that each is from."""
    words = letter_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes, owners = [words.hashes()], [owner]
    for n in BEGINNINGS:
        longer = words.end - words.start > n
        cut = words._replace(start=words.start[longer], end=words.start[longer] + n)
        hashes.append(cut.hashes() ^ np.uint64(n))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _counted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs and how often each occurs."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))[:len(hashes)]
    return owner[new], hashes[new], np.diff(np.append(new, len(hashes)))


def _value(count: np.ndarray) -> np.ndarray:
    """The weight of a feature that occurs ``count`` times."""
    return np.log2(1.0 + count)


def _feature_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature: texts that hold it, and its summed values in toxic and other ones."""
    for batch in small_batches(batches, "text"):
        owner, feature, count = _counted(*text_features(batch.column(0)))
        toxic = (batch.column(1).to_numpy(zero_copy_only=False) > 0)[owner]
        distinct, at = np.unique(feature, return_inverse=True)
        value = _value(count)
        sums = [np.bincount(at, x, len(distinct)) for x in (np.ones(len(at)), value * toxic, value * ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, sums)],
                                         names=["feature", "texts", "toxic", "clean"])


def _matching(features: np.ndarray):
    """Finds which hashes are features: their position, or -1."""
    maybe = np.zeros(1 << 16, bool)
    maybe[features & np.uint64(0xFFFF)] = True

    def match(hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1, np.int64)
        at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(features, hashes[at]), len(features) - 1)
        found = features[place] == hashes[at]
        out[at[found]] = place[found]
        return out
    return match


def _feature_values(texts: pa.Array, match) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The non-zero features of texts: text, position of the feature, value."""
    hashes, owner = text_features(texts)
    place = match(hashes)
    held = place >= 0
    owner, place, count = _counted(place[held].astype(np.uint64), owner[held])
    return owner, place.astype(np.int64), _value(count)


def _training_rows(features: np.ndarray):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = _matching(features)
        for batch in small_batches(batches, "text"):
            owner, place, value = _feature_values(batch.column(0), match)
            cuts = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(cuts, pa.array(place)),
                 pa.ListArray.from_arrays(cuts, pa.array(value))], names=["grade", "places", "amounts"])
    return gather


def fit_ordinal(owner: np.ndarray, place: np.ndarray, value: np.ndarray, grade: np.ndarray, n_features: int,
                penalty: float = 2e-4, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent (Adam) on the cumulative-link likelihood.

    Thresholds are the first one plus positive gaps, so they stay in order.
    """
    top, n = int(grade.max()), len(grade)
    free = np.zeros(n_features + top)
    free[n_features] = 2.0
    mean, spread = np.zeros_like(free), np.zeros_like(free)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = free[:n_features], np.exp(free[n_features + 1:])
        thresholds = free[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(owner, weights[place] * value, n)
        # At least grade k, for k from 0 (always) to beyond the top (never).
        reach = np.hstack([np.ones((n, 1)), _sigmoid(score[:, None] - thresholds), np.zeros((n, 1))])
        slope = reach * (1 - reach)
        here, above = reach[rows, grade], reach[rows, grade + 1]
        share = np.maximum(here - above, 1e-9)
        by_score = -(slope[rows, grade] - slope[rows, grade + 1]) / share
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, slope[rows, grade] / share)
        np.add.at(by_threshold, grade + 1, -slope[rows, grade + 1] / share)
        by_threshold = by_threshold[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        slopes = np.concatenate([np.bincount(place, by_score[owner] * value, n_features), later[:1], later[1:] * gaps]) / n
        slopes[:n_features] += penalty * weights
        mean = 0.9 * mean + 0.1 * slopes
        spread = 0.999 * spread + 0.001 * slopes**2
        free -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return free[:n_features], free[n_features] + np.concatenate([[0], np.cumsum(np.exp(free[n_features + 1:]))])


def fit_severity(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_rows: int = TRAINING_ROWS, max_features: int = FEATURES) -> SeverityModel:
    """Fit the model on at most ``max_rows`` graded texts, chosen by a hash of their id.

    ``grades`` has ``id_col`` and an integer ``grade`` from 0; rows without either are left
    out. The features that best tell toxic texts from clean ones are kept. Without graded
    texts of both kinds every text is clean to the model.
    """
    sample = (grades.select(F.col(id_col).alias("_id"), F.col("grade").cast("long").alias("grade")).dropna()
              .orderBy(F.xxhash64("_id"), "_id", "grade").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), "_id").select("text", "grade")
    sums = (rows.mapInArrow(_feature_sums, "feature long, texts double, toxic double, clean double")
            .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("texts", "toxic", "clean")])
            .filter(F.col("texts") >= LEAST_TEXTS))
    size = sample.agg(F.count(F.when(F.col("grade") > 0, 1)), F.count(F.when(F.col("grade") <= 0, 1))).first()
    none = SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.full(1, 30.0))
    if not size[0] or not size[1]:
        return none
    # How far the mean value in toxic texts exceeds that in clean ones, as a G-test does.
    toxic, clean = F.col("toxic") + 0.1, F.col("clean") + 0.1
    ratio = F.log((toxic / size[0]) / (clean / size[1]))
    best = sums.select("feature", (toxic * ratio).alias("gain")).filter(ratio > 0).orderBy(F.desc("gain"), "feature").limit(max_features).collect()
    if not best:
        return none
    features = np.sort(np.array([r.feature for r in best], np.int64).view(np.uint64))
    training = rows.mapInArrow(_training_rows(features), "grade long, places array<long>, amounts array<double>").toArrow()
    places, amounts = (training.column(c).combine_chunks() for c in ("places", "amounts"))
    owner = np.repeat(np.arange(len(training)), places.value_lengths().to_numpy())
    weights, thresholds = fit_ordinal(owner, places.flatten().to_numpy(), amounts.flatten().to_numpy(),
                                      training.column("grade").to_numpy(), len(features))
    return SeverityModel(features, weights, thresholds)


def with_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text",
                  toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Add the expected grade of every text as ``severity``, and ``toxic``.

    The expected grade is the sum of the probabilities of reaching each grade from 1 on. A
    text is toxic if that of reaching grade 1 is at least ``toxic_from``. Null and empty
    texts have no features. All rows and columns stay, but for columns of those two names.
    """
    def score(texts: pa.Array) -> pa.Array:
        owner, place, value = _feature_values(texts, _matching(model.features))
        reached = model.reached(np.bincount(owner, model.weights[place] * value, len(texts)))
        return pa.StructArray.from_arrays([pa.array(reached.sum(axis=1)), pa.array(reached[:, 0] >= toxic_from)],
                                          names=["severity", "toxic"])

    @F.arrow_udf("struct<severity:double,toxic:boolean>")
    def graded(texts: pa.Array) -> pa.Array:
        return by_small_batches(texts, score)

    rest = docs.drop("severity", "toxic") if text_col not in ("severity", "toxic") else docs
    return (rest.withColumn("_graded", graded(F.col(text_col)))
            .withColumns({"severity": F.col("_graded.severity"), "toxic": F.col("_graded.toxic")}).drop("_graded"))
