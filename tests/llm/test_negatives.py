"""Hard negatives against an exhaustive search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.llm import negatives

ROWS = "vec_id long, label int, embedding array<float>, score string, block int"


def exhaustive(rows, asked):
    """Every window in full, for rows whose vectors have one length."""
    known = [(i, label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, label, v in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, label, v in known:
        if a not in asked:
            continue
        others = sorted(((-int(w @ v), i, other) for i, other, w in known if i != a))
        for score, p, _ in [x for x in others if x[2] == label][:5]:
            inside = [x for x in others if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
            found |= {(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(inside, 1)}
    return found


def mined(spark, rows, asked):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    found = [tuple(r) for r in negatives.hard_negatives(
        table, spark.createDataFrame([(a,) for a in asked], "vec_id long")).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_exhaustive_search(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(4, 24))
    rows = [(i, int(i % 3), (centres[i % 4] + r.normal(size=24) * 0.7).tolist()) for i in range(1500)]
    rows += [(2000 + i, 1, rows[5][2]) for i in range(40)]  # ties: broken by id
    rows += [(3000, None, rows[5][2]), (3001, 1, None), (3002, 1, [None, *rows[5][2][1:]]), (None, 1, rows[5][2]),
             (3003, 1, [math.nan, *rows[5][2][1:]]), (3004, 1, [math.inf, *rows[5][2][1:]])]
    asked = [0, 5, 7, 100, 2001, 3000, 3003, 9999]
    assert mined(spark, rows, asked) == exhaustive(rows, asked)


def test_few_rows_and_vectors_of_other_lengths(spark):
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [1.0]), (3, 1, [0.5, 9.0, 9.0]), (4, 1, []), (5, 2, [1e30])]
    assert mined(spark, rows, [1]) == {(1, 2, 1, 3, 65536, 32768)}
    assert mined(spark, rows[:1], [1]) == set()
    assert mined(spark, [], []) == set()


@pytest.mark.parametrize("seed", range(5))
def test_scan_drops_no_row_that_a_window_wants(seed):
    r = np.random.default_rng(seed)
    columns, anchor = np.floor(r.normal(size=(30, 400)) * 20), np.floor(r.normal(size=30) * 20)
    exact = anchor @ columns
    windows = [negatives.Scores(-math.inf, math.inf, 5), negatives.Scores(100, 900, 3), negatives.Scores(5, 4, 3)]
    places, scores = negatives._scan(anchor, columns, columns.min(axis=1), columns.max(axis=1), np.arange(400), windows)
    assert (exact[places] == scores).all()
    assert len(places) < 400
    for w in windows:
        wanted = negatives._best(exact, np.arange(400), w)
        assert wanted.tolist() == places[negatives._best(scores, places, w)].tolist()
