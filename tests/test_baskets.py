"""Products bought together, with orders of every length, against counting all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from shoplens.operators import baskets


def all_pairs(lines, companions):
    held = defaultdict(set)
    for order, product in lines:
        if order is not None and product is not None:
            held[order].add(product)
    counts = Counter(pair for products in held.values() for pair in permutations(products, 2))
    best = defaultdict(list)
    for (product, companion), n in counts.items():
        best[product].append((-n, companion))
    return {(p, i, c, -n) for p, found in best.items() for i, (n, c) in enumerate(sorted(found)[:companions], 1)}


def orders():
    r = random.Random(2)
    lines = [(o, r.choice([None, 3, *range(60)])) for o in range(300) for _ in range(r.randint(1, 6))]
    lines += [(1000, p) for p in range(400)] * 2  # one order with most of the lines
    lines += [(1001 + k, p) for k in range(4) for p in r.sample(range(200), 40)]
    return lines + [(None, 1), (None, 2), (2000, 999)]


@pytest.mark.parametrize("listed", [1, 5, 39, 100, 1000])
def test_equals_counting_all_pairs_wherever_long_orders_begin(spark, listed, monkeypatch):
    monkeypatch.setattr(baskets, "CLASSES_IN_BLOCK", 20)
    monkeypatch.setattr(baskets, "ORDERS_AT_ONCE", 7)
    lines = orders()
    found = baskets.bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), listed=listed)
    assert {tuple(r) for r in found.collect()} == all_pairs(lines, 3)


def test_no_lines(spark):
    assert baskets.bought_together(spark.createDataFrame([], "order_id long, product_id long")).isEmpty()
