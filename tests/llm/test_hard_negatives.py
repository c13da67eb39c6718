"""Hard negatives against a search of all pairs in plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id long, score string"


def brute_force(rows, positives, negatives, low, high):
    whole = {r[0]: (r[1], [int(np.floor(256 * x)) for x in r[2]]) for r in rows}
    out = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, own = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            held = [s for s in scored if s[2] != label and -low * p <= -100 * s[0] <= -high * p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(held, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, width", [(1, 3), (1, 40), (3000, 8)])
def test_equals_all_pairs(spark, monkeypatch, scale, width):
    """Small packs, ties between copies, and scores that need from two to five primes."""
    monkeypatch.setattr(hard_negatives, "_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "_SIDE", 2)
    rng, rows = random.Random(width), []
    for i in range(200):
        v = rows[-1][2] if i % 5 == 4 else [rng.uniform(-0.2, 1) * scale for _ in range(width)]
        rows.append((i, rng.choice([0, 0, 0, 1, 2]), v, 1, "x"))
    got = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 4, 30, 90) != []


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, i % 2, [1.0, i / 10], None, None) for i in range(12)]
    odd = [(20, None, [1.0, 1.0], 0, ""), (30, 0, None, 0, ""), (40, 0, [], 0, ""), (50, 0, [nan, 1.0], 0, ""), (60, 0, [inf, 1.0], 0, ""),
           (70, 0, [None, 1.0], 0, ""), (None, 0, [1.0, 1.0], 0, ""), (80, 0, [5.0], 0, ""), good[3], good[0]]
    mine = lambda rows: sorted(map(tuple, hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()))
    assert mine(good + odd) == brute_force(good, 5, 10, 30, 90) != []
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_products_are_exact_to_64_bits():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-(1 << 28), 1 << 28, (5, 30)).astype(float) for _ in range(2))
    exact = a.astype(np.int64) @ b.astype(np.int64).T
    found = hard_negatives.residue_products(a, b, hard_negatives.small_primes(1 << 62))
    assert found.tolist() == exact.tolist()
