"""Hard negatives against a search over all rows with Python's own whole numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import hard_negatives


@pytest.mark.parametrize("largest", [0, 1, 300, 2**20, 2**31 - 1])
def test_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    for size, rows in ((0, 3), (1, 1), (7, 50), (64, 5)):
        anchors, others = (rng.integers(-largest - 1, largest + 1, (n, size)) for n in (4, rows))
        plain = anchors.astype(object) @ others.astype(object).T
        limit = hard_negatives.FURTHEST
        assert (hard_negatives.products(anchors, others) == np.clip(plain, -limit, limit)).all()


def plain_search(rows, positives=5, negatives=10):
    sound = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    for anchor, kind, vector in sound:
        if anchor % 10:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in sound if len(v) == len(vector)
        )
        kin = [x for x in scored if x[2] == kind and x[1] != anchor][:positives]
        for score, positive, _ in kin:
            near = [x for x in scored if x[2] != kind and 30 * -score <= 100 * -x[0] <= 90 * -score][:negatives]
            for rank, (other, negative, _) in enumerate(near, 1):
                yield anchor, positive, rank, negative, -score, -other


def test_search_equals_comparison_with_every_row(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 64)  # so that there are many blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 8)) + 0.5
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, f"kind {i % 3}", v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] + [1.0] * 7, [0.0] * 8, [], [1.0, 2.0], [2.0, 2.0], [1e30] * 8]
    rows += [(1000 + 10 * i, "kind 1", v) for i, v in enumerate(odd[:-1])] + [(2000, None, [1.0] * 8), (2001, "", [1.0, 1.0])]
    df = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, label string, embedding array<float>, anchor string")
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    expected = sorted(plain_search(rows))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    huge = spark.createDataFrame([(0, "a", odd[-1]), (1, "a", [1.0] * 8), (2, "b", [0.5] * 8)], df.schema.names[:3])
    assert [tuple(r)[:4] for r in hard_negatives.mine(huge, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
