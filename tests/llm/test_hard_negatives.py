"""Mined rows against a comparison of every anchor with all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from regledger.llm.hard_negatives import best_in_windows, mine


def plain(rows, every, positives=5, negatives=10):
    """rows: (vec_id, embedding, label)."""
    good = {i: ([math.floor(256 * x) for x in v], g) for i, v, g in sorted(rows, key=lambda r: r[0], reverse=True) if g is not None and v and None not in v and np.isfinite(v).all()}
    out = set()
    for a in good:
        if a % every:
            continue
        v, label = good[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, g) for i, (w, g) in good.items() if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out |= {(a, i, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(fits)}
    return out


def same(df, want):
    assert df.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want) and set(got) == want


def test_made_up_vectors(spark):
    rng = np.random.default_rng(5)
    rows = []
    for centre in rng.standard_normal((9, 20)):
        for _ in range(40):
            v = (centre + rng.standard_normal(20) * rng.choice([0, 0.3, 1.0])) / 5 * rng.choice([0.1, 1, 3])
            rows.append((len(rows), v.tolist(), int(rng.integers(0, 4))))
    one = [0.5] * 20
    odd = [None, [], [0.0] * 20, [None, *one[1:]], [float("nan"), *one[1:]], [float("inf"), *one[1:]], one, one, [-x for x in one], [1.0] * 19, [2.0] * 19]
    rows += [(1000 + i, v, i % 2) for i, v in enumerate(odd)] + [(2000, one, None), (2001, one, 9)]
    df = spark.createDataFrame([*rows, rows[0], rows[7]], "vec_id long, embedding array<float>, label int")
    rows = [tuple(r) for r in df.distinct().collect()]
    df = df.selectExpr("*", "1 AS low", "2 AS v", "3 AS rank", "4 AS score")
    same(mine(df, F.col("vec_id") % 5 == 0), plain(rows, 5))


def test_blocks(monkeypatch, spark):
    from regledger.llm import hard_negatives

    whole = hard_negatives.window_join
    monkeypatch.setattr(hard_negatives, "window_join", lambda *a, **b: whole(*a, **b, rows_in_block=50, anchors_in_block=9))
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(rng.standard_normal((300, 5)), rng.integers(0, 3, 300)))]
    same(mine(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") % 10 == 0), plain(rows, 10))


def test_windows_with_few_or_no_rows():
    rng = np.random.default_rng(7)
    a, x = np.floor(rng.standard_normal((30, 12)) * 9), np.floor(rng.standard_normal((80, 12)) * 9)
    allowed = rng.random((30, 80)) < 0.3
    low, high = np.sort(rng.integers(-200, 900, (2, 30, 3)).astype(float), axis=0)
    low[0], high[0], low[1] = np.inf, -np.inf, -np.inf
    got = set(zip(*(c.tolist() for c in best_in_windows(a, x, np.arange(80), allowed, low, high, 4))))
    want = set()
    for i in range(30):
        ranked = sorted((-(a[i] @ x[j]), j) for j in range(80) if allowed[i, j])
        for w in range(3):
            want |= {(i, w, j, -s) for s, j in [r for r in ranked if low[i, w] <= -r[0] <= high[i, w]][:4]}
    assert got == want


@pytest.mark.parametrize("rows", [[], [(100, [1.0], 1)], [(100, [1.0], 1), (101, [1.0], 1)]])
def test_hardly_anything(spark, rows):
    same(mine(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") % 100 == 0), set())


def test_stored_vectors(spark, sf001):
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    same(mine(df, F.col("vec_id") % 20 == 0), plain([tuple(r) for r in df.select("vec_id", "embedding", "label").collect()], 20))
