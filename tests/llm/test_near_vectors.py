"""Links and components against a comparison of all vectors with all."""

import numpy as np
import pytest

from regledger.llm.components import components, forest
from regledger.llm.near_vectors import link_vectors, near_vectors


def reachable(ids, links):
    """Smallest id that each id reaches, by plain search."""
    near = {i: {i} for i in ids}
    for a, b in links:
        near[a].add(b), near[b].add(a)
    out = {}
    for i in sorted(ids):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = i
                todo += near[x]
    return out


def brute(rows, least=0.98):
    good = [(i, np.array(v, float), g) for i, v, g in rows if g is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = [(a, b) for k, (a, x, g) in enumerate(good) for b, y, h in good[k + 1 :] if g == h and len(x) == len(y) and x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= least]
    return links


def check(got, rows, links):
    n = {r[0]: 0 for r in rows}
    for a, b in links:
        n[a] += 1
        n[b] += 1
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i, n[i], c) for i, c in reachable(n, links).items()}
    assert len(got) == len(rows)


@pytest.mark.parametrize("block", [1024, 5])
def test_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(3)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        for _ in range(12):
            rows.append((len(rows), (centre + rng.standard_normal(16) * rng.choice([0, 0.05, 0.12])).tolist(), int(rng.integers(0, 2))))
    one = [1.0] * 16
    odd = [None, [], [0.0] * 16, [None, *one[1:]], [float("nan"), *one[1:]], [float("inf"), *one[1:]], one, one, [3.0] * 16, [1.0] * 15]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, one, None), (2001, one, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "label AS n", "vec_id AS id")
    check(link_vectors(df, block=block).collect(), rows, brute(rows))


def test_stored_vectors(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    check(near_vectors(spark, sf001).collect(), rows, brute(rows))


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(4)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    links += [(int(a), int(b)) for a, b in rng.integers(200, 400, (90, 2))]
    real = [x for x in links if None not in x and x[0] != x[1]]
    ids = {i for x in real for i in x}
    for in_task in (500_000, 40):
        got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long"), in_task).collect()}
        assert got == reachable(ids, real)
    a, b = np.array(real).T
    assert dict(zip(*(x.tolist() for x in forest(a, b)))) == got
