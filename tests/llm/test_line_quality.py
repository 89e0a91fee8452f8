"""Exact sums over all labellings, and accuracy on held-out documents."""

from itertools import product

import numpy as np
import pyarrow as pa

from regledger.llm import line_quality


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(7)
    at = np.array([0, 4, 4, 5, 11])
    score, steps = rng.normal(size=11) * 3, rng.normal(size=(2, 2))
    p, expected, log_total = line_quality.marginals(score, steps, at)
    want, pairs, total = np.zeros(11), np.zeros((2, 2)), 0.0
    for a, b in zip(at[:-1], at[1:]):
        paths = list(product((0, 1), repeat=b - a))
        weight = np.exp([sum(score[a + i] * y for i, y in enumerate(path)) + sum(steps[y, z] for y, z in zip(path, path[1:])) for path in paths])
        total += np.log(weight.sum())
        for w, path in zip(weight / weight.sum(), paths):
            want[a:b] += w * np.array(path)
            for y, z in zip(path, path[1:]):
                pairs[y, z] += w
    assert np.allclose(p, want) and np.allclose(expected, pairs) and np.isclose(log_total, total)


def test_measures_of_odd_lines():
    x, chars, at = line_measures = line_quality.line_measures(pa.array([None, "", "\n \n", "AB cd\n\nx x x\nAB cd", "É!"]))
    assert at.tolist() == [0, 0, 0, 0, 3, 4] and chars.tolist() == [4, 3, 4, 3]
    assert x[:, 6].tolist() == [0, 0, 1, 0] and np.isclose(x[1, 5], 2 / 3) and x[0, 4] == 0.5
    assert len(line_measures) == 3


def test_held_out_accuracy(spark, data_root, odd):
    tables = f"{data_root}/sf0.1"
    rows = line_quality.quality_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (rows.predicted == rows.quality).mean() > 0.98
    assert (good[:, None] > bad[None, :]).mean() > 0.99
    rest = line_quality.quality_scores(spark, odd).collect()
    assert len(rest) == spark.read.parquet(f"{odd}/documents.parquet").count() and all(0 <= r.score <= 1 for r in rest)


def test_no_labels_and_no_documents(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    field = line_quality.fit_on(docs, labels.limit(0))
    assert line_quality.score_texts(docs.limit(0), field).count() == 0
    assert line_quality.score_texts(docs, field).where("score BETWEEN 0 AND 1").count() == docs.count()
