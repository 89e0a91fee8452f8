"""Targets against step-by-step sharing, what is taken against the budgets, and the draw against chance."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regledger.llm.mixing import budgets, mix, mixed_documents


def plain_targets(sizes, shares=(5, 2, 1), most=3):
    """Share everything out; as long as a source has too much, cut it and share the excess among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    share = {s: shares[i % len(shares)] for i, s in enumerate(order)}
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while free and left > 1e-9:
        total, given = sum(share[s] for s in free), left
        for s in free:
            target[s] += given * share[s] / total
        left = 0.0
        for s in list(free):
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.remove(s)
    return target


def check(df, docs):
    """docs: (doc_id, source, text)."""
    assert df.columns == ["doc_id", "size", "source_size", "target", "taken"]
    got = df.collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, source = Counter(), {}
    for i, s, t in docs:
        sizes[s] += words(t)
        source[i] = s
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, words(t)) for i, _, t in docs)
    targets, taken, part = plain_targets(sizes), Counter(), defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        epochs = r.target // r.source_size if r.source_size else 0
        assert epochs * r["size"] <= r.taken <= min(3, epochs + 1) * r["size"]
        taken[s] += r.taken
        part[s] += r["size"] > 0 and r.taken % r["size"] > 0
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 0.5 + 1e-6 and part[s] <= 1
    return Counter(map(tuple, got))


def test_targets(spark):
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 40):
        sizes = {None if i == 3 else f"s{i}": int(x) for i, x in enumerate(rng.lognormal(5, 3, n)) if i != 5} | {"empty": 0}
        got = budgets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = plain_targets(sizes)
        assert len(got) == len(want) and all(r.target == pytest.approx(want[r.source]) for r in got)
        assert sum(r.target for r in got) == pytest.approx(sum(sizes.values()))


def test_made_up_documents(spark):
    texts = [None, "", " \n", "one", "a b c", "x " * 5000, "1 2 3 | # $ %", "é　ß 👍"]
    docs = [(i, [None, "a", "b", "", "é", "a"][i % 6], texts[i * i % 8]) for i in range(400)]
    docs += [(1000 + i, "hot", f"word{i} and {i}") for i in range(900)] + [(2000, "tiny", "w"), (None, "idless", "a b"), (None, "idless", "a b")]
    df = spark.createDataFrame(docs, "doc_id long, source string, text string").selectExpr("*", "1 AS size", "2 AS band", "3 AS s", "4 AS taken")
    first = check(mix(df), docs)
    assert first == check(mix(df.repartition(5), bands=3), docs)
    assert first != check(mix(df, seed=7), docs)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_hardly_anything(spark, rows):
    check(mix(spark.createDataFrame(rows, "doc_id long, source string, text string")), rows)


def test_better_documents_are_drawn_more_often(spark):
    # Of two sources of 6000 equal words, the second gets 2/7 of all: 3429 of its own.
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6000, "a").otherwise("b").alias("source"), F.lit("w").alias("text"))
    got = mix(docs, quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)).where("doc_id >= 6000")
    good, poor = (got.where(f"doc_id % 2 = {k}").agg(F.sum("taken")).first()[0] for k in (0, 1))
    # With exponential times, shares 1 - q**4 and 1 - q of both halves are drawn by the time the budget ends.
    q = next(x for x in np.linspace(1, 0, 10_001) if 3000 * (2 - x**4 - x) >= good + poor)
    assert good + poor == 3429 and abs(good - 3000 * (1 - q**4)) < 120


def test_stored_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()]
        check(mixed_documents(spark, folder), docs)
