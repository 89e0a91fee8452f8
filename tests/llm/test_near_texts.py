"""Components of similar texts against a comparison of all texts with all."""

import re

import numpy as np
import pytest
from test_near_vectors import reachable

from regledger.llm import near_texts


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    at, links = {}, []
    for k, (i, s) in enumerate(sets):
        near = {j for x in s for j in at.get(x, ())}
        links += [(i, sets[j][0]) for j in near if 100 * len(s & sets[j][1]) >= 80 * len(s | sets[j][1])]
        for x in s:
            at.setdefault(x, []).append(k)
    component = reachable([i for i, _ in rows], links)
    return {(i, len(s), component[i]) for i, s in sets}


def check(got, rows):
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute(rows)


@pytest.mark.parametrize("rare", [20, 1])
def test_components_equal_brute_force(spark, rare):
    rng = np.random.default_rng(5)
    word = lambda n: rng.choice([f"w{i}" for i in range(3000)], n).tolist()
    line, texts = word(14), ["", None, "\n \t", "one", "One", "one two", "a b c d", "A b\nc  d", "a b c d e", "é É b c d e"]
    for n in (6, 9, 20, 60, 300):
        for _ in range(4):
            base = word(n)
            for _ in range(12):
                w = list(base)
                for _ in range(rng.integers(0, 1 + n // 25 + 1)):
                    w[rng.integers(0, n)] = word(1)[0]
                texts.append(" ".join(w))
    # Short texts that share one common line, at all degrees of likeness.
    texts += [" ".join(line + word(rng.integers(0, 8))) for _ in range(60)]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n long, set long").repartition(5)
    check(near_texts.link_texts(docs, rare=rare, block=7).collect(), rows)


def test_stored_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        check(near_texts.near_texts(spark, folder).collect(), rows)


def test_no_documents_and_no_id(spark):
    assert near_texts.link_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = near_texts.link_texts(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 1, 3), (3, 1, 3), (None, 1, None)]


def test_sets_are_joined_with_their_groups_once(spark, workdir, monkeypatch):
    monkeypatch.setattr(near_texts, "work_dir", lambda *_: workdir)
    # Made up for the test: variants of one text, too many for one block.
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(["x" if j in (i % 60, i * 7 % 60, i * 11 % 60) else w for j, w in enumerate(base)])) for i in range(90)]
    check(near_texts.link_texts(spark.createDataFrame(rows, "doc_id long, text string"), rare=1, block=7).collect(), rows)
    members = spark.read.parquet(f"{workdir}/members-0")
    assert members.count() == members.select("combination", "set").distinct().count() > 0
