"""Planted passages, exact and changed, and chains against plain dynamic programming."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from regledger.llm import passages


def test_any_five_shared_words_hold_a_seed():
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(500)]
    shared = rng.choice(vocabulary, 5).tolist()
    texts = [" ".join([*rng.choice(vocabulary, n), *shared, *rng.choice(vocabulary, m)]) for n, m in rng.integers(0, 40, (60, 2))]
    row, _, seed = passages.text_seeds(pa.array([None, "", "a b", *texts]))
    sets = [set(seed[row == i].tolist()) for i in range(3, len(texts) + 3)]
    assert all(sets[0] & x for x in sets[1:]) and not (row < 3).any()


def test_chains_equal_plain_dynamic_programming():
    rng = np.random.default_rng(9)
    cost, k = passages.GAP_COST, passages.SEED
    for _ in range(60):
        xy = np.unique(rng.integers(0, 60, (rng.integers(1, 30), 2)), axis=0)
        x, y = xy.T
        best = []
        for i in range(len(x)):
            before = [(best[j] + cost * (x[j] + y[j]), j) for j in range(i) if x[j] < x[i] and y[j] < y[i]]
            top = max(before, default=(-1e9, -1))
            gain = top[0] - cost * (x[i] + y[i])
            step = min(k, x[i] - x[top[1]], y[i] - y[top[1]])
            best.append(gain + step + 2 * cost * step if gain > 0 else k)
        chains = passages.best_chains(x, y, least=0)
        assert chains[0][-1] == min(range(len(x)), key=lambda i: (-best[i], i))
        assert sorted(i for c in chains for i in c) == list(range(len(x)))
        assert all((np.diff(x[c]) > 0).all() and (np.diff(y[c]) > 0).all() for c in chains)


def test_planted_passages_stay_once(spark):
    rng = np.random.default_rng(10)
    vocabulary = [f"w{i}" for i in range(5000)]
    word = lambda n: rng.choice(vocabulary, n).tolist()
    exact, fuzzy, short = word(60), word(90), word(30)
    rows, clean = [], {}
    for i in range(30):
        a, b = word(80), word(70)
        if i % 3 == 0:
            middle = exact
        elif i % 3 == 1:
            middle = list(fuzzy)
            for p in rng.integers(5, 85, 3):
                middle[p] = word(1)[0]
            del middle[40]
        else:
            middle = short
        rows.append((i, " ".join(a) + "\n" + " ".join(middle) + "\n\n" + " ".join(b), "x"))
        clean[i] = (a, middle, b)
    rows += [(100, None, "x"), (101, "", "x"), (102, " ".join(exact[:40]), "x"), (None, " ".join(exact), "x"), (103, " ".join(fuzzy), "x"), (103, " ".join(fuzzy), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old string").repartition(4)
    out = passages.remove_passages(docs)
    assert out.columns == [*docs.columns, "removed"] and out.count() == len(rows)
    got = {r.doc_id: r for r in out.collect() if r.doc_id is not None}
    given = {r[0]: r[1] for r in rows}
    for i, (a, middle, b) in clean.items():
        if i % 3 == 2 or i < 2:
            assert got[i].text == given[i] and not got[i].removed
        elif i % 3 == 0:
            assert got[i].text == " ".join(a) + "\n" + " ".join(b)
        else:
            left = got[i].text.split()
            assert abs(len(left) - 150) <= 8 and left[:75] == a[:75] and left[-65:] == b[-65:]
    assert got[100].text is None and got[101].text == "" and got[102].text == given[102] and got[103].text == ""
    assert passages.remove_passages(docs.limit(0)).count() == 0


def test_changed_passages_are_found(spark):
    rng = np.random.default_rng(11)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 50000, n)]
    rows = []
    for i in range(200):
        n = 54 + i % 7
        passage = word(n)
        changed = list(passage)
        # 10 to 20 % changed, the first and last words aside, so that its length stays over the least.
        for p in rng.choice(np.arange(2, n - 2), int(n * (0.1 + 0.1 * rng.random())), replace=False):
            changed[p] = word(1)[0]
        rows += [(i, " ".join(word(30) + passage + word(30))), (1000 + i, " ".join(word(30) + changed + word(30)))]
    got = {r.doc_id: r.removed for r in passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(got[i] for i in range(200))
    found = sum(bool(got[1000 + i]) for i in range(200))
    assert found >= 190, found


def test_shorter_early_parts_hide_no_full_copy(spark):
    rng = np.random.default_rng(12)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 50000, n)]
    rows, full = [], []
    for i in range(0, 400, 10):
        passage, a, b = word(50 + i // 10 % 12), word(20), word(20)
        part = passage[:45] if i % 20 else passage[-49:]
        rows += [(i, " ".join(word(20) + part + word(20))), (i + 1, " ".join(word(20) + passage + word(20))), (i + 2, " ".join(a + passage + b))]
        full.append((i + 2, " ".join(a + b)))
    got = {r.doc_id: r for r in passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(i, got[i].text) for i, _ in full] == full
    assert not any(r.removed for i, r in got.items() if i % 10 < 2)


def test_a_column_of_the_same_name_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b")], "doc_id long, text string, removed string")
    out = corpus_pipeline.without_repeats(spark, docs, "")
    assert sorted(map(tuple, out.collect())) == [(1, text, "a"), (2, "", "b")] and out.columns == docs.columns


def test_stored_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = passages.repeated_passages(spark, folder).collect()
        assert len(got) == len(docs)
        seen, left = set(), 0
        for r in sorted(got, key=lambda r: r.doc_id):
            if not r.removed:
                assert r.text == docs[r.doc_id]
            w = (r.text or "").lower().split()
            runs = {tuple(w[i : i + 60]) for i in range(len(w) - 59)}
            left += bool(runs & seen)
            seen |= runs
        assert left == 0
