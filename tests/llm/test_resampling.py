"""Weights, scores and ranks against a plain computation on every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from regledger.llm.resampling import resample, resampled

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def plain_features(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(found), [zlib.crc32(" ".join(found[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def plain(docs, target, percent=5, least=20):
    """docs: (doc_id, text); the rows that resample should return."""
    features = [(i, *plain_features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in features for b in f), Counter(b for x in target for b in plain_features(x)[1])
    n_s, n_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in s}
    rows = []
    for i, n, f in features:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(able[: percent * len(able) // 100]):
        r[4] = k + 1
    return Counter(tuple(r[:5]) for r in rows)


def got(df):
    assert df.columns == list(COLUMNS)
    return Counter(tuple(r) for r in df.collect())


# Made up for the test.
TEXTS = [None, "", " .,;", "one", "One two", "a-b c_d 1e5", "É ß İ 👍 x", "x" * 70_000, "the same words " * 3000, " ".join(f"w{i} W{i}" for i in range(9000))]


def test_made_up_texts(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, " ".join(f"t{i * j % 37}" for j in range(1 + i % 60))) for i in range(300)]
    rows += [rows[-1], rows[-1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS planes", "'a' AS weight", "2 AS rank")
    target = ["t1 t2 t3 t4", "one two", None, "t1 t2"]
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40):
        assert got(resample(docs.repartition(7), targets, percent)) == plain(rows, target, percent)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_hardly_anything(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert got(resample(docs, docs)) == plain(rows, [t for _, t in rows])


def test_stored_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        assert got(resampled(spark, folder)) == plain(docs, target)
