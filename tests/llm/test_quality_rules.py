"""Counts against a plain version, bounds against exact binomial sums."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from regledger.llm import quality_rules


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if n[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))), len(lines) - len(set(lines)), len(repeated)


# Made up for the test.
TEXTS = [None, "", " ", "\n\n", "a", " a b ", "a b c", "a b c a b c", "x x x x x x", "a b c\x0b d\x0ce\r\nf", "l one\nl one\n l one\n\n\nl one\n", " a b　c d",
    "é ß 👍 é ß 👍 # <b> $5 | 100% *&*", "A B C D e f g A B C D", " ".join(map(str, range(3000))) + " 7 8 9 10 11", "w " * 5000, "same", "same", " a b\nc\n a b", " a\na"]


def test_measures_equal_a_plain_count(spark, sf001, odd):
    rows = [(i, t, "en") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS n", "2 AS words")
    stored = [spark.read.parquet(f"{x}/documents.parquet") for x in (sf001, odd)]
    for df in (docs, *stored):
        want = {r.doc_id: plain(r.text) for r in df.collect()}
        got = quality_rules.text_measures(df).collect()
        assert len(got) == df.count()
        for r in got:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want[r.doc_id], r


def test_cutoffs_hold_their_bound(spark):
    rng = np.random.default_rng(6)
    rows, labels = [], []
    for lang, n in (("en", 4000), (None, 30)):
        for _ in range(n):
            good = int(rng.random() < 0.8)
            share = rng.choice([0, 0, 0, 0.02, 0.3]) if good and rng.random() < 0.02 else 0 if good else rng.choice([0.5, 1])
            rows.append((len(rows), lang, 100, 500, int(100 * share), 0, 0, 5, 10))
            labels.append((len(labels), good, 0))
    m = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long")
    y = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.lang, r.measure): r.cutoff for r in quality_rules.cutoffs(m, y).collect()}
    assert set(got) == {("en", "symbols")}  # too few labels elsewhere, nothing to gain by other measures
    good = [r[4] for r, q in zip(rows, labels) if r[1] == "en" and q[1]]
    k, n, p = sum(x > got["en", "symbols"] for x in good), len(good), 0.01
    assert sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) <= 0.05 / 8
    assert got["en", "symbols"] < 50


def test_good_documents_stay(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = quality_rules.quality_verdicts(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    got = got.join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    kept = {(r.lang, r.quality): r.k for r in got.where("NOT base_failed").groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
    assert min(k for (_, good), k in kept.items() if good) > 0.97
    assert kept["en", 0] < 0.1  # the other languages have too few labels here for a guarantee


def test_filter_keeps_columns_and_empty_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_texts_are_not_shuffled_for_a_short_list_of_rejected_ones(spark, odd):
    docs, labels = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "labels"))
    kept = quality_rules.keep_good(docs, labels)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    bad = {r.doc_id for r in quality_rules.judge(docs, labels).where("NOT kept").collect()}
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id is None or r.doc_id not in bad)
