"""Document quality from its lines: a linear-chain conditional random field.

Bad text comes in stretches, so a line is judged together with its
neighbours: the field has the measures of the line, of the one before and of
the one after as features, and a weight for each step from one label to the
next.  Forward and backward sums give every line's probability of being bad;
their mean, weighted by the length of the lines, is what a document is
scored by.  Fitting takes a bounded sample of labelled documents on the
driver; scoring runs on whole texts in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm.arrays import hash_words, mix, parts, text_bytes, words
from regledger.session import work_dir

SAMPLE = 5000  # labelled documents that the model is fitted on, at most
MARKS = (b"#*$%&|<>^~=_", b"!?", b"0123456789", b".,;:")


def line_measures(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures and byte length of every line with a word, row by row, and each row's first line."""
    offsets, raw = text_bytes(column)
    starts, ends, _ = words(offsets, raw)
    if not len(starts):
        return np.zeros((0, 12), np.float32), np.zeros(0), np.zeros(len(offsets), np.int64)
    breaks = np.zeros(len(raw) + 1, bool)
    breaks[1:] = raw == 10
    breaks[offsets] = True
    line = np.cumsum(breaks)[starts]
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))  # words that start a line
    n = np.diff(np.append(first, len(starts)))
    size = (ends - starts).astype(np.float64)
    chars = np.add.reduceat(size, first)
    word = hash_words(raw, starts, ends)
    same = np.append(False, (word[1:] == word[:-1]) & (line[1:] == line[:-1]))
    kinds = np.zeros((256, 5), bool)
    for i, marks in enumerate(MARKS):
        kinds[list(marks), i] = True
    kinds[65:91, 4] = True
    found = [np.add.reduceat(kinds[raw, i], starts[first], dtype=np.int64) / chars for i in range(5)]
    # A capital after 0xC3 is an accented Latin one.
    accented = np.append(False, (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] < 0x9F))
    found[4] += np.add.reduceat(accented, starts[first], dtype=np.int64) / chars
    key = mix(np.add.reduceat(word, first) + n.astype(np.uint64))
    at = np.searchsorted(starts[first], offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    order = np.lexsort((np.arange(len(key)), key, row))
    again = np.zeros(len(key), bool)
    again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    measures = [*found, np.add.reduceat(same, first, dtype=np.int64) / n, again, np.log(n), (n < 3), chars / n / 10, (chars / n > 14)]
    return np.stack([*measures, np.ones(len(n))], axis=1).astype(np.float32), chars, at


def with_neighbours(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The measures of each line, the line before and the line after; zeros beyond the ends of a text."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    inner = np.unique(at[at < len(x)])
    before[inner] = 0
    after[inner[inner > 0] - 1] = 0
    return np.concatenate([x, before, after], axis=1)


def marginals(score: np.ndarray, steps: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward sums over all texts at once.

    ``score`` is each line's score for being bad, ``steps`` the weights from
    label to label.  Returns every line's probability of being bad, the
    expected number of each step, and the sum of the log normalisers.
    """
    n = np.diff(at)
    order = np.argsort(-n, kind="stable")
    begin, n = at[:-1][order], n[order]
    emit = np.stack([np.zeros(len(score)), score], axis=1)
    top = emit.max(axis=1, keepdims=True)
    emit = np.exp(emit - top)
    step = np.exp(steps)
    ahead, back, scale = np.empty_like(emit), np.ones_like(emit), np.ones(len(score))
    length = int(n[0]) if len(n) else 0
    live = np.searchsorted(-n, -np.arange(length), side="left")  # texts with more than t lines
    for t in range(length):
        i = begin[: live[t]] + t
        a = emit[i] if t == 0 else (ahead[i - 1] @ step) * emit[i]
        scale[i] = a.sum(axis=1)
        ahead[i] = a / scale[i][:, None]
    expected = np.zeros((2, 2))
    for t in range(length - 1, 0, -1):
        i = begin[: live[t]] + t
        later = back[i] * emit[i] / scale[i][:, None]
        expected += (ahead[i - 1].T @ later) * step
        back[i - 1] = later @ step.T
    return (ahead * back)[:, 1], expected, float(np.log(scale).sum() + top.sum())


@dataclass
class LineField:
    """Weights of the features, weights of the steps, and the line from bad share to log odds of quality."""

    weights: np.ndarray
    steps: np.ndarray
    scale: np.ndarray = None

    def bad_share(self, x: np.ndarray, chars: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The share of each text that is in bad lines; 1 for a text without lines."""
        bad = marginals(with_neighbours(x, at) @ self.weights, self.steps, at)[0]
        total = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[at])
        return np.where(np.diff(at) > 0, total(bad * chars) / np.maximum(total(chars), 1), 1.0)

    def score(self, column: pa.Array) -> np.ndarray:
        x, chars, at = line_measures(column)
        odds = self.scale[0] + self.scale[1] * self.bad_share(x, chars, at)
        return np.where(np.diff(at) > 0, 1 / (1 + np.exp(-odds)), 0.0)


def _ascend(gradient, size: int, rounds: int, rate: float) -> np.ndarray:
    """Maximise by steps that adapt to the size of each weight's gradient (Adam)."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, rounds + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w + rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def fit(x: np.ndarray, chars: np.ndarray, at: np.ndarray, good: np.ndarray) -> LineField:
    """Fit the field to documents with a label each.

    Lines start with the label of their document.  Then the clean lines of
    bad documents are relabelled by the fitted field, if the document keeps a
    bad one, and the field is fitted again.
    """
    features, row = with_neighbours(x, at), np.repeat(np.arange(len(good)), np.diff(at))
    bad = 1.0 - good[row]
    inner = np.ones(len(bad), bool)
    inner[at[:-1][at[:-1] < len(bad)]] = False
    pairs = np.flatnonzero(inner)
    for again in (False, True):
        if again:
            p = marginals(features @ field.weights, field.steps, at)[0]
            most = np.zeros(len(good))
            np.maximum.at(most, row, p)
            bad = np.where((good[row] == 0) & (p < 0.2) & (most[row] > 0.5), 0.0, 1.0 - good[row])
        seen = np.zeros((2, 2))
        np.add.at(seen, (bad[pairs - 1].astype(int), bad[pairs].astype(int)), 1)

        def gradient(w: np.ndarray) -> np.ndarray:
            p, expected, _ = marginals(features @ w[:-4], w[-4:].reshape(2, 2), at)
            return np.concatenate([features.T @ (bad - p), (seen - expected).ravel()]) / max(len(bad), 1) - 1e-4 * w

        w = _ascend(gradient, features.shape[1] + 4, 150, 0.1)
        field = LineField(w[:-4], w[-4:].reshape(2, 2))
    share = np.stack([np.ones(len(good)), field.bad_share(x, chars, at)], axis=1)
    odds = lambda w: share.T @ (good - 1 / (1 + np.exp(-share @ w))) / max(len(good), 1) - 1e-4 * w
    field.scale = _ascend(odds, 2, 400, 0.1)
    return field


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit on up to ``sample`` documents with a quality of 0 or 1 in ``labels`` and at most 400 lines.

    The sample is drawn by a hash of doc_id.  Without any labelled document
    every text gets the same score.
    """
    folder = work_dir(docs.sparkSession, "line-quality")
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(sample).write.parquet(folder)
    chosen = F.broadcast(docs.sparkSession.read.parquet(folder))  # at most ``sample`` short rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text"):
                x, chars, at = line_measures(batch.column("text"))
                data = [(x[a:b].tobytes(), chars[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
                some = pa.array([0 < b - a <= 400 for a, b in zip(at[:-1], at[1:])], pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), *(pa.array(c, pa.binary()) for c in zip(*data))], ["doc_id", "quality", "x", "chars"]).filter(some)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    found = sorted(rows.mapInArrow(measure, f"doc_id {kind}, quality int, x binary, chars binary").collect(), key=lambda r: (r.doc_id, r.quality, bytes(r.x)))
    x = np.frombuffer(b"".join(r.x for r in found), np.float32).reshape(-1, 12)
    chars = np.frombuffer(b"".join(r.chars for r in found), np.float64)
    at = np.concatenate([[0], np.cumsum([len(r.chars) // 8 for r in found], dtype=np.int64)])
    return fit(x, chars, at, np.array([r.quality for r in found], float))


def score_texts(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that its text is good.

    The whole text counts.  A null text or one without words scores 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(field.score(batch.column("text")))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all stored documents by a field fitted on four fifths of the labels; the rest are held out."""
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    field = fit_on(docs, labels.where(~held_out))
    return score_texts(docs, field).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
