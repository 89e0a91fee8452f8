"""Draw the documents that look most like a set of target texts.

Every run of one to three words is a feature, hashed into one of a fixed
number of buckets.  A bucket that the target texts use more than the corpus
does has a positive gain, the logarithm of the ratio of both shares; a
document's weight is the sum of the gains of all its features.  Weights with
Gumbel noise added, sorted downwards, are a random draw without replacement
in proportion to the importance of each document.

Counts and gains are kept as bit planes: plane j has bit j of every bucket's
number.  A weight is then exact and costs an AND and a bit count for each
pair of planes, whatever the length of the text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regledger.llm.arrays import parts, text_bytes, words
from regledger.session import work_dir

SPACE = 0x20
# Letters and digits in lower case and all bytes beyond ASCII make up words; the rest separates them.
FOLDED = np.full(256, SPACE, np.uint8)
for first, last in (b"09", b"az", (0x80, 0xFF)):
    FOLDED[first : last + 1] = np.arange(first, last + 1)
FOLDED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every row, then the row and the CRC-32 of every feature."""
    offsets, raw = text_bytes(column)
    raw = FOLDED[raw]
    # One space is left between words, so that every feature is a slice.
    keep = raw != SPACE
    keep[1:] |= raw[:-1] != SPACE
    offsets, raw = np.concatenate([[0], np.cumsum(keep)])[offsets], raw[keep]
    starts, ends, first = words(offsets, raw)
    n, text = np.diff(first), memoryview(raw.tobytes())
    row = np.repeat(np.arange(len(n)), n)
    rows, hashes = [], []
    for more in range(3):
        at = np.flatnonzero(row[: len(row) - more] == row[more:]) if len(row) > more else np.zeros(0, np.int64)
        spans = zip(starts[at].tolist(), ends[at + more].tolist())
        rows.append(row[at])
        hashes.append(np.fromiter((zlib.crc32(text[a:b]) for a, b in spans), np.int64, len(at)))
    return n, np.concatenate(rows), np.concatenate(hashes)


def _set_bits(lines: int, buckets: int, line: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Bit planes, one on each line, in 64-bit words."""
    planes = np.zeros((lines, -(-buckets // 64)), np.uint64)
    np.bitwise_or.at(planes, (line, bucket >> 6), np.uint64(1) << (bucket & 63).astype(np.uint64))
    return planes


def count_planes(texts: DataFrame, buckets: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``texts`` with n_words, n_features and the bit planes of its bucket counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text", 2 << 20):
                n, row, hashes = _features(batch.column("text"))
                cell, count = np.unique(row * buckets + hashes % buckets, return_counts=True)
                row, bucket = np.divmod(cell, buckets)
                most = np.zeros(len(n), np.int64)
                np.maximum.at(most, row, count)
                start = np.concatenate([[0], np.cumsum(np.frexp(most)[1])])
                bit, at = np.nonzero(count >> np.arange(int(most.max()).bit_length())[:, None] & 1)
                planes = _set_bits(int(start[-1]), buckets, start[row[at]] + bit, bucket[at])
                ends = (start * planes.shape[1] * 8).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(planes)])
                features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(n), pa.array(features), binary], [*keep, "n_words", "n_features", "planes"])

    rows = texts.select(*keep, F.col("text").cast("string").alias("text"))
    kinds = [f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(run, ", ".join([*kinds, "n_words long", "n_features long", "planes binary"]))


def _planes(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All planes of a batch, one on each line, with their row and their bit."""
    offsets, raw = text_bytes(batch.column("planes"))
    width = -(-buckets // 64)
    start = offsets // (8 * width)
    n = np.diff(start)
    return raw.view(np.uint64).reshape(-1, width), np.repeat(np.arange(len(n)), n), np.arange(start[-1]) - np.repeat(start[:-1], n)


def bucket_totals(counted: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows are in each bucket: one number a bucket, however many rows there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for whole in batches:
            for batch in parts(whole, "planes", 4 << 20):
                planes, _, bit = _planes(batch, buckets)
                for j in np.unique(bit):
                    ones = np.unpackbits(planes[bit == j].view(np.uint8), axis=1, count=buckets, bitorder="little")
                    total += ones.sum(axis=0, dtype=np.int64) << j
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    sums = counted.select("planes").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in sums.collect():
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, rounded down; one is added to all counts."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def with_weights(counted: DataFrame, gain: np.ndarray) -> DataFrame:
    """Replace the planes of every row by ``weight``, the sum of the gains of its features."""
    buckets = len(gain)
    # Two's complement: the highest plane counts as negative.
    places = int(np.abs(gain).max()).bit_length() + 1
    bit, bucket = np.nonzero(gain >> np.arange(places)[:, None] & 1)
    signed = _set_bits(places, buckets, bit, bucket)
    value = [1 << j for j in range(places - 1)] + [-(1 << places - 1)]
    keep = [c for c in counted.columns if c != "planes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "planes", 4 << 20):
                planes, row, bit = _planes(batch, buckets)
                of_plane = np.zeros(len(planes), np.int64)
                for v, plane in zip(value, signed):
                    of_plane += v * np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
                weight = np.zeros(batch.num_rows, np.int64)
                np.add.at(weight, row, of_plane << bit)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(weight)], [*keep, "weight"])

    kinds = [f"{c} {counted.schema[c].dataType.simpleString()}" for c in keep]
    return counted.mapInArrow(run, ", ".join([*kinds, "weight long"]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Weigh every row of ``docs`` (doc_id, text) by its likeness to the texts of ``target`` and draw the best.

    Returns doc_id, n_features, weight, score and rank.  Of the rows with at
    least ``least_words`` words, ``percent`` in a hundred are drawn, by score
    and then by doc_id; rank is null for the others.  The noise in a score
    depends on ``seed`` and doc_id alone, so reruns agree.  Null and empty
    texts have no features and the weight 0; repeated rows count and are
    drawn each; with an empty ``target`` common features weigh least.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "resampling")
    count_planes(docs, buckets, ["doc_id"]).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    gain = gains(bucket_totals(counted, buckets), bucket_totals(count_planes(target, buckets, []), buckets))

    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 2**32)))
    with_weights(counted, gain).withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")

    # Sorted in ranges, a row's rank is its place in its range plus all rows in the ranges before.
    order = [F.desc("score"), F.asc("doc_id")]
    able = scored.where(F.col("n_words") >= least_words)
    place = F.monotonically_increasing_id()  # the number of the range in the high bits
    able.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place).write.parquet(f"{folder}/sorted")
    able = spark.read.parquet(f"{folder}/sorted").withColumn("range", F.shiftright("place", 33))
    sizes = able.groupBy("range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")  # a row for each range
    bases = sizes.select("range", before.alias("before"), (F.sum("size").over(Window.partitionBy()) * percent / 100).cast("long").alias("draw"))
    rank = F.col("before") + F.col("place") - F.shiftleft("range", 33) + 1
    drawn = able.join(F.broadcast(bases), "range").withColumn("rank", F.when(rank <= F.col("draw"), rank))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank").union(rest.select("doc_id", "n_features", "weight", "score", "rank"))


def resampled(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a twentieth of the stored documents by their likeness to the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
