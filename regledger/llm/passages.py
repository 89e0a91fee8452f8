"""Remove passages that repeat across documents, small changes included.

* Seeds: every run of five words.  They are dealt out by hash, packed many to
  a row, and only those in several documents become rows of their own.
* Each seed leads to its first occurrence, the one in the smallest doc_id.  A
  seed found in a third of all texts thus gives one match for each, not a
  pair for every two.
* Where the seeds of a long run lead to different places, no single one of
  these need hold it all, so the run as a whole leads to its own first
  occurrence as well.
* Matches with one document are chained: both positions must rise, gaps cost,
  and a Fenwick tree holds the best chain up to each position.
* The words along a chain are aligned with those of the other text.  That
  gives the passage's true ends and shows whether it is alike enough.

What repeats stays in the document where it comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm.arrays import hash_words, lower_ascii, mix, parts, shingles, text_bytes, words
from regledger.session import work_dir

SEED = 5
GAP_COST = 0.05  # for each word skipped on either side
MARGIN = 36  # how far a passage can go on beyond its last seed


BUCKET_BITS = 12
CHAIN = "doc long, source long, xs array<int>, ys array<int>"


def text_seeds(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of every seed."""
    offsets, raw = text_bytes(column)
    starts, ends, first = words(offsets, raw)
    hashes, at = shingles(hash_words(lower_ascii(raw), starts, ends), first, SEED)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    whole = np.diff(first)[row] >= SEED
    return row[whole], (np.arange(len(row)) - at[row])[whole], hashes[whole].view(np.int64)


def pack_seeds(seed: np.ndarray, doc: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket of hashes: the low 48 bits, document and place of its seeds, byte by byte, which compresses well."""
    bucket = (seed.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    cells = np.empty((len(seed), 18), np.uint8)
    cells[:, :6] = seed[order].view(np.uint8).reshape(-1, 8)[:, :6]
    cells[:, 6:14] = doc[order].astype(np.int64).view(np.uint8).reshape(-1, 8)
    cells[:, 14:] = x[order].astype(np.int32).view(np.uint8).reshape(-1, 4)
    found, at = np.unique(bucket[order], return_index=True)
    packed = [cells[a:b].T.tobytes() for a, b in zip(at, [*at[1:], len(seed)])]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "seeds"])


def unpack_seeds(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and place of all seeds in rows of one bucket."""
    cells = np.concatenate([np.frombuffer(c.as_py(), np.uint8).reshape(18, -1) for c in packed], axis=1)
    seed = np.zeros((cells.shape[1], 8), np.uint8)
    seed[:, :6] = cells[:6].T
    doc, x = np.ascontiguousarray(cells[6:14].T), np.ascontiguousarray(cells[14:].T)
    return seed.view(np.int64).ravel(), doc.view(np.int64).ravel(), x.view(np.int32).ravel()


def first_places(seed: np.ndarray, doc: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every seed in several documents: document, the first one with it, and the places in both."""
    order = np.argsort(seed)
    same = np.diff(seed[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((x[order], doc[order], seed[order]))]
    seed, doc, x = seed[order], doc[order], x[order]
    start = np.flatnonzero(np.diff(seed, prepend=seed[:1] - 1))
    size = np.diff(np.append(start, len(seed)))
    first = np.repeat(start, size)
    shared = np.repeat(doc[start + size - 1] > doc[start], size)
    return doc[shared], doc[first][shared], x[shared], x[first][shared]


def best_chains(x: np.ndarray, y: np.ndarray, least: float = 2 * SEED) -> list[list[int]]:
    """Chains of matches (x, y), each with rising x and y, the best first; ``x`` must be sorted.

    A chain is worth the words of its seeds less the gaps between them.  The
    tree keeps, for every rank of y, the best chain end at or below it.
    """
    rank = np.unique(y, return_inverse=True)[1] + 1
    size = int(rank.max(initial=0))
    tree = [(-1e18, -1)] * (size + 1)
    score, before, waiting = [0.0] * len(x), [-1] * len(x), []
    xs, ys, ranks = x.tolist(), y.tolist(), rank.tolist()
    for i, (a, b, r) in enumerate(zip(xs, ys, ranks)):
        while waiting and xs[waiting[0]] < a:
            j = waiting.pop(0)
            entry, k = (score[j] + GAP_COST * (xs[j] + ys[j]), j), ranks[j]
            while k <= size:
                if entry > tree[k]:
                    tree[k] = entry
                k += k & -k
        best, k = (-1e18, -1), r - 1
        while k:
            if tree[k] > best:
                best = tree[k]
            k &= k - 1
        gain, j = best[0] - GAP_COST * (a + b), best[1]
        # Seeds may overlap: what a match adds is at most the step since the last.
        if gain > 0:
            score[i], before[i] = gain + min(SEED, a - xs[j], b - ys[j]) + GAP_COST * 2 * min(SEED, a - xs[j], b - ys[j]), j
        else:
            score[i] = float(SEED)
        waiting.append(i)
    used, chains = set(), []
    for i in sorted(range(len(xs)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain and xs[chain[0]] - xs[chain[-1]] + SEED >= least:
            chains.append(chain[::-1])
    return chains


def align(a: np.ndarray, b: np.ndarray, xs: list[int], ys: list[int], alike: float = 0.8, break_at: int = 12) -> list[tuple[int, int]]:
    """Stretches of the words ``a`` that are found in the words ``b``, along the matches (xs, ys) of a chain.

    Words between two matches are paired from both sides.  A longer run of
    unlike words ends a stretch; a stretch counts if enough of its words are
    alike.  At its ends it goes on to where the equal words gained exceed the
    unlike ones the most.
    """
    stretches, x0, x, y, same = [], xs[0], xs[0], ys[0], 0

    def reach(x: int, y: int, step: int) -> tuple[int, int]:
        far, found, equal, score, best = x, 0, 0, 0, 0
        while 0 <= x < len(a) and 0 <= y < len(b) and score > best - SEED:
            same_word = a[x] == b[y]
            equal, score, x, y = equal + same_word, score + (1 if same_word else -1), x + step, y + step
            if score > best:
                far, found, best = x, equal, score
        return far, found

    def finish() -> None:
        end, after = reach(x, y, 1)
        start, ahead = reach(x0 - 1, y0 - 1, -1)
        if same + after + ahead >= alike * (end - start - 1):
            stretches.append((start + 1, end))

    y0 = y
    for p, q in zip(xs, ys):
        gx, gy = p - x, q - y
        if gx > 0 or gy > 0:
            n = max(0, min(gx, gy))
            equal = a[x : x + n] == b[y : y + n]
            head = n if equal.all() else int(np.argmin(equal))
            tail = a[p - (n - head) : p] == b[q - (n - head) : q]
            paired = head + max(int(tail.sum()), int(equal[head:].sum()))
            if max(gx, gy) - paired > break_at:
                finish()
                x0, y0, same = p, q, 0
            else:
                same += paired
            x, y = p, q
        new = min(p + SEED - x, q + SEED - y)
        if new > 0:
            same += new
            x, y = x + new, y + new
    finish()
    return stretches


def _by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of rows with equal keys from sorted batches."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        kept = table.slice(cut)
    if kept is not None and len(kept):
        yield kept


def long_runs(doc: np.ndarray, source: np.ndarray, x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, document and place of every run of ``n`` neighbouring seeds that don't all lead to one stretch.

    Equal seeds lead to the same place, so equal runs have equal keys.
    """
    order = np.lexsort((x, doc))
    order = order[np.append(True, (np.diff(doc[order]) != 0) | (np.diff(x[order]) != 0))[: len(order)]]
    doc, source, x, y = doc[order], source[order], x[order], y[order]
    if len(doc) < n:
        return np.zeros(0, np.int64), doc[:0], x[:0]
    turns = np.cumsum(np.append(0, (np.diff(source) != 0) | (np.diff(y) != 1)))
    last = slice(n - 1, None)
    at = np.flatnonzero((doc[last] == doc[: len(doc) - n + 1]) & (x[last] - x[: len(x) - n + 1] == n - 1) & (turns[last] != turns[: len(x) - n + 1]))
    place = mix(mix(source.view(np.uint64)) + y.astype(np.uint64))
    key = np.zeros(len(at), np.uint64)
    for i in range(n):
        key = mix(key + place[at + i])
    return key.view(np.int64), doc[at], x[at]


def chain_rows(doc: np.ndarray, source: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """The chains among matches, for each document and source."""
    order = np.lexsort((y, x, source, doc))
    doc, source, x, y = doc[order], source[order], x[order], y[order]
    pair = np.append(True, (np.diff(doc) != 0) | (np.diff(source) != 0))[: len(doc)]
    new = ~np.append(False, ~pair[1:] & (np.diff(x) == 0) & (np.diff(y) == 0))[: len(doc)]
    doc, source, x, y = doc[new], source[new], x[new], y[new]
    pair = np.append(True, (np.diff(doc) != 0) | (np.diff(source) != 0))[: len(doc)]
    # Of matches side by side, some that leave no word out are enough.
    start = pair | np.append(True, (np.diff(x) != 1) | (np.diff(y) != 1))[: len(doc)]
    place = np.arange(len(doc)) - np.flatnonzero(start)[np.cumsum(start) - 1]
    some = (place % SEED == 0) | np.append(start[1:], True)[: len(doc)]
    doc, source, x, y, start = doc[some], source[some], x[some], y[some], start[some]
    cut = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(source) != 0))[: len(doc)])
    end = np.append(cut[1:], len(doc))[: len(cut)]
    far = x[end - 1] - x[cut] >= SEED
    # A single exact run is its own best chain.
    single = np.add.reduceat(start, cut, dtype=np.int64) == 1 if len(cut) else far
    whole = [(doc[a], source[a], x[a:b], y[a:b]) for a, b in zip(cut[far & single], end[far & single])]
    return whole + [(doc[a], source[a], x[a:b][c], y[a:b][c]) for a, b in zip(cut[far & ~single], end[far & ~single]) for c in best_chains(x[a:b], y[a:b])]


def _chain_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(zip(*rows) if rows else ((),) * 4, kinds)], ["doc", "source", "xs", "ys"])


def find_chains(docs: DataFrame, folder: str, least_words: int) -> DataFrame:
    """Chains of seeds that a document shares with the ones where they come first: doc, source, xs, ys (word positions)."""
    n = max(1, least_words - SEED + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text"):
                row, x, seed = text_seeds(batch.column("text"))
                yield pack_seeds(seed, batch.column("doc_id").to_numpy()[row], x)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_key(batches, "bucket"):
            cut = np.unique(group.column("bucket").to_numpy(), return_index=True)[1]
            for a, b in zip(cut, [*cut[1:], len(group)]):
                found = first_places(*unpack_seeds(group.column("seeds").slice(a, b - a)))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in found], ["doc", "source", "x", "y"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chains, and in rows without a source the keys of long runs (as ``keys``) with their places (as ``xs``)."""
        for group in _by_key(batches, "doc"):
            doc, source, x, y = (group.column(c).to_numpy() for c in ("doc", "source", "x", "y"))
            other = doc != source
            chains = _chain_batch(chain_rows(doc[other], source[other], x[other], y[other]))
            yield chains.append_column("keys", pa.nulls(len(chains), pa.list_(pa.int64())))
            key, of, at = long_runs(doc, source, x, y, n)
            ids, cut = np.unique(of, return_index=True)
            cut = pa.array(np.append(cut, len(of)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cut, pa.array(v)) for v in (at.astype(np.int32), key)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), lists[0], pa.nulls(len(ids), pa.list_(pa.int32())), lists[1]], ["doc", "source", "xs", "ys", "keys"])

    def chain_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_key(batches, "doc"):
            doc, source, x, y = (group.column(c).to_numpy() for c in ("doc", "source", "x", "y"))
            inside = np.unique(np.append(np.arange(0, n, SEED), n - 1)).astype(np.int32)
            spread = lambda v: (v[:, None] + inside).ravel()
            yield _chain_batch(chain_rows(np.repeat(doc, len(inside)), np.repeat(source, len(inside)), spread(x), spread(y)))

    packed = docs.select("doc_id", "text").mapInArrow(run, "bucket int, seeds binary")
    matches = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(match, "doc long, source long, x int, y int")
    matches.repartition("doc").sortWithinPartitions("doc").mapInArrow(chain, f"{CHAIN}, keys array<long>").write.parquet(f"{folder}/seeds")
    found = docs.sparkSession.read.parquet(f"{folder}/seeds")
    runs = found.where("source IS NULL").select("doc", F.explode(F.arrays_zip("keys", "xs")).alias("run")).select("doc", F.col("run.keys").alias("key"), F.col("run.xs").alias("x"))
    first = runs.groupBy("key", "doc").agg(F.min("x").alias("x")).groupBy("key").agg(F.min("doc").alias("source"), F.min_by("x", "doc").alias("y"), F.max("doc").alias("last"))
    first.where("last > source").drop("last").write.parquet(f"{folder}/runs")
    # Read back, the table leaves Spark free to split the many rows of a common run.
    first = docs.sparkSession.read.parquet(f"{folder}/runs")
    whole = runs.join(first, "key").where("doc <> source").select("doc", "source", "x", "y")
    return found.where("source IS NOT NULL").drop("keys").unionByName(whole.repartition("doc").sortWithinPartitions("doc").mapInArrow(chain_long, CHAIN))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    offsets, raw = text_bytes(texts)
    starts, ends, first = words(offsets, raw)
    return hash_words(lower_ascii(raw), starts, ends), first, starts - np.repeat(offsets[:-1], np.diff(first)), ends - np.repeat(offsets[:-1], np.diff(first))


def remove_passages(docs: DataFrame, least_words: int = 50, added: str | None = "removed") -> DataFrame:
    """All rows and columns of ``docs``, repeated passages cut out of ``text``, and ``removed``.

    ``removed`` lists the passages cut, as (start, end) in words of the text
    given; ``added`` is its name, None leaves it out.  A passage counts from ``least_words`` words on if four fifths of
    them are found, in order, in documents with smaller ids; upper and lower
    case are alike.  A null text, a null doc_id and texts of fewer words stay
    as they are, and so does every text without such a passage.  Repetition
    within one document is left alone.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "passages")
    if added in docs.columns:
        raise ValueError(f"docs already has a column named {added}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    find_chains(texts.where("doc_id IS NOT NULL"), folder, least_words).write.parquet(f"{folder}/chains")
    chains = spark.read.parquet(f"{folder}/chains")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of the source around each chain."""
        for whole in batches:
            for batch in parts(whole, "text"):
                offsets, raw = text_bytes(batch.column("text"))
                starts, ends, first = words(offsets, raw)
                ys = [y.as_py() for y in batch.column("ys")]
                low = [max(0, y[0] - MARGIN) for y in ys]
                high = [min(b - a, y[-1] + SEED + MARGIN) for y, a, b in zip(ys, first[:-1], first[1:])]
                found = [raw[starts[a + i] : ends[a + j - 1]].tobytes() for a, i, j in zip(first[:-1], low, high)]
                moved = pa.array([[v - i for v in y] for y, i in zip(ys, low)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("xs"), moved, pa.array(found, pa.binary()).cast(pa.string())], ["doc", "xs", "ys", "other"])

    sources = chains.join(texts.withColumnRenamed("doc_id", "source"), "source").select("doc", "xs", "ys", "text")
    asked = sources.mapInArrow(take, "doc long, xs array<int>, ys array<int>, other string")
    # A document has fewer chains than seeds, so the list is no longer than its text allows.
    asked = asked.groupBy("doc").agg(F.collect_list(F.struct("xs", "ys", "other")).alias("chains"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text", 2 << 20):
                new, removed = [], []
                hashes, first, starts, ends = _word_hashes(batch.column("text"))
                lists = batch.column("chains")
                chains, of_row = lists.flatten(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
                other, at, _, _ = _word_hashes(chains.field("other"))
                every_xs, every_ys = chains.field("xs").to_pylist(), chains.field("ys").to_pylist()
                for i in range(batch.num_rows):
                    a, b = first[i], first[i + 1]
                    own, spans = hashes[a:b], []
                    for j in range(of_row[i], of_row[i + 1]):
                        xs, ys = every_xs[j], every_ys[j]
                        if xs[-1] + SEED <= len(own) and ys[-1] + SEED <= at[j + 1] - at[j]:
                            spans += align(own, other[at[j] : at[j + 1]], xs, ys)
                    merged = []
                    for s, e in sorted(spans):
                        if merged and s <= merged[-1][1] + 2:
                            merged[-1][1] = max(merged[-1][1], e)
                        else:
                            merged.append([s, e])
                    merged = [(s, e) for s, e in merged if e - s >= least_words]
                    text, keep, done = (batch.column("text")[i].as_py() or "").encode(), [], 0
                    for s, e in merged:
                        keep.append(text[done : starts[a + s]])
                        done = starts[a + e] if e < b - a else len(text)
                    new.append((b"".join(keep) + text[done:]).decode())
                    removed.append([{"start": s, "end": e} for s, e in merged])
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(new, pa.string()), pa.array(removed, kind)], ["doc_id", "old", "new", "removed"])

    touched = texts.join(asked.withColumnRenamed("doc", "doc_id"), "doc_id").select("doc_id", "text", "chains")
    changed = touched.mapInArrow(cut, "doc_id long, old string, new string, removed array<struct<start:int,end:int>>")
    changed = changed.where(F.size("removed") > 0).select("doc_id", F.xxhash64("old").alias("old"), "new", "removed").dropDuplicates(["doc_id", "old"])
    changed.write.parquet(f"{folder}/changed")
    changed = spark.read.parquet(f"{folder}/changed").select(F.col("doc_id").alias("changed_id"), "old", "new", "removed")
    same = (docs["doc_id"].cast("long") == changed["changed_id"]) & (F.xxhash64(docs["text"].cast("string")) == changed["old"])
    text = F.when(changed["changed_id"].isNotNull(), changed["new"]).otherwise(docs["text"]).alias("text")
    removed = [F.coalesce(changed["removed"], F.array()).alias(added)] if added else []
    return docs.join(changed, same, "left").select(*[text if c == "text" else docs[c] for c in docs.columns], *removed)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All stored documents without repeated passages, and what was cut from each."""
    return remove_passages(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "text", F.size("removed").alias("n_removed"), "removed")
