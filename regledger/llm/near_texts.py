"""Near-duplicate texts: an exact Jaccard join on word shingles.

A text is its set of five-word shingles.  Equal sets are one node.  For the
others, an index of shingles must let every similar pair meet:

* Shingles with a hash in the lowest 40 % are counted.  Those found in few
  sets are *rare*, all others *frequent*.  Put rare shingles first: two sets
  with a similarity of 0.8 share one of the first n/5 + 1 or so, the prefix.
  If that is a rare one, a single shingle leads from one set to the other.
* If not, both prefixes reach into the frequent shingles.  Those sets split
  their shingles into classes by hash, one class more than the pair can
  differ in, so some class is the same in both.  The combination of all
  shingles in a class is then the key that they share.

Hot shingles, such as those of a line found on every page, thus never bring
dissimilar texts together.  Pairs that can't reach 0.8 by their counts are
dropped, and the rest are compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm.arrays import hash_words, lower_ascii, mix, parts, shingles, text_bytes, words
from regledger.llm.components import components, forest
from regledger.session import work_dir

WORDS = 5
COUNTED = np.uint64(int(0.4 * 2**64))
BUCKET = 200_000  # shingles in a bucket of the index
_U = np.uint64


def text_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every row, one after another, and each row's first index."""
    offsets, raw = text_bytes(column)
    starts, ends, first = words(offsets, raw)
    hashes, at = shingles(hash_words(lower_ascii(raw), starts, ends), first, WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(x) for x in sets], dtype=np.int64)])


def set_keys(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit key of every set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets))])
    return mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def needed(n):
    """Shingles that two sets with ``n`` elements in all share at a similarity of 0.8: 4/9 of them."""
    return F.ceil(n * 4 / 9).cast("long")


def _index(docs: DataFrame, buckets: int, rare: int) -> DataFrame:
    """Counted shingles with the keys of their sets, packed by bucket: one row for each bucket and batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text", 16 << 20):
                sets, at = text_sets(batch.column("text"))
                keys = np.repeat(set_keys(sets, at), np.diff(at))
                low = sets < COUNTED
                order = np.lexsort((keys[low], sets[low]))
                token, key = sets[low][order], keys[low][order]
                new = np.ones(len(token), bool)
                new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
                token, key = token[new], key[new]
                # A shingle that is frequent within the batch already: a few entries
                # tell the reader so, the rest only count for their sets.
                start = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.zeros(0, np.int64)
                place = np.arange(len(token)) - np.repeat(start, np.diff(np.append(start, len(token))))
                over, n = np.unique(key[place > rare], return_counts=True)
                token, key = token[place <= rare], key[place <= rare]
                bucket, over_bucket = (token // _U(int(COUNTED) // buckets + 1)).astype(np.int64), over % buckets
                order = np.argsort(over_bucket, kind="stable")
                over, n, over_bucket = over[order], n[order], over_bucket[order]
                ids = np.arange(buckets + 1)
                cut, over_cut = np.searchsorted(bucket, ids), np.searchsorted(over_bucket, ids)
                pack = lambda x, c: pa.Array.from_buffers(pa.binary(), buckets, [None, pa.py_buffer((c * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))])
                out = [pa.array(ids[:-1]), pack(token, cut), pack(key, cut), pack(over, over_cut), pack(n, over_cut)]
                some = pa.array((np.diff(cut) > 0) | (np.diff(over_cut) > 0))
                yield pa.RecordBatch.from_arrays(out, ["bucket", "token", "set", "over", "n"]).filter(some)

    return docs.mapInArrow(run, "bucket long, token binary, set binary, over binary, n binary")


def _meet(group: pa.Table, rare: int) -> pa.Table:
    """Of one bucket: pairs of sets (a, b) with the number of rare shingles they share, and (a, null) with a set's frequent ones."""
    column = lambda c, kind: np.frombuffer(b"".join(x.as_py() for x in group.column(c)), kind)
    token, key = column("token", "<u8"), column("set", "<i8")
    order = np.lexsort((key, token))
    token, key = token[order], key[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
    token, key = token[new], key[new]
    start = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.zeros(0, np.int64)
    size = np.diff(np.append(start, len(token)))
    pairs = [np.zeros((0, 2), np.int64)]
    for n in range(2, rare + 1):
        sets = key[start[size == n][:, None] + np.arange(n)]
        pairs += [sets[:, [i, j]] for i in range(n) for j in range(i + 1, n)]
    pairs = np.concatenate(pairs)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))) if len(pairs) else np.zeros(0, np.int64)
    shared = np.diff(np.append(first, len(pairs)))
    frequent = np.concatenate([key[np.repeat(size > rare, size)], np.repeat(column("over", "<i8"), column("n", "<i8"))])
    over, n = np.unique(frequent, return_counts=True)
    a = pa.array(np.concatenate([pairs[first, 0], over]))
    b = pa.concat_arrays([pa.array(pairs[first, 1]), pa.nulls(len(over), pa.int64())])
    return pa.table({"a": a, "b": b, "n": np.concatenate([shared, n]).astype(np.int64)})


def _classes(n: int) -> tuple[int, int]:
    """Bounds of the size class of a set and of the next: similar sets are in the same class or in neighbours."""
    low, high = 1, 2
    while n >= high:
        low, high = high, high * 5 // 4 + 1
    return low, high


def _combinations(sets: DataFrame, most_classes: int | None = None) -> DataFrame:
    """(combination, set, part) for the classes of shingles of every set, or only for its first few."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n, packed, part_of in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(packed, "<u8")
                low, high = _classes(n)
                below = next((x for x in range(low * 4 // 5 - 2, low) if x > 0 and _classes(x)[1] == low), None)
                found = []
                # With the sets of its own size class and the next, and with those of the class below.
                for least, most in ((low, high * 5 // 4), *(((below, high - 1),) if below else ())):
                    middle = _classes(least)[1] - 1
                    differ = (middle + most) // 9
                    count = differ + differ // 10 + 2
                    part = (mix(tokens ^ _U(least)) % _U(count)).astype(np.int64)
                    total = np.zeros(count, np.uint64)
                    np.add.at(total, part, mix(tokens + _U(1)))
                    some = np.bincount(part, minlength=count) > 0
                    # Empty classes count only where the others might all differ.
                    use = np.flatnonzero(some if some.sum() > differ else np.ones(count, bool))[:most_classes]
                    found.append(mix(total[use] + mix(use.astype(np.uint64) + _U(least << 20))))
                found = np.concatenate(found).view(np.int64)
                same = [pa.repeat(pa.scalar(x, pa.int64()), len(found)) for x in (key, part_of)]
                yield pa.RecordBatch.from_arrays([pa.array(found), *same], ["combination", "set", "part"])

    return sets.select("set", "n", "shingles", "part").mapInArrow(run, "combination long, set long, part long")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared``, the size of the intersection, and the sizes ``na`` and ``nb`` to pairs (a, b)."""
    left = sets.select(F.col("set").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("sa"), batch.column("sb"))
            shared = [len(np.intersect1d(np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8"), assume_unique=True)) for x, y in both]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(shared, pa.int64())], ["a", "b", "na", "nb", "shared"])

    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "na", "nb", "sa", "sb")
    return rows.select("a", "b", "na", "nb", "sa", "sb").mapInArrow(run, "a long, b long, na long, nb long, shared long")


SIMILAR = "100 * shared >= 80 * (na + nb - shared)"


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every set on the left with every set on the right."""
    token, code, n = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    keep = np.cumsum(n > 1) - 1  # a shingle found once is shared by none
    code = np.where(n[code] > 1, keep[code], -1)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(code, kind="stable")
    row, code, out = row[order], code[order], np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(keep[-1]) + 1, 2048):
        some = slice(*np.searchsorted(code, [low, low + 2048]))
        has = np.zeros((len(left) + len(right), 2048), np.float32)
        has[row[some], code[some] - low] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out


def _all_links(group: pa.Table) -> pa.Table:
    """Links that connect all similar sets of two blocks, or of one."""
    i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
    keys, own = group.column("set").to_numpy(), group.column("own").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), "<u8") for x in group.column("shingles")]
    left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
    if not len(left) or not len(right):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    size = np.array([len(x) for x in sets])
    shared = _shared([sets[x] for x in left], [sets[x] for x in right]).astype(np.int64)
    a, b = np.nonzero(100 * shared >= 80 * (size[left][:, None] + size[right][None, :] - shared))
    nodes, roots = forest(keys[left[a]], keys[right[b]])
    return pa.table({"a": nodes, "b": roots})


def _link_frequent(sets: DataFrame, folder: str, block: int) -> DataFrame:
    """Links (a, b) that connect all similar sets among those of mostly frequent shingles."""
    spark = sets.sparkSession
    # Near copies agree in most classes.  A few are enough to link them to the first set with the same
    # combination; sets that are linked already form a part, and what they share tells nothing new.
    _combinations(sets.withColumn("part", F.col("set")), 3).distinct().write.parquet(f"{folder}/few")
    few = spark.read.parquet(f"{folder}/few")
    first = few.groupBy("combination").agg(F.min("set").alias("a"), F.count("*").alias("m")).where("m > 1")
    likely = few.join(first, "combination").select("a", F.col("set").alias("b")).where("a <> b").distinct()
    _compare(likely, sets).where(SIMILAR).select("a", "b").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    part = F.coalesce("component", "set").alias("part")
    _combinations(sets.join(components(near).withColumnRenamed("id", "set"), "set", "left").select(*sets.columns, part)).distinct().write.parquet(f"{folder}/combinations")
    groups = spark.read.parquet(f"{folder}/combinations")
    # Only combinations found in several parts can lead to further links.
    between = groups.groupBy("combination").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("combination")
    groups.join(between, "combination", "left_semi").select("combination", "set").write.parquet(f"{folder}/groups-0")
    groups, links = spark.read.parquet(f"{folder}/groups-0"), [near]
    for n in range(3):
        # Sets that share a combination, directly or through others, are a family.
        first = groups.groupBy("combination").agg(F.min("set").alias("first"), F.count("*").alias("m")).where("m > 1").drop("m")
        groups.join(first, "combination").where("set <> first").write.parquet(f"{folder}/members-{n}")
        members = spark.read.parquet(f"{folder}/members-{n}")
        family = components(members.select(F.col("first").alias("a"), F.col("set").alias("b"))).select(F.col("id").alias("set"), F.col("component").alias("family"))
        family = family.join(sets.select("set", "n"), "set")
        size = family.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("n") / (500 * block))).cast("int").alias("blocks"))
        family.join(size, "family").select("set", "family", "blocks").write.parquet(f"{folder}/families-{n}")
        family = spark.read.parquet(f"{folder}/families-{n}")
        large = family.where("blocks > 1")
        last = n == 2 or large.isEmpty()
        own = (family if last else family.where("blocks = 1")).withColumn("own", F.pmod("set", "blocks").cast("int"))
        met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        placed = met.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set").join(sets.select("set", "shingles"), "set")
        links.append(placed.groupBy("family", "i", "j").applyInArrow(_all_links, "a long, b long"))
        if last:
            break
        # Large families are mostly copies with small changes.  Compare each set with
        # the first of its group.  1 - similarity is a metric, so a set within 0.2 of
        # the first one can be similar to a set beyond that only if their distances
        # from it differ by 0.2 at most: all others of the near ones are done.
        members = members.join(large.select("set"), "set", "left_semi")
        compared = _compare(members.select(F.col("first").alias("a"), F.col("set").alias("b")).distinct(), sets)
        compared.write.parquet(f"{folder}/compared-{n}")
        compared = spark.read.parquet(f"{folder}/compared-{n}").withColumn("near", F.expr(SIMILAR)).withColumn("far", 1 - F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
        links.append(compared.where("near").select("a", "b"))
        seen = members.join(compared.select(F.col("a").alias("first"), F.col("b").alias("set"), "near", "far"), ["first", "set"])
        border = seen.where("NOT near").groupBy("combination").agg(F.min("far").alias("border"))
        seen.join(border, "combination").where("NOT near OR far >= border - 0.2 - 1e-9").select("combination", "set").write.parquet(f"{folder}/groups-{n + 1}")
        groups = spark.read.parquet(f"{folder}/groups-{n + 1}")
    return reduce(DataFrame.union, links)


def link_texts(docs: DataFrame, rare: int = 20, block: int = 1000) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Words are compared without regard to the case of A-Z.  Two texts link at
    a Jaccard similarity of 0.8 or more of their five-word shingles; a text
    with fewer words has its whole sequence as its only shingle, a null text
    or one without words has none and links with nothing.  component_id is
    the smallest doc_id that links lead to, the own one included; a null
    doc_id stands for no document, so its row has no component.

    A shingle in more than ``rare`` sets is frequent, and up to twice
    ``block`` sets are compared in one task; neither changes the result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-texts")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text"):
                sets, at = text_sets(batch.column("text"))
                low = np.concatenate([[0], np.cumsum(sets < COUNTED)])[at]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (np.diff(at), np.diff(low), set_keys(sets, at)))], ["doc_id", "n", "low", "set"])

    rows.mapInArrow(keys, "doc_id long, n long, low long, set long").write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    nodes = keyed.where("n > 0 AND doc_id IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("low").alias("low"))

    buckets = int((keyed.agg(F.sum("low")).first()[0] or 0) // BUCKET + 1)
    index = _index(rows.where("doc_id IS NOT NULL"), buckets, rare)
    index.groupBy("bucket").applyInArrow(lambda group: _meet(group, rare), "a long, b long, n long").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    frequent = met.where("b IS NULL").groupBy("a").agg(F.sum("n").alias("frequent")).withColumnRenamed("a", "set")
    nodes.join(frequent, "set", "left").withColumn("rare", F.col("low") - F.coalesce("frequent", F.lit(0))).select("set", "doc_id", "n", "rare").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    side = lambda x: nodes.select(F.col("set").alias(x), F.col("n").alias(f"n{x}"), F.col("rare").alias(f"rare{x}"))
    both = met.where("b IS NOT NULL").groupBy("a", "b").agg(F.sum("n").alias("met")).join(side("a"), "a").join(side("b"), "b")
    n = F.col("na") + F.col("nb")
    possible = (5 * F.least("na", "nb") >= 4 * F.greatest("na", "nb")) & (F.col("rarea") + F.col("rareb") - 2 * F.col("met") <= n - 2 * needed(n))
    both.where(possible).select("a", "b").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # Full sets, only of texts that are in a pair or need combinations.
    prefix = F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().withColumn("paired", F.lit(True))
    wanted = nodes.join(wanted, "set", "left").withColumn("mixed", F.col("rare") < prefix).where("paired OR mixed")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, "text"):
                sets, at = text_sets(batch.column("text"))
                packed = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(sets)])
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed, pa.array(set_keys(sets, at))], ["set", "n", "mixed", "shingles", "own"])

    texts = rows.join(wanted.select("doc_id", "set", "n", "mixed"), "doc_id").select("set", "n", "mixed", "text")
    # A repeated doc_id may bring other texts along; each set is wanted once.
    found = texts.mapInArrow(full, "set long, n long, mixed boolean, shingles binary, own long").where("set = own")
    found.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").drop("own").dropDuplicates(["set"])

    links = _compare(pairs, sets).where(SIMILAR).select("a", "b").union(_link_frequent(sets.where("mixed"), folder, block))
    reached = components(links)
    classes = nodes.join(reached.withColumnRenamed("id", "set"), "set", "left").withColumn("root", F.coalesce("component", "set"))
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(smallest, "root").select("set", "component_id")
    linked = keyed.join(classes, "set", "left")
    own = F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def near_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Link all stored documents that are near-duplicates of each other."""
    return link_texts(spark.read.parquet(f"{tables}/documents.parquet"))
