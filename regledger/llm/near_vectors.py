"""Near-duplicate vectors: random hyperplanes find candidates, exact cosines decide.

The signs of a vector's products with random planes form a key; vectors at
a small angle agree in most signs, so they share the key in at least one of
several tables.  Within a bucket all cosines are taken at once in double
precision.  Large buckets are cut into blocks that are compared two by two,
so no task holds a whole bucket, and only sums and a few links leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.llm.components import components, forest
from regledger.session import work_dir


def _keys(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """The key of every vector in every table."""
    normal = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * planes))
    signs = (vectors @ normal > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes))


def _usable(column: str):
    """Not null, not zero, and every component a finite number."""
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return x.isNotNull() & F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def link_vectors(vectors: DataFrame, least: float = 0.98, missed: float = 2e-5, block: int = 1024) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id.

    Two vectors link if their labels are equal and not null and their cosine
    is ``least`` or more.  n_links counts the linked other rows;
    component_id is the smallest vec_id reachable.  Vectors that are null,
    zero, or hold null or non-finite components, and vectors of different
    length, do not link.  Equal vectors are compared once.

    A share of ``missed`` is the chance that a pair just at ``least`` meets in
    no table; for closer pairs it is far smaller.  There are as many planes as
    keep buckets at some tens of vectors, and as many tables as that takes.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "near-vectors")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), "label")
    classes = rows.where(F.col("label").isNotNull() & _usable("v")).groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    planes = max(4, round(math.log2(largest / 32)))
    agree = (1 - math.acos(least) / math.pi) ** planes
    tables = math.ceil(math.log(missed) / math.log(1 - agree))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v")
            size = np.diff(v.offsets.to_numpy())
            flat, at = v.flatten().to_numpy(), np.cumsum(size) - size
            for d in np.unique(size):
                mine = np.flatnonzero(size == d)
                key = _keys(flat[at[mine][:, None] + np.arange(d)], tables, planes)
                lists = pa.ListArray.from_arrays(np.arange(len(mine) + 1, dtype=np.int32) * tables, pa.array(key.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(mine)) for c in batch.columns), lists], ["label", "v", "id", "n", "keys"])

    kinds = {c: classes.schema[c].dataType.simpleString() for c in ("label", "id")}
    keyed = classes.mapInArrow(keys, f"label {kinds['label']}, v array<double>, id {kinds['id']}, n long, keys array<int>")
    keyed.write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")

    bucket = ["label", "size", "t", "key"]
    entries = keyed.select("*", F.size("v").alias("size"), F.posexplode("keys").alias("t", "key"))
    crowded = entries.groupBy(bucket).agg(F.count("*").alias("m")).where("m > 1")
    # Block i of a bucket meets every block, itself included.
    shared = entries.join(crowded, bucket).withColumn("blocks", F.ceil(F.col("m") / block).cast("int"))
    own = shared.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = met.select(*bucket, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "n", "v", "keys")

    def compare(group: pa.Table) -> pa.Table:
        t, i, j = (group.column(c)[0].as_py() for c in ("t", "i", "j"))
        own, ids, n = (group.column(c).to_numpy() for c in ("own", "id", "n"))
        v = np.array(group.column("v").combine_chunks().flatten()).reshape(len(ids), -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        v = v / np.sqrt((v * v).sum(axis=1, keepdims=True))
        key = np.array(group.column("keys").combine_chunks().flatten()).reshape(len(ids), -1)[:, :t]
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links, a, b = np.zeros(len(ids), np.int64), [], []
        for some in np.array_split(left, -(-len(left) // 256) or 1):
            x, y = np.nonzero(v[some] @ v[right].T >= least)
            x, y = some[x], right[y]
            use = (x < y) if i == j else np.ones(len(x), bool)
            x, y = x[use], y[use]
            first = ~(key[x] == key[y]).any(axis=1)  # else an earlier table has counted the pair
            x, y = x[first], y[first]
            np.add.at(links, x, n[y])
            np.add.at(links, y, n[x])
            a.append(x), b.append(y)
        nodes, roots = forest(np.concatenate(a), np.concatenate(b))
        return pa.table({"id": ids[nodes], "root": ids[roots], "links": links[nodes]})

    found = placed.groupBy(*bucket, "i", "j").applyInArrow(compare, f"id {kinds['id']}, root {kinds['id']}, links long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = classes.join(counts, "id", "left").join(reached, "id", "left")
    known = known.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(F.col("label").isNull() | ~_usable("v")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where(F.col("label").isNotNull() & _usable("v")).join(known, ["label", "v"]).select("vec_id", "n_links", "component_id")
    return linked.union(alone)


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Link all stored vectors; of each component the vector with the smallest id is kept."""
    found = link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
