"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regledger.session import work_dir


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a, b) and the smallest node that each reaches, for links held by one task."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def components(links: DataFrame, in_task: int = 500_000) -> DataFrame:
    """(id, component) of every node in ``links`` (a, b): the smallest id that it reaches.

    First every task replaces up to ``in_task`` links by stars around the
    smallest nodes that they connect.  If one task had them all, that is the
    answer.  Else nodes send their neighbours to the smallest one they know,
    first the larger neighbours, then all smaller ones, until every component
    is a star.  A node's neighbours are never gathered: their minimum is an
    aggregate, and joins on a node with many links can be split.  Each round
    is written to the shared work folder and read back.  Links with a null
    end and links of a node to itself are ignored.
    """
    spark, folder = links.sparkSession, work_dir(links.sparkSession, "components")
    links.where("a <> b").select("a", "b").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches if b.num_rows]
        if ends:
            nodes, roots = forest(*map(np.concatenate, zip(*ends)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["a", "b"])

    kind = links.schema["a"].dataType.simpleString()
    tasks = -(-links.count() // in_task) or 1
    edges = links.repartition(tasks).mapInArrow(stars, f"a {kind}, b {kind}")
    if tasks == 1:
        edges.write.parquet(f"{folder}/stars")
        return spark.read.parquet(f"{folder}/stars").toDF("id", "component")

    def stored(df: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{n}")
        df = spark.read.parquet(f"{folder}/{n}")
        # The sum of hashes tells whether a round has changed any link.
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, seen = stored(edges.where("a <> b").distinct(), 0)
    n = 0
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        n += 1
        edges, _ = stored(larger.where("a <> b").distinct(), n)
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        n += 1
        edges, now = stored(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), n)
        if now == seen:
            break
        seen = now
    centres = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres)
