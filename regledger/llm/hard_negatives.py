"""Hard negatives: rows of another label that an anchor finds almost as near as its positives.

Anchors are compared with all rows in blocks.  Within a pair of blocks a
threshold join finds the best rows without working out every product:
components are put in order of their energy, and a row is indexed only under
the leading ones, up to where the norm of all that follow is too small to
reach the threshold.  Products over the indexed components, plus the most
that the rest can add, leave few candidates, which are then worked out.
Thresholds start high and are lowered until every anchor has enough rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regledger.session import work_dir

STEP = 8  # components are indexed in groups of this size


def _norms_from(v: np.ndarray) -> np.ndarray:
    """Norm of the components from each group on, for every row; the last column is 0."""
    squares = np.add.reduceat(v * v, np.arange(0, v.shape[1], STEP), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


def _above(a: np.ndarray, x: np.ndarray, a_rest: np.ndarray, x_rest: np.ndarray, least: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs (row of a, row of x, product) among the allowed ones with a product of at least ``least`` of the row of a."""
    need = (least / np.maximum(a_rest[:, 0], 1e-300)).min()
    # Indexed groups of each row: all up to the one from which the norm can't reach the threshold any more.
    indexed = (x_rest * (1 + 1e-9) >= need).sum(axis=1).clip(max=x_rest.shape[1] - 1)
    order = np.argsort(-indexed, kind="stable")
    held = np.searchsorted(-indexed[order], -np.arange(x_rest.shape[1]), side="left")  # rows with more than g groups
    partial, by_index = np.zeros((len(a), len(x))), x[order]
    for g, n in enumerate(held[:-1]):
        at = slice(g * STEP, (g + 1) * STEP)
        partial[:, :n] += a[:, at] @ by_index[:n, at].T
    most = partial + a_rest[:, indexed[order]] * x_rest[order, indexed[order]] * (1 + 1e-9)
    i, j = np.nonzero((most >= least[:, None]) & allowed[:, order])
    j = order[j]
    product = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", a[i[k : k + 65536]], x[j[k : k + 65536]]) for k in range(0, len(i), 65536))])
    use = product >= least[i]
    return i[use], j[use], product[use]


def best_in_windows(a: np.ndarray, x: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For every row of ``a`` and each of its windows, the ``k`` allowed rows of ``x`` with the highest products from low to high.

    Returns row of a, window, row of x and product; equal products go by ``ids``.
    """
    energy = np.argsort(-(np.abs(a).sum(axis=0) * np.abs(x).sum(axis=0)), kind="stable")
    a, x = a[:, energy], x[:, energy]
    a_rest, x_rest = _norms_from(a), _norms_from(x)
    reach = a_rest[:, 0] * x_rest[:, 0].max(initial=0)
    least = np.maximum(np.minimum(high.max(axis=1), 0.8 * reach), low.min(axis=1))
    todo, out = np.arange(len(a)), []
    while len(todo):
        i, j, product = _above(a[todo], x, a_rest[todo], x_rest, least[todo], allowed[todo])
        order = np.lexsort((ids[j], -product, i))
        i, j, product = i[order], j[order], product[order]
        first = np.searchsorted(i, np.arange(len(todo)))
        full, found = np.ones(len(todo), bool), []
        for w in range(low.shape[1]):
            bottom, top = low[todo, w], high[todo, w]
            above = np.bincount(i[product > top[i]], minlength=len(todo))
            inside = np.bincount(i[(product <= top[i]) & (product >= bottom[i])], minlength=len(todo))
            full &= (inside >= k) | (least[todo] <= bottom) | (bottom > top)
            found.append((first + above, np.minimum(inside, k)))
        for w, (start, n) in enumerate(found):
            n = np.where(full, n, 0)
            at = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
            out.append((todo[i[at]], np.full(len(at), w), j[at], product[at]))
        todo = todo[~full]
        lower = 0.6 * least[todo]
        least[todo] = np.where(lower > 0.05 * reach[todo], np.maximum(lower, low[todo].min(axis=1)), low[todo].min(axis=1))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 4


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)


def window_join(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, rows_in_block: int = 8192, anchors_in_block: int = 16_384) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): for every anchor and window its ``k`` best rows.

    ``anchors`` has vec_id, label, v and the bounds of its windows, ``low`` and
    ``high``, both inclusive; ``rows`` has vec_id, label and v.  Rows of the
    same label or, else, those of all others are compared, never the anchor itself.
    """
    n, m = -(-rows.count() // rows_in_block) or 1, -(-anchors.count() // anchors_in_block) or 1
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    pair = ["size", "i", "j"]
    left = anchors.withColumns({"size": F.size("v"), "i": block(m)}).withColumn("j", every(n))
    right = rows.withColumns({"size": F.size("v"), "j": block(n)}).withColumn("i", every(m))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and others.num_rows:
            ids, others_ids = some.column("vec_id").to_numpy(), others.column("vec_id").to_numpy()
            _, labels = np.unique(np.concatenate([some.column("label").to_numpy(), others.column("label").to_numpy()]), return_inverse=True)
            a, x, low, high = _matrix(some.column("v")), _matrix(others.column("v")), _matrix(some.column("low")), _matrix(some.column("high"))
            for s in range(0, len(a), 256):
                some_ids, own = ids[s : s + 256], labels[: len(a)][s : s + 256]
                allowed = ((own[:, None] == labels[len(a) :]) == same_label) & (some_ids[:, None] != others_ids)
                i, w, j, score = best_in_windows(a[s : s + 256], x, others_ids, allowed, low[s : s + 256], high[s : s + 256], k)
                found.append(pa.table({"anchor_id": some_ids[i], "window": w.astype(np.int32), "vec_id": others_ids[j], "score": score.astype(np.int64)}))
        empty = pa.table({"anchor_id": some.column("vec_id")[:0], "window": pa.array([], pa.int32()), "vec_id": others.column("vec_id")[:0], "score": pa.array([], pa.int64())})
        return pa.concat_tables(found) if found else empty

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = left.groupBy(pair).cogroup(right.groupBy(pair)).applyInArrow(compare, f"anchor_id {kind}, window int, vec_id {kind}, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Positives of every anchor in ``vectors`` (vec_id, embedding, label), and hard negatives for each of them.

    Components are multiplied by ``scale`` and rounded down; the score of a
    row is its product with the anchor, and equal scores go by vec_id.  An
    anchor's positives are the best other rows of its label.  The negatives
    of a positive are the best rows of other labels with ``low`` to ``high``
    hundredths of its score.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without a label or vector, or with null or non-finite components,
    take no part, nor do vectors without components; only vectors of one
    length are compared.  Of rows that share a vec_id, one counts, that with
    the smallest label and vector.  Scores are exact up to 2**53.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard-negatives")
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & finite)
    rows = rows.select("vec_id", "label", F.transform(x, lambda c: F.floor(scale * c).cast("double")).alias("v"))
    rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.label", "row.v").write.parquet(f"{folder}/rows")
    # Read twice, so that Spark tells the columns of both apart.
    rows, anchors = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/rows").where(anchor)

    everything = [F.array(F.lit(float(b))).alias(name) for name, b in (("low", "-inf"), ("high", "inf"))]
    found = window_join(anchors.select("*", *everything), rows, positives, same_label=True)
    found.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")

    # Missing places get a window that holds nothing, so that all anchors have the same number.
    bounds = found.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    places = F.sequence(F.lit(1), F.lit(positives))
    bound = lambda share, how, none: F.transform(places, lambda p: F.coalesce(how(F.try_element_at("scores", p) * share / 100).cast("double"), F.lit(float(none))))
    windows = bounds.select(F.col("anchor_id").alias("vec_id"), bound(low, F.ceil, "inf").alias("low"), bound(high, F.floor, "-inf").alias("high"))
    found_too = window_join(anchors.join(windows, "vec_id"), rows, negatives, same_label=False)
    pairs = found_too.withColumn("place", F.col("window") + 1).join(found, ["anchor_id", "place"])
    return pairs.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
