"""Snapshot differencing: which keys left, arrived or changed.

Keys match exactly (case and spaces count) and NULL never matches, so every
difference is an anti- or semi-join on the key, or an aggregate grouped by
it.  Aggregates combine map-side before the shuffle, which keeps a key that
holds a large share of all rows from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regledger.schema import KEY, OPEN_DATE, SNAPSHOT_COLUMNS


def is_open() -> F.Column:
    return F.col("effective_to_dt") == F.lit(OPEN_DATE)


def is_closed() -> F.Column:
    """Every version that is not open, one without an end date included."""
    return F.col("effective_to_dt").isNull() | (F.col("effective_to_dt") != F.lit(OPEN_DATE))


def open_versions(history: DataFrame, active_only: bool = False) -> DataFrame:
    """History rows still open (ending 5999-12-31); optionally only flag-1 rows."""
    cond = is_open()
    if active_only:
        cond = cond & (F.col("is_active_flg") == 1)
    return history.where(cond)


def snapshot_keys(snapshot: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct non-NULL keys of a frame (combined map-side)."""
    return snapshot.select(key).where(F.col(key).isNotNull()).distinct()


def removed_keys(history: DataFrame, snapshot: DataFrame, key: str = KEY) -> DataFrame:
    """Keys of open history rows (any flag) missing from the snapshot, one per row.

    A NULL-key open row matches nothing and yields a NULL pk.
    """
    return open_versions(history).select(key).join(snapshot_keys(snapshot, key), key, "left_anti").select(
        F.col(key).alias("pk")
    )


def new_keys(history: DataFrame, snapshot: DataFrame, key: str = KEY) -> DataFrame:
    """Snapshot keys found in no history row, open or closed; one per snapshot row."""
    return (
        snapshot.select(key)
        .where(F.col(key).isNotNull())
        .join(snapshot_keys(history, key), key, "left_anti")
        .select(F.col(key).alias("pk"))
    )


def rows_for_keys(snapshot: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Snapshot rows for a key list; n rows and m list entries give n*m rows.

    The list is reduced to a count per key first, so a key repeated on both
    sides meets a single row in the join.
    """
    counted = keys.where(F.col("pk").isNotNull()).groupBy(F.col("pk").alias(key)).agg(F.count(F.lit(1)).alias("_times"))
    return repeat_rows(snapshot.join(counted, key), "_times").select(*snapshot.columns)


def repeat_rows(df: DataFrame, times: str, step: int = 1000) -> DataFrame:
    """Every row as often as its column ``times`` (1 or more) says.

    Rows are repeated in steps, so none ever carries an array longer than
    ``step`` or its number of steps.
    """
    steps = df.withColumn("_step", F.explode(F.expr(f"sequence(0L, ({times} - 1) div {step})")))
    left = F.least(F.lit(step), F.col(times) - F.col("_step") * step).cast("int")
    return steps.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), left))).drop("_step", "_copy")


def versions_for_keys(history: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Open, active history rows whose key is listed, each once."""
    listed = keys.select(F.col("pk").alias(key))
    return open_versions(history, active_only=True).join(listed, key, "left_semi").select(*history.columns)


def row_struct(cols: list[str] = SNAPSHOT_COLUMNS) -> F.Column:
    return F.struct(*[F.col(c) for c in cols])


def changed_keys(history: DataFrame, snapshot: DataFrame, key: str = KEY) -> DataFrame:
    """Non-NULL keys with more than one distinct nine-column row among the
    snapshot rows and the open history rows (any flag); NULL equals NULL.

    Distinctness is decided by comparing the smallest and largest row of the
    key, so the aggregate combines map-side.
    """
    rows = open_versions(history).select(key, row_struct().alias("r")).unionByName(
        snapshot.select(key, row_struct().alias("r"))
    )
    stats = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("r").alias("mn"), F.max("r").alias("mx"))
    return stats.where(~F.col("mn").eqNullSafe(F.col("mx"))).select(F.col(key).alias("pk"))


def union_distinct(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Set union of open history rows and snapshot rows over the nine columns."""
    return open_versions(history).select(*SNAPSHOT_COLUMNS).unionByName(snapshot.select(*SNAPSHOT_COLUMNS)).distinct()


def row_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Number of rows of each named table, NULLs and repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_nm"), "n") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def returned_entities(history: DataFrame, snapshot: DataFrame, key: str = KEY) -> DataFrame:
    """Keys in the snapshot that have history rows but no open one.

    The reference merge leaves these closed; ``last_to_dt`` is the end of
    their latest version.
    """
    per_key = (
        history.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("effective_to_dt").alias("last_to_dt"), F.max(is_open().cast("int")).alias("any_open"))
        .where(F.col("any_open") == 0)
    )
    return per_key.join(snapshot_keys(snapshot, key), key, "left_semi").select(key, "last_to_dt")


def snapshot_diff(snapshots: DataFrame, key: str = KEY, date_col: str = "report_dt") -> DataFrame:
    """Classify keys as removed, added or changed between consecutive dumps.

    ``snapshots`` holds all dumps, told apart by ``date_col``.  A key is
    changed when its sets of distinct nine-column rows differ between the two
    dumps.  Unchanged keys give no row.

    Each distinct row is shuffled once, with the set of dumps that hold it;
    a row that never changes is a single one from there on.
    """
    dumps = snapshots.agg(F.sort_array(F.collect_set(date_col))).scalar()
    rows = (
        snapshots.where(F.col(key).isNotNull())
        .groupBy(key, row_struct().alias("r"))
        .agg(F.collect_set(date_col).alias("held"))
        .select(key, "held", dumps.alias("dumps"))
    )
    step = lambda d, i: F.struct(
        d.alias("dt"),
        (i > 0).alias("follows"),
        F.coalesce(F.array_contains("held", F.get("dumps", i - 1)), F.lit(False)).alias("p"),
        F.array_contains("held", d).alias("c"),
    )
    steps = F.filter(F.transform("dumps", step), lambda s: s["follows"] & (s["p"] | s["c"]))
    per_key = (
        rows.select(key, F.explode(steps).alias("s"))
        .groupBy(F.col("s.dt").alias(date_col), key)
        .agg(F.bool_or("s.p").alias("any_prev"), F.bool_or("s.c").alias("any_cur"), F.bool_and(F.expr("s.p AND s.c")).alias("all_both"))
    )
    change = (
        F.when(~F.col("any_cur"), F.lit("removed"))
        .when(~F.col("any_prev"), F.lit("added"))
        .when(~F.col("all_both"), F.lit("changed"))
    )
    return per_key.select(date_col, key, change.alias("change")).where(F.col("change").isNotNull())
