"""Merge several full snapshots into a version history at once.

The versions are those of merging the snapshots one by one (see
:mod:`regledger.operators.history`), but the rows are compared in one pass:

1. :func:`different_rows` counts every different row in each snapshot and
   among the open versions.  A row that stays the same from dump to dump is
   a single one from there on.
2. :func:`version_lives` goes through the loads key by key, with nothing but
   the smallest and largest row number of each snapshot at hand, and finds
   the load that opened each version and the one that closed it.
3. :func:`merged_load` picks the versions that one load touched or kept open,
   as :func:`~regledger.operators.history.merge_tagged` would give them.  It
   only reads rows, without a shuffle.

Both steps before it have to be stored, as all loads read them.  A key that
holds a large share of all rows is aggregated before it is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regledger.functions.dates import previous_day
from regledger.operators.diff import is_open, repeat_rows
from regledger.operators.history import ADDED, CHANGED, OPEN_KEPT, REMOVED, RETURNED, SUPERSEDED, TAG
from regledger.schema import HISTORY_COLUMNS, KEY, OPEN_DATE, SNAPSHOT_COLUMNS


def different_rows(history: DataFrame, snapshots: DataFrame, days: list[_dt.date], key: str = KEY) -> DataFrame:
    """Every different row with a key of the open versions and of the snapshots (told apart by report_dt).

    Columns: the nine fields; n0, n1, ..., how often the snapshot of each of
    ``days`` holds the row; active and inactive, how many open versions do;
    row_no, a number of its own.
    """
    active = F.coalesce(F.col("is_active_flg") == 1, F.lit(False)).alias("active")
    rows = (
        history.where(is_open())
        .select(*SNAPSHOT_COLUMNS, active)
        .unionByName(snapshots.select(*SNAPSHOT_COLUMNS, "report_dt"), allowMissingColumns=True)
    )
    counts = [F.count_if(F.col("report_dt") == F.lit(d)).alias(f"n{i}") for i, d in enumerate(days)]
    open_rows = [F.count_if("active").alias("active"), F.count_if(~F.col("active")).alias("inactive")]
    counted = rows.where(F.col(key).isNotNull()).groupBy(*SNAPSHOT_COLUMNS).agg(*counts, *open_rows)
    return counted.withColumn("row_no", F.monotonically_increasing_id())


def _key_events(different: DataFrame, gone: DataFrame, n_loads: int, key: str, reopen_returning: bool, hold_conflicts: bool) -> DataFrame:
    """The keys that a load opens or closes versions of: the key, ``opens`` and ``closes`` (load number i and tag, in order)."""

    def ends(name: str, held: Column) -> list[Column]:
        number = F.when(held, F.col("row_no"))
        return [F.min(number).alias(f"{name}_lo"), F.max(number).alias(f"{name}_hi")]

    closed = gone.where(F.col(key).isNotNull()).select(key, F.lit(True).alias("closed"))
    keys = (
        different.drop(*[c for c in SNAPSHOT_COLUMNS if c != key])
        .unionByName(closed, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            *[c for i in range(n_loads) for c in ends(f"n{i}", F.col(f"n{i}") > 0)],
            *ends("open", (F.col("active") > 0) | (F.col("inactive") > 0)),
            *ends("inactive", F.col("inactive") > 0),
            F.count("row_no").alias("n_rows"),
            F.max("closed").alias("closed"),
        )
        .where("n_rows > 0")
    )

    def merge(state: Column, load: Column) -> Column:
        differs = F.least(load["lo"], state["lo"]) != F.greatest(load["hi"], state["hi"])
        tag = (
            F.when(load["lo"].isNull(), F.lit(REMOVED))
            .when(F.lit(hold_conflicts) & (load["lo"] != load["hi"]), F.lit(OPEN_KEPT))
            .when(differs, F.lit(CHANGED))
            .when(~state["known"], F.lit(ADDED))
            .when(F.lit(reopen_returning) & state["lo"].isNull(), F.lit(RETURNED))
            .otherwise(F.lit(OPEN_KEPT))
        )

        def after(tag: Column) -> Column:
            opens, closes = tag >= CHANGED, (tag == REMOVED) | (tag == CHANGED)
            event = F.array(F.struct(load["i"].alias("i"), tag.alias("tag")))
            # an open version marked as superseded (only an import has any) stays open whatever comes
            kept = lambda end: F.when(closes, F.col(f"inactive_{end}")).otherwise(state[end])
            changed = F.struct(
                F.least(F.when(opens, load["lo"]), kept("lo")).alias("lo"),
                F.greatest(F.when(opens, load["hi"]), kept("hi")).alias("hi"),
                (state["known"] | opens).alias("known"),
                F.when(opens, F.concat(state["opens"], event)).otherwise(state["opens"]).alias("opens"),
                F.when(closes, F.concat(state["closes"], event)).otherwise(state["closes"]).alias("closes"),
            )
            return F.when(tag == OPEN_KEPT, state).otherwise(changed)

        return F.get(F.transform(F.array(tag), after), 0)  # so that the tag is worked out once

    loads = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"n{i}_lo").alias("lo"), F.col(f"n{i}_hi").alias("hi")) for i in range(n_loads)])
    none = F.array().cast("array<struct<i:int,tag:int>>")
    start = F.struct(
        F.col("open_lo").alias("lo"),
        F.col("open_hi").alias("hi"),
        (F.col("closed").isNotNull() | F.col("open_lo").isNotNull()).alias("known"),
        none.alias("opens"),
        none.alias("closes"),
    )
    listed = F.lit(True)
    for i in range(n_loads):
        listed = listed & F.col(f"n{i}_lo").isNotNull()
    same = (F.col("n_rows") == 1) & F.col("open_lo").isNotNull() & listed  # most keys: one row, open and in every snapshot
    events = keys.where(~same).select(key, F.aggregate(loads, start, merge).alias("e"))
    return events.select(key, "e.opens", "e.closes")


def version_lives(
    history: DataFrame,
    different: DataFrame,
    gone: DataFrame,
    days: list[_dt.date],
    key: str = KEY,
    reopen_returning: bool = False,
    hold_conflicts: bool = False,
) -> DataFrame:
    """Every version that is open before or after one of the loads of ``days``, as it was opened.

    Next to the history columns: ``opened`` and ``closed``, the numbers of
    the loads (from 0) that did so (-1: open before; NULL: still open), the
    tags ``opened_tag`` and ``closed_tag``, and ``missing``, the loads without the
    key of a version that they can't close.  New versions have no id yet, but
    a number of their own, ``new_no``.

    ``different`` is the stored result of :func:`different_rows`.  ``gone``
    are closed versions that include all keys without an open one.  With
    ``hold_conflicts`` a snapshot counts equal rows once, and a key with several
    different rows in it stays as it was.
    """
    events = _key_events(different, gone, len(days), key, reopen_returning, hold_conflicts)
    columns = [*HISTORY_COLUMNS, "opened", "closed", "opened_tag", "closed_tag", "missing", "new_no"]
    nothing = F.lit(None).cast("int")

    def closing(first: Column) -> list[Column]:
        superseded = F.when(first["tag"] == CHANGED, F.lit(SUPERSEDED)).otherwise(first["tag"])
        return [first["i"].alias("closed"), superseded.alias("closed_tag")]

    before = history.where(is_open()).select(*HISTORY_COLUMNS, F.lit(-1).alias("opened"), nothing.alias("opened_tag"))
    can_close = F.coalesce(F.col("is_active_flg") == 1, F.lit(False))
    removed = F.transform(F.filter("closes", lambda c: c["tag"] == REMOVED), lambda c: c["i"])
    old = before.where(F.col(key).isNotNull()).join(events.select(key, "closes"), key, "left").select(
        *before.columns, *closing(F.when(can_close, F.get("closes", 0))), F.when(~can_close, removed).alias("missing"), F.lit(None).cast("bigint").alias("new_no")
    )
    every = F.array(*[F.lit(i) for i in range(len(days))])
    nameless = before.where(F.col(key).isNull()).select(
        "*", nothing.alias("closed"), nothing.alias("closed_tag"), every.alias("missing"), F.lit(None).cast("bigint").alias("new_no")
    )

    counts = F.array(*[F.col(f"n{i}") for i in range(len(days))])
    # a new key's row is added once per snapshot row of the key, which are all equal
    n = F.lit(1).cast("bigint") if hold_conflicts else F.col("n")
    born = (
        different.join(events, key)
        .select(*SNAPSHOT_COLUMNS, "closes", counts.alias("counts"), F.explode("opens").alias("o"))
        .select("*", F.col("o.i").alias("opened"), F.col("o.tag").alias("opened_tag"), F.get("counts", F.col("o.i")).alias("n"))
        .where("n > 0")
        .withColumn("times", F.when(F.col("opened_tag") == ADDED, n * n).otherwise(n))
        .withColumn("first", F.get(F.filter("closes", lambda c: c["i"] > F.col("opened")), 0))
        .select("*", *closing(F.col("first")))
    )
    day = F.get(F.array(*[F.lit(d) for d in days]), F.col("opened"))
    new = repeat_rows(born, "times").select(
        F.lit(None).cast("bigint").alias("id"),
        *SNAPSHOT_COLUMNS,
        F.when(F.col("opened_tag") == ADDED, F.col("msp_adding_dt")).otherwise(day).alias("effective_from_dt"),
        F.lit(OPEN_DATE).alias("effective_to_dt"),
        F.lit(1).cast("smallint").alias("is_active_flg"),
        F.lit(None).cast("timestamp_ntz").alias("processed_dttm"),
        "opened",
        "closed",
        "opened_tag",
        "closed_tag",
        F.lit(None).cast("array<int>").alias("missing"),
        F.monotonically_increasing_id().alias("new_no"),
    )
    return old.select(*columns).unionByName(nameless.select(*columns)).unionByName(new.select(*columns))


def merged_load(lives: DataFrame, load: int, day: _dt.date, max_ids: list[int]) -> DataFrame:
    """The history after one load with its tags, without the versions closed before it; ``lives`` as stored.

    ``max_ids`` holds the largest id before each load up to this one.  New ids
    are above it, and a version keeps its id in all later loads.
    """
    closes = F.coalesce(F.col("closed") == load, F.lit(False))
    superseded = closes & (F.col("closed_tag") == SUPERSEDED)
    tag = (
        F.when(F.col("opened") == load, F.col("opened_tag"))
        .when(closes, F.col("closed_tag"))
        .when(F.array_contains("missing", F.lit(load)), F.lit(REMOVED))
        .otherwise(F.lit(OPEN_KEPT))
    )
    largest = F.get(F.array(*[F.lit(n).cast("bigint") for n in max_ids]), F.col("opened"))
    changed = {
        "id": F.coalesce(F.col("id"), largest + 1 + F.col("new_no")),
        "effective_to_dt": F.when(closes, previous_day(F.lit(day))).otherwise(F.col("effective_to_dt")),
        "is_active_flg": F.when(superseded, F.lit(0).cast("smallint")).otherwise(F.col("is_active_flg")),
    }
    rows = lives.where((F.col("opened") <= load) & (F.col("closed").isNull() | (F.col("closed") >= load)))
    return rows.select(*[changed.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS], tag.alias(TAG))
