"""Type 2 history maintenance: merge one full snapshot into a version history.

A history row is one version of an entity: the nine snapshot fields, a
surrogate ``id`` and an inclusive validity interval ``effective_from_dt`` ..
``effective_to_dt`` (5999-12-31 while open).  A load merges a complete
snapshot ``S`` at report date ``D``:

1. open, active (flag 1) versions whose non-NULL key is missing from ``S``
   end at ``D - 1``; the flag stays 1 (the flag means "not superseded");
2. a key is *changed* when ``S`` and the still-open versions of the key hold
   more than one distinct nine-field row (NULL equals NULL, text exact);
3. open, active versions of changed keys end at ``D - 1`` with flag 0;
4. every ``S`` row of a changed key becomes a version valid from ``D``;
5. every ``S`` row whose key has no history row at all becomes a version
   valid from its own entry date, once per ``S`` row of that key (so ``n``
   identical rows of a new key give ``n * n`` versions).

An entity that left and comes back is neither changed nor new and stays
closed; snapshot rows without a key are dropped.

Execution: one aggregate per key of the snapshot and open rows (counts, the
smallest and the largest row) combines map-side, so a key that holds a large
share of all rows costs one partial row per input partition.  The open
versions and the snapshot rows then meet those per-key figures in a single
join.  Closed versions pass through; only their distinct keys are looked up.  Spark broadcasts the per-key figures only while
they stay under the broadcast threshold and otherwise shuffles both sides,
where adaptive execution splits a partition skewed by a hot key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from regledger.functions.dates import previous_day
from regledger.operators.diff import is_closed, is_open, repeat_rows, row_struct, rows_for_keys
from regledger.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, KEY, OPEN_DATE, SNAPSHOT_COLUMNS

# Row tags of a merged history, used for the load report.
KEPT = 0  # unchanged row that was not open before the load
OPEN_KEPT = 1  # open before and after, key still present
REMOVED = 2  # open before, key NULL or missing from the snapshot
SUPERSEDED = 3  # closed by a change, flag set to 0
CHANGED = 4  # added from the report date for a changed key
ADDED = 5  # added from the entry date for a new key
RETURNED = 6  # added from the report date for a returning key (opt-in)

TAG = "_tag"


def _date(d: _dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def key_stats(
    history: DataFrame, snapshot: DataFrame, key: str = KEY, held: DataFrame | None = None, gone: DataFrame | None = None
) -> DataFrame:
    """Per non-NULL key of the snapshot or an open row: ns (snapshot rows), no
    (open history rows), known (whether it has any history row), differs
    (whether the snapshot and open rows do), and whether the key is held back
    from this load (``held`` lists such keys).

    Only keys present in the snapshot can differ; a key missing from it is
    removed, whatever its open rows hold, unless it is held.  Closed versions
    give their distinct keys alone, which a hash aggregate finds before
    anything is shuffled; rows are compared among the others.  ``gone`` names
    the closed versions to look keys up in, where it is known that all other
    closed keys have an open version too.
    """
    s = snapshot.where(F.col(key).isNotNull()).select(
        key, F.lit(1).alias("s"), F.lit(0).alias("o"), F.lit(0).alias("k"), row_struct().alias("r")
    )
    keyed = history.where(F.col(key).isNotNull())
    open_rows = keyed.where(is_open()).select(
        key, F.lit(0).alias("s"), F.lit(1).alias("o"), F.lit(0).alias("k"), row_struct().alias("r")
    )
    rows = open_rows.unionByName(s)
    if held is not None:
        rows = rows.unionByName(
            held.where(F.col(key).isNotNull()).select(
                key,
                F.lit(0).alias("s"),
                F.lit(0).alias("o"),
                F.lit(1).alias("k"),
                F.lit(None).cast(s.schema["r"].dataType).alias("r"),
            )
        )
    agg = rows.groupBy(key).agg(
        F.sum("s").alias("ns"),
        F.sum("o").alias("no"),
        F.max("k").alias("held"),
        F.min("r").alias("mn"),
        F.max("r").alias("mx"),
    )
    ended = keyed.where(is_closed()) if gone is None else gone.where(F.col(key).isNotNull())
    closed = ended.select(key).distinct().withColumn("closed", F.lit(True))
    differs = (F.col("ns") > 0) & ~F.col("mn").eqNullSafe(F.col("mx"))
    known = (F.col("no") > 0) | F.col("closed").isNotNull()
    return agg.join(closed, key, "left").select(
        key, "ns", "no", known.alias("known"), (F.col("held") == 1).alias("held"), differs.alias("differs")
    )


def _history_out(cols: dict[str, Column]) -> list[Column]:
    return [cols.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS]


def _new_version(from_dt: Column) -> dict[str, Column]:
    return {
        "id": F.lit(None).cast("bigint"),
        "effective_from_dt": from_dt,
        "effective_to_dt": F.lit(OPEN_DATE),
        "is_active_flg": F.lit(1).cast("smallint"),
        "processed_dttm": F.lit(None).cast("timestamp_ntz"),
    }


def merge_tagged(
    history: DataFrame,
    snapshot: DataFrame,
    report_dt: _dt.date | str | Column,
    key: str = KEY,
    reopen_returning: bool = False,
    held: DataFrame | None = None,
    include_closed: bool = True,
    gone: DataFrame | None = None,
) -> DataFrame:
    """The merged history with a ``_tag`` column saying what the load did to
    each row (see the tag constants).  Added rows have a NULL ``id``.

    With ``reopen_returning`` a snapshot row whose key has history rows but
    no open row, and is not changed, is added from the report date (tag
    ``RETURNED``) instead of being dropped.  Keys listed in ``held`` (taken
    out of the snapshot, for example as conflicting) keep their open rows.
    With ``include_closed=False`` versions that were closed before the load
    are left out (they never change); only their keys are read, or those of
    ``gone``, if given: closed versions that include all keys without an open one.
    """
    d = _date(report_dt)
    end = previous_day(d)
    history = history.select(*HISTORY_COLUMNS)
    snapshot = snapshot.select(*SNAPSHOT_COLUMNS)
    stats = key_stats(history, snapshot, key, held, None if gone is None else gone.select(*HISTORY_COLUMNS))

    # closed versions never change, and open ones without a key count as
    # removed but stay as they are: both skip the join
    closed = history.where(is_closed()).select(*HISTORY_COLUMNS, F.lit(KEPT).alias(TAG))
    keyed = F.col(key).isNotNull()
    nameless = history.where(is_open() & ~keyed).select(*HISTORY_COLUMNS, F.lit(REMOVED).alias(TAG))

    # open versions and snapshot rows meet the per-key figures in one join
    from_snapshot = F.col("_s")
    rows = history.where(is_open() & keyed).withColumn("_s", F.lit(False)).unionByName(
        snapshot.where(keyed).select(
            F.lit(None).cast("bigint").alias("id"),
            *SNAPSHOT_COLUMNS,
            F.lit(None).cast("date").alias("effective_from_dt"),
            F.lit(None).cast("date").alias("effective_to_dt"),
            F.lit(None).cast("smallint").alias("is_active_flg"),
            F.lit(None).cast("timestamp_ntz").alias("processed_dttm"),
            F.lit(True).alias("_s"),
        )
    )
    j = rows.join(stats, key)
    differs = F.col("differs")
    active = F.col("is_active_flg") == 1
    missing = (F.col("ns") == 0) & ~F.col("held")
    close_removed = missing & active
    close_changed = ~missing & differs & active
    returning = F.lit(reopen_returning) & (F.col("no") == 0)
    tag = (
        F.when(~from_snapshot & missing, F.lit(REMOVED))
        .when(~from_snapshot & close_changed, F.lit(SUPERSEDED))
        .when(~from_snapshot, F.lit(OPEN_KEPT))
        .when(differs, F.lit(CHANGED))
        .when(~F.col("known"), F.lit(ADDED))
        .when(returning, F.lit(RETURNED))
    )
    j = j.withColumn(TAG, tag).where(F.col(TAG).isNotNull())
    # a new key's row is added once per snapshot row of the key (ns copies)
    j = repeat_rows(j.withColumn("_times", F.when(F.col(TAG) == ADDED, F.col("ns")).otherwise(F.lit(1))), "_times")
    new_from = F.when(F.col(TAG) == ADDED, F.col("msp_adding_dt")).otherwise(d)
    out = j.select(
        *_history_out(
            {
                "effective_from_dt": F.when(from_snapshot, new_from).otherwise(F.col("effective_from_dt")),
                "effective_to_dt": F.when(from_snapshot, F.lit(OPEN_DATE))
                .when(close_removed | close_changed, end)
                .otherwise(F.col("effective_to_dt")),
                "is_active_flg": F.when(from_snapshot, F.lit(1).cast("smallint"))
                .when(close_changed, F.lit(0).cast("smallint"))
                .otherwise(F.col("is_active_flg")),
            }
        ),
        TAG,
    ).unionByName(nameless)
    return closed.unionByName(out) if include_closed else out


def assign_ids(tagged: DataFrame, max_id: int | Column) -> DataFrame:
    """Give rows with a NULL ``id`` new ids above ``max_id``; keep the others.

    The new ids are distinct and greater than ``max_id`` but not dense: each
    partition numbers its own rows in a range of its own, so no shuffle or
    single-task numbering is needed.  A retried task numbers its partition
    the same way, within the same range.
    """
    base = max_id if isinstance(max_id, Column) else F.lit(int(max_id)).cast("bigint")
    new_id = base + F.lit(1) + F.monotonically_increasing_id()
    return tagged.withColumn("id", F.coalesce(F.col("id"), new_id))


def max_id(history: DataFrame) -> int:
    """Largest id of a history, 0 when it is empty."""
    v = history.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def report_counts() -> list[Column]:
    """Aggregates over a tagged merge giving removed, changed, added, returned."""
    t = F.col(TAG)
    return [
        F.count_if(t == REMOVED).alias("removed"),
        F.count_if(t == CHANGED).alias("changed"),
        F.count_if(t == ADDED).alias("added"),
        F.count_if(t == RETURNED).alias("returned"),
    ]


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    report_dt: _dt.date | str | Column,
    key: str = KEY,
    base_id: int | Column | None = None,
    counts: Observation | None = None,
) -> DataFrame:
    """The history after merging one full snapshot at ``report_dt``.

    Added rows get ids above ``base_id`` (by default the largest id of
    ``history``, computed by one aggregate over the id column).  ``counts``
    takes the removed, changed and added rows of the load, ready once the
    result has been written or counted.
    """
    if base_id is None:
        base_id = F.lit(max_id(history)).cast("bigint")
    tagged = merge_tagged(history, snapshot, report_dt, key)
    if counts is not None:
        tagged = tagged.observe(counts, *report_counts()[:3])
    return assign_ids(tagged, base_id).select(*HISTORY_COLUMNS)


def load_report(history: DataFrame, snapshot: DataFrame, report_dt, key: str = KEY) -> DataFrame:
    """One row: the removed, changed and added rows of one load."""
    return merge_tagged(history, snapshot, report_dt, key, include_closed=False).agg(*report_counts()[:3])


def _closable(history: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The open, active versions with a key, which a load can close, and all others."""
    can = F.coalesce(is_open() & (F.col("is_active_flg") == 1) & F.col(key).isNotNull(), F.lit(False))
    return history.select(*HISTORY_COLUMNS).where(can), history.select(*HISTORY_COLUMNS).where(~can)


def close_removed(history: DataFrame, snapshot: DataFrame, report_dt, key: str = KEY) -> DataFrame:
    """Open, active versions of keys missing from the snapshot end at D - 1; flag kept."""
    present = snapshot.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_in_s", F.lit(True))
    rows, others = _closable(history, key)
    end = F.when(F.col("_in_s").isNull(), previous_day(_date(report_dt))).otherwise(F.col("effective_to_dt"))
    return rows.join(present, key, "left").select(*_history_out({"effective_to_dt": end})).unionByName(others)


def close_superseded(history: DataFrame, changed: DataFrame, report_dt, key: str = KEY) -> DataFrame:
    """Open, active versions of listed keys (``pk``) end at D - 1 with flag 0."""
    keys = changed.select(F.col("pk").alias(key)).distinct().withColumn("_hit", F.lit(True))
    rows, others = _closable(history, key)
    hit = F.col("_hit").isNotNull()
    closed = {
        "effective_to_dt": F.when(hit, previous_day(_date(report_dt))).otherwise(F.col("effective_to_dt")),
        "is_active_flg": F.when(hit, F.lit(0).cast("smallint")).otherwise(F.col("is_active_flg")),
    }
    return rows.join(keys, key, "left").select(*_history_out(closed)).unionByName(others)


def insert_changed(history: DataFrame, snapshot: DataFrame, changed: DataFrame, report_dt, key: str = KEY) -> DataFrame:
    """History plus a version from D for each snapshot row of a listed key."""
    d = _date(report_dt)
    keys = changed.select(F.col("pk").alias(key)).distinct()
    rows = snapshot.select(*SNAPSHOT_COLUMNS).join(keys, key, "left_semi")
    added = rows.select(*_history_out(_new_version(d)))
    return assign_ids(history.select(*HISTORY_COLUMNS).unionByName(added), max_id(history))


def insert_new(history: DataFrame, snapshot: DataFrame, new: DataFrame, key: str = KEY) -> DataFrame:
    """History plus a version from the entry date for each pair of a snapshot
    row and a key-list entry (``pk``) with equal key."""
    rows = rows_for_keys(snapshot.select(*SNAPSHOT_COLUMNS), new, key)
    added = rows.select(*_history_out(_new_version(F.col("msp_adding_dt"))))
    return assign_ids(history.select(*HISTORY_COLUMNS).unionByName(added), max_id(history))


def as_of(history: DataFrame, day: _dt.date | str | Column) -> DataFrame:
    """Versions valid on ``day`` (both interval ends inclusive)."""
    d = _date(day)
    return history.where((F.col("effective_from_dt") <= d) & (d <= F.col("effective_to_dt")))


def current_register(history: DataFrame, key: str = KEY) -> DataFrame:
    """Open versions with a key, whatever their flag: the register as it stands."""
    return history.where(is_open() & F.col(key).isNotNull()).select(*SNAPSHOT_COLUMNS, "effective_from_dt")
