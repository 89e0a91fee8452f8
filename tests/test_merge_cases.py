"""The merge on small hand-built histories against a plain Python version.

All registration numbers, names and dates below are made up for the test.
"""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from regledger.operators import history as hist
from regledger.schema import HISTORY_SCHEMA, SNAPSHOT_SCHEMA

OPEN = dt.date(5999, 12, 31)
D = dt.date(2024, 3, 10)


def snap(key, name, cat=1, added=dt.date(2020, 1, 1)):
    return (added, 1, cat, 2, 2, 5, "7700000000", key, name)


def ver(i, key, name, frm, to=OPEN, flag=1, cat=1):
    return (i, dt.date(2020, 1, 1), 1, cat, 2, 2, 5, "7700000000", key, name, frm, to, flag, None)


HISTORY_ROWS = [
    ver(1, "1000000000001", "Alpha", dt.date(2020, 1, 1)),  # unchanged
    ver(2, "1000000000002", "Beta", dt.date(2020, 1, 1)),  # changes name
    ver(3, "1000000000003", "Gamma", dt.date(2020, 1, 1)),  # leaves
    ver(4, "1000000000004", "Delta", dt.date(2020, 1, 1), dt.date(2023, 1, 9)),  # left earlier, returns
    ver(5, None, "Nameless", dt.date(2020, 1, 1)),  # open row without a key
    ver(6, "1000000000006", "Zeta", dt.date(2020, 1, 1), flag=0),  # open, flag 0, leaves
    ver(7, "1000000000007", "Eta", dt.date(2020, 1, 1), dt.date(2019, 1, 1)),  # ends before start
    ver(8, "1000000000008", "Theta", dt.date(2020, 1, 1)),  # differs only by a trailing space
]
SNAPSHOT_ROWS = [
    snap("1000000000001", "Alpha"),
    snap("1000000000002", "Beta Two"),
    snap("1000000000004", "Delta"),
    snap(None, "No key"),
    snap("1000000000008", "Theta "),
    snap("1000000000009", "Iota"),  # new, listed twice alike: 2 x 2 rows
    snap("1000000000009", "Iota"),
    snap("1000000000010", "Kappa"),  # new, listed twice with different content: changed
    snap("1000000000010", "Kappa", cat=2),
    snap("1000000000011", "Lambda", added=None),  # new with no entry date
]


def brute_force(history, snapshot, d):
    """The five steps, literally, on lists of tuples (id, 9 fields, from, to, flag, ts)."""
    h = [list(r) for r in history]
    s_keys = {r[7] for r in snapshot if r[7] is not None}
    end = d - dt.timedelta(days=1)
    for r in h:  # step 1
        if r[11] == OPEN and r[12] == 1 and r[8] is not None and r[8] not in s_keys:
            r[11] = end
    rows_by_key = {}
    for r in [tuple(x[1:10]) for x in h if x[11] == OPEN] + [tuple(x) for x in snapshot]:
        if r[7] is not None:
            rows_by_key.setdefault(r[7], set()).add(r)
    changed = {k for k, v in rows_by_key.items() if len(v) > 1}  # step 2
    for r in h:  # step 3
        if r[11] == OPEN and r[12] == 1 and r[8] in changed:
            r[11], r[12] = end, 0
    added = [[None, *x, d, OPEN, 1, None] for x in snapshot if x[7] in changed]  # step 4
    h += added
    seen = {r[8] for r in h if r[8] is not None}
    new = [x for x in snapshot if x[7] is not None and x[7] not in seen]  # step 5
    for x in new:
        for y in snapshot:
            if y[7] == x[7]:
                h.append([None, *x, x[0], OPEN, 1, None])
    return Counter(tuple(r[1:]) for r in h)


def as_bag(df):
    cols = [c for c in df.columns if c != "id"]
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_equals_brute_force(spark):
    h = spark.createDataFrame(HISTORY_ROWS, HISTORY_SCHEMA)
    s = spark.createDataFrame(SNAPSHOT_ROWS, SNAPSHOT_SCHEMA)
    out = hist.apply_snapshot(h, s, D)
    assert as_bag(out) == brute_force(HISTORY_ROWS, SNAPSHOT_ROWS, D)
    ids = [r.id for r in out.collect()]
    assert len(ids) == len(set(ids)) and sorted(ids)[:8] == list(range(1, 9))
    assert min(i for i in ids if i > 8) > 8


def test_load_report_counts_rows(spark):
    h = spark.createDataFrame(HISTORY_ROWS, HISTORY_SCHEMA)
    s = spark.createDataFrame(SNAPSHOT_ROWS, SNAPSHOT_SCHEMA)
    r = hist.load_report(h, s, D).first()
    # removed: Gamma, the key-less open row and the flag-0 Zeta
    # changed: Beta, Theta and the two Kappa rows; added: 2 x 2 Iota rows and Lambda
    assert (r.removed, r.changed, r.added) == (3, 1 + 1 + 2, 4 + 1)


def test_repeating_a_load_changes_nothing_without_duplicates(spark):
    h = spark.createDataFrame(HISTORY_ROWS, HISTORY_SCHEMA)
    unique = [r for r in SNAPSHOT_ROWS if r[7] not in ("1000000000009", "1000000000010")]
    s = spark.createDataFrame(unique, SNAPSHOT_SCHEMA)
    once = hist.apply_snapshot(h, s, D)
    twice = hist.apply_snapshot(once, s, D)
    assert as_bag(once) == as_bag(twice)


def test_reopen_returning_adds_returning_rows(spark):
    h = spark.createDataFrame(HISTORY_ROWS, HISTORY_SCHEMA)
    s = spark.createDataFrame(SNAPSHOT_ROWS, SNAPSHOT_SCHEMA)
    tagged = hist.merge_tagged(h, s, D, reopen_returning=True)
    back = tagged.where(F.col(hist.TAG) == hist.RETURNED).collect()
    assert [(r.ogrn_num, r.effective_from_dt, r.effective_to_dt) for r in back] == [("1000000000004", D, OPEN)]


def test_held_keys_keep_their_open_rows(spark):
    h = spark.createDataFrame(HISTORY_ROWS, HISTORY_SCHEMA)
    s = spark.createDataFrame([r for r in SNAPSHOT_ROWS if r[7] != "1000000000002"], SNAPSHOT_SCHEMA)
    held = spark.createDataFrame([("1000000000002",)], "ogrn_num string")
    out = hist.merge_tagged(h, s, D, held=held).where("ogrn_num = '1000000000002'").collect()
    assert [(r.effective_to_dt, r.is_active_flg) for r in out] == [(OPEN, 1)]


def test_merge_plan_has_no_python_or_cartesian_steps(spark):
    h = spark.createDataFrame(HISTORY_ROWS, HISTORY_SCHEMA)
    s = spark.createDataFrame(SNAPSHOT_ROWS, SNAPSHOT_SCHEMA)
    plan = hist.merge_tagged(h, s, D)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
