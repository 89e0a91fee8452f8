"""Single steps of a load on rows written out by hand, with the rows they must give.

All keys and names are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import Observation

from regledger.operators import diff
from regledger.operators import history as hist
from regledger.schema import HISTORY_SCHEMA, SNAPSHOT_SCHEMA

OPEN, D, BEFORE = dt.date(5999, 12, 31), dt.date(2024, 3, 10), dt.date(2024, 3, 9)
ENTRY, LEFT = dt.date(2020, 1, 1), dt.date(2023, 1, 9)


def row(key, name):
    return (ENTRY, 1, 1, 2, 2, 5, "77", key, name)


@pytest.fixture(scope="module")
def h(spark):
    versions = [
        (1, "a", "A", OPEN, 1),  # stays
        (2, "b", "B", OPEN, 1),  # changes its name
        (3, "c", "C", OPEN, 1),  # leaves
        (4, "d", "D", LEFT, 1),  # left earlier, comes back
        (5, None, "N", OPEN, 1),
        (6, "e", "E", OPEN, 0),  # leaves, flag 0
    ]
    return spark.createDataFrame([(i, *row(k, n), ENTRY, to, flag, None) for i, k, n, to, flag in versions], HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def s(spark):
    rows = [("a", "A"), ("b", "B2"), ("d", "D"), (None, "X"), ("f", "F"), ("f", "F"), ("g", "G"), ("g", "G2")]
    return spark.createDataFrame([row(*r) for r in rows], SNAPSHOT_SCHEMA)


def keys(df, column="pk"):
    return sorted((r[column] for r in df.collect()), key=str)


def test_key_lists(h, s):
    assert keys(diff.removed_keys(h, s)) == [None, "c", "e"]
    assert keys(diff.new_keys(h, s)) == ["f", "f", "g", "g"]
    assert keys(diff.changed_keys(h, s)) == ["b", "g"]
    assert [tuple(r) for r in diff.returned_entities(h, s).collect()] == [("d", LEFT)]


def test_rows_of_listed_keys(h, s):
    assert keys(diff.rows_for_keys(s, diff.new_keys(h, s)), "client_nm") == ["F"] * 4 + ["G"] * 2 + ["G2"] * 2
    assert keys(diff.versions_for_keys(h, diff.removed_keys(h, s)), "id") == [3]
    assert keys(diff.union_distinct(h, s), "client_nm") == ["A", "B", "B2", "C", "D", "E", "F", "G", "G2", "N", "X"]


@pytest.mark.parametrize("times", [1, 999, 1000, 1001, 2500])
def test_rows_repeat_any_number_of_times(spark, times):
    df = spark.createDataFrame([("x", times), ("y", 1)], "k string, n long")
    assert {r["k"]: r["count"] for r in diff.repeat_rows(df, "n").groupBy("k").count().collect()} == {"x": times, "y": 1}


def ends(df):
    return {r.id: (r.effective_to_dt, r.is_active_flg) for r in df.collect()}


def test_closing_steps(h, s):
    before = ends(h)
    assert ends(hist.close_removed(h, s, D)) == before | {3: (BEFORE, 1)}
    assert ends(hist.close_superseded(h, diff.changed_keys(h, s), D)) == before | {2: (BEFORE, 0)}


def added(df):
    new = [r for r in df.collect() if r.id > 6]
    assert len({r.id for r in new}) == len(new)
    return sorted((r.client_nm, r.effective_from_dt, r.effective_to_dt, r.is_active_flg) for r in new)


def test_inserting_steps(h, s):
    assert added(hist.insert_changed(h, s, diff.changed_keys(h, s), D)) == [(n, D, OPEN, 1) for n in ("B2", "G", "G2")]
    assert added(hist.insert_new(h, s, diff.new_keys(h, s))) == [(n, ENTRY, OPEN, 1) for n in ["F"] * 4 + ["G"] * 2 + ["G2"] * 2]


def test_a_merge_tells_its_counts(h, s):
    counts = Observation("load")
    merged = hist.apply_snapshot(h, s, D, counts=counts)
    assert merged.count() == 6 + 3 + 4
    assert counts.get == {"removed": 3, "changed": 3, "added": 4}


def test_closed_versions_give_only_keys_to_the_merge(h, s):
    """What is grouped or joined of closed versions is their distinct keys."""
    plan = hist.merge_tagged(h, s, D, include_closed=False)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [ogrn_num" in plan and "CartesianProduct" not in plan
    assert hist.merge_tagged(h, s, D, include_closed=False).where("id = 4").isEmpty()


def test_consecutive_dumps(spark):
    dumps = {1: ["aA", "bB", "cC", "eE"], 2: ["aA", "bX", "dD", "dD"], 3: ["aA", "bX", "dD", "dY", "eE"]}
    rows = [(dt.date(2024, m, 10), *row(r[0], r[1])) for m, names in dumps.items() for r in names] + [(D, *row(None, "Z"))]
    df = spark.createDataFrame(rows, "report_dt date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA))
    found = sorted((r.report_dt.month, r.ogrn_num, r.change) for r in diff.snapshot_diff(df).collect())
    assert found == [(2, "b", "changed"), (2, "c", "removed"), (2, "d", "added"), (2, "e", "removed"), (3, "d", "changed"), (3, "e", "added")]
    assert diff.snapshot_diff(df.where("month(report_dt) = 1")).isEmpty()


def test_returning_and_conflicting_keys_over_three_loads(spark):
    """A key that leaves and returns, and one whose rows conflict in the second load."""
    loads = {1: ["aA", "bB"], 2: ["bB", "bX"], 3: ["aA", "bB"]}
    days = {m: dt.date(2024, m, 10) for m in loads}
    history = hist.empty_history(spark)
    for m, names in loads.items():
        snapshot = spark.createDataFrame([row(*n) for n in names], SNAPSHOT_SCHEMA)
        held = None
        if m == 2:
            from regledger.plans.build import quarantine_conflicts

            snapshot, held = quarantine_conflicts(snapshot)
            held = held.select("ogrn_num").distinct()
        tagged = hist.merge_tagged(history, snapshot, days[m], reopen_returning=True, held=held)
        history = spark.createDataFrame(hist.assign_ids(tagged, hist.max_id(history)).drop(hist.TAG).collect(), HISTORY_SCHEMA)
    found = sorted((r.client_nm, r.effective_from_dt, r.effective_to_dt) for r in history.collect())
    assert found == [("A", ENTRY, dt.date(2024, 2, 9)), ("A", days[3], OPEN), ("B", ENTRY, OPEN)]
