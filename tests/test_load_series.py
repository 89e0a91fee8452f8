"""Several snapshots merged at once give the versions of merging them one by one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from regledger.operators import history as hist
from regledger.operators.load_series import different_rows, merged_load, version_lives
from regledger.plans import build
from regledger.schema import HISTORY_SCHEMA, OPEN_DATE, SNAPSHOT_SCHEMA
from regledger.sources.store import HistoryStore

DAYS = [dt.date(2023, m, 10) for m in (5, 6, 7, 8)]
ENTRY = dt.date(2020, 2, 1)


def row(key, headcount):
    return (ENTRY, 1, 1, 2, 2, headcount, "77", key, f"Firm {key}")


@pytest.mark.parametrize("reopen", [False, True])
def test_equals_one_merge_after_another(spark, workdir, reopen):
    rng = random.Random(5)
    some = lambda n: [row(rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"]), rng.choice([None, 1, 1, 1, 2])) for _ in range(n)]
    end = lambda: rng.choice([OPEN_DATE, OPEN_DATE, dt.date(2023, 1, 9)])
    imported = [(i, *r, ENTRY, end(), rng.choice([0, 1, 1]), None) for i, r in enumerate(some(20))]
    history = spark.createDataFrame(imported, HISTORY_SCHEMA)
    snapshots = [spark.createDataFrame(some(25), SNAPSHOT_SCHEMA).localCheckpoint() for _ in DAYS]
    dated = [s.withColumn("report_dt", F.lit(d)) for s, d in zip(snapshots, DAYS)]
    together = dated[0]
    for s in dated[1:]:
        together = together.unionByName(s)
    different_rows(history, together, DAYS).write.parquet(f"{workdir}/rows")
    gone = history.where(F.col("effective_to_dt") != F.lit(OPEN_DATE))
    lives = version_lives(history, spark.read.parquet(f"{workdir}/rows"), gone, DAYS, reopen_returning=reopen)
    lives.write.parquet(f"{workdir}/lives")
    lives = spark.read.parquet(f"{workdir}/lives")
    bag = lambda df: sorted(str(r) for r in df.drop("id").collect())
    seen, max_ids, ids = set(), [], {}
    for i, day in enumerate(DAYS):
        expected = hist.merge_tagged(history, snapshots[i], day, reopen_returning=reopen).localCheckpoint()
        max_ids.append(max([100, *ids]))
        got = merged_load(lives, i, day, max_ids)
        assert bag(got) == bag(expected.where(F.col(hist.TAG) != hist.KEPT))
        rows = got.collect()
        seen |= {r[hist.TAG] for r in rows}
        new = {r.id: (r.ogrn_num, r.employees_cnt, r.effective_from_dt) for r in rows if r.id > 100}
        assert len({r.id for r in rows}) == len(rows)
        assert all(ids.get(n, v) == v for n, v in new.items())  # a version keeps its id
        assert {n for n in new if n not in ids} == {r.id for r in rows if r[hist.TAG] >= hist.CHANGED}
        assert all(n > max_ids[-1] for n in new if n not in ids)
        ids |= new
        history = hist.assign_ids(expected, hist.max_id(history)).drop(hist.TAG).localCheckpoint()
    assert seen >= {hist.OPEN_KEPT, hist.REMOVED, hist.SUPERSEDED, hist.CHANGED, hist.ADDED}


def test_publishing_a_load_of_a_build_shuffles_nothing(spark, workdir, monkeypatch):
    publish, plans = HistoryStore.publish, []

    def noted(store, tagged, *args, **options):
        plans.append(tagged._jdf.queryExecution().executedPlan().toString())
        return publish(store, tagged, *args, **options)

    monkeypatch.setattr(HistoryStore, "publish", noted)
    text = [(d, "1.2.2020", "1", "1", "2", "2", str(i), "77", k, "Firm") for i, d in enumerate(DAYS[:2]) for k in "ab"]
    columns = [f.name for f in SNAPSHOT_SCHEMA.fields]
    rows = spark.createDataFrame(text, "report_dt date, " + ", ".join(f"{c} string" for c in columns))
    res = build.build_history(spark, workdir, csv_rows=rows)
    assert len(plans) == 2 and not [p for p in plans if "Exchange" in p or "Join" in p]
    assert res.history().count() == 4
