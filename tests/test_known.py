"""What was known when: hand-made arrivals, and every day and moment asked one by one."""

import datetime as dt
import random

from pyspark.sql import functions as F

from regledger.operators.known import as_known, history_as_known
from regledger.plans import jobs
from regledger.schema import OPEN_DATE, SNAPSHOT_SCHEMA

D, T = dt.date, dt.datetime
COLUMNS = ["ogrn_num", "valid_from_dt", "valid_to_dt", "known_from_ts", "known_to_ts"]


def tables(spark, dumps):
    """Typed dumps and their arrivals from {month: (day of arrival in 2025, keys)}."""
    rows = [(D(2024, m, 10), None, 1, 1, 2, 2, None, None, k, "n") for m, (_, keys) in dumps.items() for k in keys]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA)
    arrivals = [(D(2024, m, 10), T(2025, 1, day)) for m, (day, _) in dumps.items()]
    return spark.createDataFrame(rows, f"report_dt date, {types}"), spark.createDataFrame(arrivals, "report_dt date, arrived_ts timestamp")


def known(spark, dumps):
    return sorted((tuple(r) for r in history_as_known(*tables(spark, dumps)).select(COLUMNS).collect()), key=repr)


def test_a_late_dump_changes_what_is_known(spark):
    # February arrives last and lacks the key "1", which both of its neighbours list.
    got = known(spark, {1: (1, ["1", "1", None]), 2: (9, ["2"]), 3: (5, ["1"])})
    jan, feb, mar = (D(2024, m, 10) for m in (1, 2, 3))
    eve = lambda day: day - dt.timedelta(1)
    want = [("1", jan, OPEN_DATE, T(2025, 1, 1), T(2025, 1, 9)), ("1", jan, eve(feb), T(2025, 1, 9), None), ("1", mar, OPEN_DATE, T(2025, 1, 9), None), ("2", feb, eve(mar), T(2025, 1, 9), None)]
    assert got == sorted(want, key=repr)


def test_every_day_and_moment_equals_the_dumps(spark):
    rng = random.Random(3)
    for _ in range(3):
        dumps = {m: (rng.randrange(1, 9), [k for k in "abcdef" if rng.random() < 0.6]) for m in rng.sample(range(1, 13), 7)}
        rows = known(spark, dumps)
        assert len({r[:2] + r[3:4] for r in rows}) == len(rows)
        for moment in (T(2025, 1, d) for d in range(1, 10)):
            for day in (D(2024, m, d) for m in range(1, 13) for d in (9, 10)):
                arrived = [m for m, (at, _) in dumps.items() if T(2025, 1, at) <= moment and D(2024, m, 10) <= day]
                told = sorted(r[0] for r in rows if r[1] <= day <= r[2] and r[3] <= moment and (r[4] is None or moment < r[4]))
                assert told == (sorted(dumps[max(arrived)][1]) if arrived else [])
        in_order = {m: (i + 1, dumps[m][1]) for i, m in enumerate(sorted(dumps))}
        standing = lambda found: [r[:3] for r in found if r[4] is None]
        assert standing(rows) == standing(known(spark, in_order))


def test_stored_dumps(spark, odd, workdir):
    told = jobs.history_as_known(spark, odd, refused=workdir)
    refused = [r.report_dt for r in spark.read.parquet(workdir).collect()]
    dumps = jobs.build.typed_xml_snapshots(spark.read.parquet(f"{odd}/register_records.parquet")).where("ogrn_num IS NOT NULL")
    day = dumps.where(~F.col("report_dt").isin(refused)).agg(F.max("report_dt")).first()[0]
    want = dumps.where(F.col("report_dt") == F.lit(day)).drop("report_dt", "bad").distinct()
    latest = as_known(told, day, T(2030, 1, 1))
    assert latest.count() == want.count() and not latest.exceptAll(want).count()
