"""Opt-in corrections of the build: arrival order, partial dumps, duplicates."""

import datetime as dt

from pyspark.sql import functions as F

from regledger.plans import build


def test_arrival_order_refuses_dumps_dated_before_the_latest_applied(spark, sf001, workdir):
    recs = spark.read.parquet(f"{sf001}/register_records.parquet")
    files = spark.read.parquet(f"{sf001}/dump_files.parquet")
    res = build.build_history(spark, workdir, records=recs, dump_files=files, arrival_order=True)
    arrivals = {r.report_dt: r.t for r in files.groupBy("report_dt").agg(F.max("received_ts").alias("t")).collect()}
    order = sorted(arrivals, key=lambda d: (arrivals[d], d))
    latest, refused = None, []
    for d in order:
        if latest is not None and d <= latest:
            refused.append(d)
        else:
            latest = d
    assert sorted(ld.report_dt for ld in res.refused()) == sorted(refused)
    applied = [e["report_dt"] for e in res.published]
    assert applied == sorted(applied) and len(applied) == len(order) - len(refused)


def test_partial_dumps_are_refused(spark, data_root, workdir):
    folder = f"{data_root}/sf0.1"
    recs = spark.read.parquet(f"{folder}/register_records.parquet")
    files = spark.read.parquet(f"{folder}/dump_files.parquet")
    short = {
        r.report_dt
        for r in files.join(recs.groupBy("file_nm").count(), "file_nm", "left")
        .where(F.coalesce("count", F.lit(0)) < F.col("declared_docs"))
        .collect()
    }
    loads = build.refuse_partial(build.plan_loads(build.stage_snapshots(spark, f"{workdir}/s", records=recs)), files, recs)
    assert {ld.report_dt for ld in loads if ld.refused} == short


def test_empty_dump_is_refused(spark, odd, workdir):
    recs = spark.read.parquet(f"{odd}/register_records.parquet")
    extra = spark.createDataFrame(
        [("empty.xml", dt.date(2025, 1, 10), dt.datetime(2025, 1, 11), "UTF-8", "x", "4.02", 3)],
        spark.read.parquet(f"{odd}/dump_files.parquet").schema,
    )
    files = spark.read.parquet(f"{odd}/dump_files.parquet").unionByName(extra)
    res = build.build_history(spark, workdir, records=recs, dump_files=files, refuse_partial_dumps=True)
    reasons = {ld.report_dt: ld.refused for ld in res.refused()}
    assert reasons.get(dt.date(2025, 1, 10)) == "empty dump"


def test_collapse_keeps_one_copy_and_quarantines_conflicts(spark, odd, workdir):
    from regledger.operators.records import flatten_records
    from regledger.operators.snapshot import typed_snapshot
    from regledger.schema import SNAPSHOT_COLUMNS

    recs = spark.read.parquet(f"{odd}/register_records.parquet").where("report_dt = DATE'2024-01-10'")
    s = typed_snapshot(flatten_records(recs)).select(*SNAPSHOT_COLUMNS)
    clean, held = build.quarantine_conflicts(s)
    assert clean.groupBy("ogrn_num").count().where("ogrn_num IS NOT NULL AND count > 1").count() == 0
    assert clean.count() + held.count() == s.distinct().count()
    res = build.build_history(spark, workdir, records=recs, collapse_duplicates=True)
    h = res.history()
    # a key is never opened twice by one load
    assert h.where("ogrn_num IS NOT NULL").groupBy("ogrn_num").count().where("count > 1").count() == 0


def test_quarantine_report_lists_what_the_collapsing_build_holds_out(spark, odd, workdir):
    from regledger.plans import jobs
    from regledger.schema import SNAPSHOT_COLUMNS
    from regledger.testing import bag_difference, spark_bag

    recs = spark.read.parquet(f"{odd}/register_records.parquet")
    res = build.build_history(spark, workdir, records=recs, collapse_duplicates=True)
    held = res.quarantined().select("report_dt", *SNAPSHOT_COLUMNS)
    report = jobs.quarantine_report(spark, odd)
    assert report.columns == ["report_dt", *SNAPSHOT_COLUMNS, "n_variants"]
    only_report, only_build = bag_difference(spark_bag(report.drop("n_variants")), spark_bag(held))
    assert not only_report and not only_build, (only_report, only_build)
    # every listed key has as many rows that day as its count says, and more than one
    per_key = report.groupBy("report_dt", "ogrn_num").agg(F.count(F.lit(1)).alias("n"), F.max("n_variants").alias("m"))
    assert per_key.where("n <> m OR n < 2").count() == 0


def test_quarantine_report_on_hand_built_rows(spark):
    from pyspark.sql import types as T

    from regledger.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

    d1, d2 = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
    base = dict(zip(SNAPSHOT_COLUMNS, [dt.date(2020, 1, 1), 1, 1, 0, 0, 5, "7700000000", None, "Alpha"]))

    def row(day, key, name, bad=False, source="xml"):
        values = {**base, "ogrn_num": key, "client_nm": name}
        return (day, source, *[values[c] for c in SNAPSHOT_COLUMNS], bad)

    staged = spark.createDataFrame(
        [
            row(d1, "1", "Alpha"),
            row(d1, "1", "Alpha"),  # an exact copy collapses and is no conflict
            row(d1, "2", "Beta"),
            row(d1, "2", "beta"),  # case counts
            row(d1, "2", None),  # NULL is a value of its own
            row(d1, None, "x"),
            row(d1, None, "y"),  # rows without a key are never quarantined
            row(d2, "3", "Gamma"),
            row(d2, "3", "Delta"),
            row(d2, "4", "Bad", bad=True),  # a refused dump quarantines nothing
        ],
        T.StructType(
            [T.StructField("report_dt", T.DateType()), T.StructField("source", T.StringType())]
            + list(SNAPSHOT_SCHEMA.fields)
            + [T.StructField("bad", T.BooleanType())]
        ),
    )
    out = {(r.report_dt, r.ogrn_num, r.client_nm, r.n_variants) for r in build.quarantine_report(staged).collect()}
    assert out == {(d1, "2", "Beta", 3), (d1, "2", "beta", 3), (d1, "2", None, 3)}
