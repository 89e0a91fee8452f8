"""Multi-load builds against a brute-force fold of the reference steps."""

import duckdb
import pytest
from pyspark.sql import functions as F

from regledger.plans import build
from regledger.plans.reference_sql import HISTORY, csv_snapshot_of, merge_steps, snapshot_of
from regledger.testing import bag_difference, spark_bag


def _fold(folder, use_import=True, use_csv=True, use_xml=True, order=None):
    """Apply the merge steps load by load in DuckDB, by date or in the given order; returns (rows, reports)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("register_records", "snapshot_csv", "history_import"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    if use_import:
        con.execute(f"CREATE TABLE cur AS SELECT {HISTORY} FROM history_import")
    else:
        con.execute(f"CREATE TABLE cur AS SELECT {HISTORY} FROM history_import WHERE false")
    xml_days = [r[0] for r in con.sql("SELECT DISTINCT report_dt FROM register_records ORDER BY 1").fetchall()]
    csv_days = [r[0] for r in con.sql("SELECT DISTINCT report_dt FROM snapshot_csv ORDER BY 1").fetchall()]
    days = sorted(set((xml_days if use_xml else []) + ([d for d in csv_days if d not in xml_days] if use_csv else [])))
    reports = []
    for d in order or days:
        day = d.isoformat()
        if d in xml_days and use_xml:
            ctes, src = snapshot_of(day), "xml"
        else:
            ctes, src = csv_snapshot_of(day), "csv"
        n_bad = con.sql(f"WITH {ctes} SELECT count(*) FROM typed WHERE len(bad_cols) > 0").fetchall()[0][0]
        if n_bad:
            continue
        steps = merge_steps(day, ctes, "cur")
        removed = con.sql(
            f"WITH {steps} SELECT count(*) FROM h WHERE effective_to_dt = DATE '5999-12-31' AND "
            "(ogrn_num IS NULL OR ogrn_num NOT IN (SELECT ogrn_num FROM s WHERE ogrn_num IS NOT NULL))"
        ).fetchall()[0][0]
        changed, added = con.sql(f"WITH {steps} SELECT (SELECT count(*) FROM ins4), (SELECT count(*) FROM ins5)").fetchall()[0]
        con.execute(f"CREATE TABLE nxt AS WITH {steps} SELECT * FROM h4 UNION ALL SELECT * FROM ins5")
        con.execute("DROP TABLE cur")
        con.execute("ALTER TABLE nxt RENAME TO cur")
        reports.append((day, src, removed, changed, added))
    rows = con.sql(f"SELECT {HISTORY} FROM cur").fetchall()
    return rows, reports


def _bag_without_id(rows):
    from collections import Counter

    from regledger.testing import _norm

    return Counter(tuple(_norm(v) for v in r[1:]) for r in rows)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_full_build_equals_fold(spark, data_root, workdir, tables):
    folder = f"{data_root}/{tables}"
    rows, reports = _fold(folder)
    h = spark.read.parquet(f"{folder}/history_import.parquet")
    res = build.build_history(
        spark,
        workdir,
        h,
        csv_rows=spark.read.parquet(f"{folder}/snapshot_csv.parquet"),
        records=spark.read.parquet(f"{folder}/register_records.parquet"),
    )
    out = res.history()
    a, b = bag_difference(spark_bag(out, ("id",)), _bag_without_id(rows))
    assert not a and not b, (a, b)
    got = [
        (r.report_dt.isoformat(), r.source, r.removed, r.changed, r.added)
        for r in build.load_reports(res.store).orderBy("report_dt").collect()
    ]
    assert got == reports
    # ids: imported ids kept, new ids distinct and above the imported ones
    top = h.agg(F.max("id")).first()[0]
    assert out.join(h.select("id"), "id", "left_semi").count() == h.count()
    new = out.join(h.select("id"), "id", "left_anti")
    assert new.where(F.col("id") <= top).count() == 0
    assert out.select("id").distinct().count() == out.count()


def test_xml_only_build_equals_fold(spark, odd, workdir):
    rows, _ = _fold(odd, use_import=False, use_csv=False)
    res = build.build_history(spark, workdir, records=spark.read.parquet(f"{odd}/register_records.parquet"))
    a, b = bag_difference(spark_bag(res.history(), ("id",)), _bag_without_id(rows))
    assert not a and not b, (a, b)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_loads_of_any_date_equal_a_fold_in_order_of_arrival(spark, data_root, workdir, tables):
    recs = spark.read.parquet(f"{data_root}/{tables}/register_records.parquet")
    order = [r.report_dt for r in recs.groupBy("report_dt").agg(F.max("received_ts").alias("at")).orderBy("at", "report_dt").collect()]
    assert order != sorted(order)
    rows, reports = _fold(f"{data_root}/{tables}", use_import=False, use_csv=False, order=order)
    res = build.build_history(spark, workdir, records=recs, dump_files=recs, arrival_order=True, any_date=True)
    a, b = bag_difference(spark_bag(res.history(), ("id",)), _bag_without_id(rows))
    assert not a and not b, (a, b)
    got = {r.report_dt.isoformat(): (r.removed, r.changed, r.added) for r in build.load_reports(res.store).collect()}
    assert got == {d: tuple(n) for d, _, *n in reports}
    assert [r.report_dt for r in build.backdated_loads(res.store).collect()] == [d for i, d in enumerate(order) if i and d < max(order[:i])]


def test_restart_resumes_after_last_published_load(spark, odd, workdir):
    h = spark.read.parquet(f"{odd}/history_import.parquet")
    csv = spark.read.parquet(f"{odd}/snapshot_csv.parquet")
    recs = spark.read.parquet(f"{odd}/register_records.parquet")
    first = build.build_history(spark, workdir, h, csv_rows=csv, records=recs, max_loads=4)
    assert len(first.published) == 5  # the import and four loads
    # a stopped load: data written, never listed in the manifest
    first.history().limit(2).write.parquet(f"{workdir}/versions/v99999-stopped")
    second = build.build_history(spark, workdir, h, csv_rows=csv, records=recs)
    rows, reports = _fold(odd)
    a, b = bag_difference(spark_bag(second.history(), ("id",)), _bag_without_id(rows))
    assert not a and not b
    assert build.load_reports(second.store).count() == len(reports)


def test_keys_without_an_open_version_are_among_those_looked_up(spark, odd, workdir):
    tables = [spark.read.parquet(f"{odd}/{t}.parquet") for t in ("history_import", "snapshot_csv", "register_records")]
    res = build.build_history(spark, workdir, tables[0], csv_rows=tables[1], records=tables[2], max_loads=6)
    history, gone = res.history(), res.store.gone(res.published[-1])
    is_open = F.col("effective_to_dt") == F.lit("5999-12-31").cast("date")
    closed = history.where(~is_open & F.col("ogrn_num").isNotNull())
    last = closed.join(history.where(is_open), "ogrn_num", "left_anti")
    assert last.count() and not last.join(gone, "ogrn_num", "left_anti").count()
    assert gone.count() < closed.count() and not gone.where(is_open).count()


def test_versions_are_listed_in_load_order(spark, odd, workdir):
    res = build.build_history(spark, workdir, records=spark.read.parquet(f"{odd}/register_records.parquet"))
    v = build.versions(res.store).orderBy("version_no").collect()
    assert [r.version_no for r in v] == list(range(1, len(v) + 1))
    assert [r.report_dt for r in v] == sorted(r.report_dt for r in v)
    last = res.history()
    assert v[-1].n_rows == last.count()
    assert v[-1].n_open == last.where("effective_to_dt = DATE'5999-12-31'").count()


def test_published_registers_and_load_changes_equal_a_version_by_version_comparison(spark, odd, workdir):
    from regledger.schema import HISTORY_COLUMNS, OPEN_DATE

    h = spark.read.parquet(f"{odd}/history_import.parquet")
    recs = spark.read.parquet(f"{odd}/register_records.parquet")
    res = build.build_history(spark, workdir, h, records=recs)
    regs = res.store.published_registers()
    changes = res.store.load_changes()
    assert regs.columns == ["report_dt", "version_no", *HISTORY_COLUMNS]
    assert changes.columns == ["report_dt", "version_no", "change", *HISTORY_COLUMNS]
    got_open = {}
    for r in regs.collect():
        got_open.setdefault(r.version_no, []).append(tuple(r[c] for c in HISTORY_COLUMNS))
    got_change = {}
    for r in changes.collect():
        got_change.setdefault((r.version_no, r.change), []).append(tuple(r[c] for c in HISTORY_COLUMNS))
    entries = sorted(res.store.manifest().collect(), key=lambda r: r.version_no)
    before = []
    for entry in entries:
        rows = [tuple(r[c] for c in HISTORY_COLUMNS) for r in res.store.read(entry.asDict()).collect()]
        if entry.report_dt is not None:
            to = HISTORY_COLUMNS.index("effective_to_dt")
            ident = HISTORY_COLUMNS.index("id")
            open_now = [r for r in rows if r[to] == OPEN_DATE]
            open_before = {r[ident] for r in before if r[to] == OPEN_DATE}
            open_ids_now = {r[ident] for r in open_now}
            ids_before = {r[ident] for r in before}
            opened = [r for r in rows if r[ident] not in ids_before]
            closed = [r for r in rows if r[ident] in open_before and r[ident] not in open_ids_now]
            assert sorted(got_open.get(entry.version_no, []), key=repr) == sorted(open_now, key=repr)
            assert len(open_now) == entry.n_open
            assert sorted(got_change.get((entry.version_no, "opened"), []), key=repr) == sorted(opened, key=repr)
            assert sorted(got_change.get((entry.version_no, "closed"), []), key=repr) == sorted(closed, key=repr)
        before = rows
    # the odd tables make loads both open and close versions
    assert any(k[1] == "opened" for k in got_change) and any(k[1] == "closed" for k in got_change)
