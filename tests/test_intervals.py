"""Jobs over validity intervals and neighbouring dumps: hand-made rows, laws, and reference SQL on a stored history."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from regledger.operators import intervals, membership
from regledger.plans import jobs, reference_sql
from regledger.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, OPEN_DATE, SNAPSHOT_COLUMNS
from regledger.testing import bag_difference, spark_bag

D = dt.date


def history(spark, *rows):
    """Versions from (key, name, first day, last day) and, if given, other columns by name."""
    out = []
    for i, (key, name, start, end, *more) in enumerate(rows):
        values = dict.fromkeys(HISTORY_COLUMNS) | {"id": i, "ogrn_num": key, "client_nm": name, "effective_from_dt": start, "effective_to_dt": end, "is_active_flg": 1}
        out.append(tuple((values | (more[0] if more else {}))[c] for c in HISTORY_COLUMNS))
    return spark.createDataFrame(out, HISTORY_SCHEMA)


def dumps(spark, rows):
    """Typed dumps from (month, key, name)."""
    return spark.createDataFrame([(D(2024, m, 10), None, 1, 1, 2, 2, None, "7", k, n) for m, k, n in rows], f"report_dt date, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in HISTORY_SCHEMA if f.name in SNAPSHOT_COLUMNS)}")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_that_touch_are_joined(spark):
    h = history(
        spark,
        ("1", "a", D(2024, 1, 1), D(2024, 1, 31)),
        ("1", "a", D(2024, 2, 1), D(2024, 2, 1)),  # follows on
        ("1", "a", D(2024, 2, 3), OPEN_DATE),  # a day is missing before
        ("1", "a", D(2024, 3, 1), D(2024, 3, 2)),  # inside the open one
        ("1", "A", D(2024, 2, 2), D(2024, 2, 2)),  # says something else
        ("2", None, D(2024, 1, 5), D(2024, 1, 9)),
        ("2", None, D(2024, 1, 5), D(2024, 1, 9)),
        (None, "n", D(2024, 1, 1), OPEN_DATE),
        ("3", "n", None, OPEN_DATE),
        ("3", "n", D(2024, 1, 2), D(2024, 1, 1)),
    )
    condensed, aside = intervals.coalesce_versions(h)
    assert rows_of(condensed.select("ogrn_num", "client_nm", "effective_from_dt", "effective_to_dt", "n_versions")) == sorted(
        [("1", "a", D(2024, 1, 1), D(2024, 2, 1), 2), ("1", "a", D(2024, 2, 3), OPEN_DATE, 2), ("1", "A", D(2024, 2, 2), D(2024, 2, 2), 1), ("2", None, D(2024, 1, 5), D(2024, 1, 9), 2)], key=repr
    )
    assert [r.id for r in aside.orderBy("id").collect()] == [7, 8, 9] and aside.columns == h.columns
    again, _ = intervals.coalesce_versions(condensed)
    assert rows_of(again.drop("n_versions")) == rows_of(condensed.drop("n_versions"))


def test_client_status_on_the_edges_of_intervals(spark):
    first, last = D(2024, 3, 1), D(2024, 3, 31)
    kind = lambda inn, category: {"inn_num": inn, "msp_category_flg": category}
    h = history(
        spark,
        ("1", "x", first, last, kind("a", 1)),
        ("1", "y", last, OPEN_DATE, kind("a", 1)),  # same client, day and category under another name
        ("2", "z", D(2024, 3, 5), D(2024, 3, 6), kind("a", 2)),
        ("3", "z", D(2024, 3, 6), D(2024, 3, 6), kind("a", None)),
        (None, "keyless", first, last, kind("b", 3)),
        ("4", "never", last, first, kind("c", 3)),
        ("5", "no number", first, last, kind(None, 3)),
    )
    asked = [("a", D(2024, 2, 29), False, 0, None), ("a", first, True, 1, 1), ("a", D(2024, 3, 5), True, 2, None), ("a", D(2024, 3, 6), True, 3, None), ("a", last, True, 1, 1), ("a", OPEN_DATE, True, 1, 1), ("b", first, True, 0, 3), ("c", first, False, 0, None), ("d", first, False, 0, None), (None, first, None, 0, None), ("a", first, True, 1, 1)]
    deals = spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(asked)], "deal int, inn_num string, deal_dt date")
    assert rows_of(intervals.client_status(deals, h)) == sorted([(i, *r) for i, r in enumerate(asked)], key=repr)


def test_spells_with_returns(spark):
    rows = [(m, k, "n") for k, months in {"1": (1, 2, 2, 4, 6), "2": (6,), "3": (1, 2, 4, 6), "": (1,), "4": (2,)}.items() for m in months] + [(1, None, "n")]
    got = membership.membership_spells(dumps(spark, rows))
    day = lambda m: D(2024, m, 10)
    # Months 1, 2, 4 and 6 have dumps, so 2 and 4 are neighbours.
    assert rows_of(got) == sorted([("1", day(1), day(6), 4, False, True), ("2", day(6), day(6), 1, False, True), ("3", day(1), day(6), 4, False, True), ("4", day(2), day(2), 1, False, False)], key=repr)
    gone = membership.membership_spells(dumps(spark, [r for r in rows if r[:2] not in ((2, "1"), (4, "1"))]))
    assert [tuple(r) for r in gone.where("ogrn_num = '1'").orderBy("first_dt").collect()] == [("1", day(1), day(1), 1, False, False), ("1", day(6), day(6), 1, True, True)]


def text_rows(spark, rows):
    """Text rows of dumps from (month, key, kind, category)."""
    values = [(D(2024, m, 10), *[{"ogrn_num": k, "msp_type_flg": t, "msp_category_flg": c}.get(x) for x in SNAPSHOT_COLUMNS]) for m, k, t, c in rows]
    return spark.createDataFrame(values, f"report_dt date, {', '.join(f'{c} string' for c in SNAPSHOT_COLUMNS)}")


def test_flows_between_categories(spark):
    rows = [(1, "a", "1", "1"), (2, "a", "1", "2"), (4, "a", "1", "2"), (1, "b", "1", "1"), (4, "b", "1", "1"), (2, "c", "1", "x"), (2, "d", "1", "1"), (2, "d", "1", "3"), (4, "d", "1", "1"), (1, "", "1", "1"), (1, None, "1", "1")]
    day = lambda m: D(2024, m, 10)
    want = [(day(1), "new", "1", 2), (day(2), "1", "2", 1), (day(2), "1", "left", 1), (day(2), "new", "unclear", 2), (day(4), "2", "2", 1), (day(4), "left", "1", 1), (day(4), "unclear", "left", 1), (day(4), "unclear", "1", 1)]
    assert rows_of(membership.category_flows(text_rows(spark, rows))) == sorted(want, key=repr)


def test_survival_of_new_members(spark):
    listed = {"old": (1, 2), "a": (2,), "b": (2, 3, 4), "c": (2, 3, 4, 5), "d": (5,), "e": (3, 5), "f": (3, 4, 5)}
    rows = [(m, k, "2" if k == "f" else "1", "1") for k, months in listed.items() for m in months]
    # Of kind 1: a and e ended after 1 dump, b after 3; c was seen for 4 and d for 1, and both are still listed.
    want = [(1, 1, 5, 2, 0.6), (1, 2, 2, 0, 0.6), (1, 3, 2, 1, 0.3), (1, 4, 1, 0, 0.3), (2, 1, 1, 0, 1.0), (2, 2, 1, 0, 1.0), (2, 3, 1, 0, 1.0)]
    got = rows_of(membership.membership_survival(text_rows(spark, rows)))
    assert [r[:4] for r in got] == [r[:4] for r in want] and [r[4] for r in got] == pytest.approx([r[4] for r in want])


def test_a_document_delivered_again_replaces_the_earlier_one(spark):
    from regledger.operators.records import latest_deliveries
    from regledger.schema import RECORD_FIELDS

    at = lambda d: dt.datetime(2024, 2, d)
    record = lambda file, day, doc, name: (file, D(2024, 1, 10), at(day), doc, None, *["1"] * 6, [("7", "1", name)], None)
    rows = [record("a", 1, "x", "old"), record("b", 2, "x", "new"), record("b", 2, "x", "new"), record("b", 2, "x", "newer"), record("a", 1, "y", "only"), record("c", 2, "z", "c"), record("d", 2, "z", "d")]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_FIELDS)
    current, replaced = latest_deliveries(spark.createDataFrame(rows, f"file_nm string, report_dt date, received_ts timestamp, {kinds}"))
    assert rows_of(current.select("doc_id", "file_nm", "client_nm")) == [("x", "b", "new"), ("x", "b", "newer"), ("y", "a", "only"), ("z", "d", "d")]
    assert rows_of(replaced.select("doc_id", "file_nm", "client_nm")) == [("x", "a", "old"), ("z", "c", "c")]


def test_field_changes_between_neighbours(spark):
    rows = [(1, "1", "a"), (2, "1", "A"), (3, "1", "A"), (3, "2", "x"), (1, "2", "y"), (1, "3", None), (2, "3", ""), (3, "3", "b"), (3, "3", "c"), (2, None, "q"), (1, None, "r"), (1, "1", "a")]
    pairs = membership.neighbouring_rows(dumps(spark, rows))
    assert rows_of(membership.field_changes(pairs)) == [(D(2024, 2, 10), "1", "client_nm", "a", "A"), (D(2024, 2, 10), "3", "client_nm", None, "")]
    assert rows_of(pairs.where("NOT clear").select("report_dt", "ogrn_num")) == [(D(2024, 3, 10), "3")]


def test_reconciliation_names_what_differs(spark):
    loaded = dumps(spark, [(1, "1", "a"), (2, "1", "a"), (2, "2", "b"), (2, "3", "c"), (2, "3", "c"), (2, "3", "d"), (2, None, "n")])
    like = {"msp_type_flg": 1, "msp_category_flg": 1, "new_msp_flg": 2, "social_company_flg": 2, "inn_num": "7"}
    h = history(spark, ("1", "a", D(2024, 1, 10), OPEN_DATE, like), ("2", "b", None, OPEN_DATE, like), ("3", "c", D(2024, 1, 10), OPEN_DATE, like))
    day = lambda m: D(2024, m, 10)
    assert rows_of(membership.reconcile(h, loaded)) == sorted([(day(2), "2", "missing", 1, 0), (day(1), "3", "extra", 0, 1), (day(2), "3", "differs", 2, 1)], key=repr)
    # Versions are shuffled before they are laid out on dates.
    plan = membership.reconcile(h, loaded)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning(msp_adding_dt")


@pytest.fixture(scope="module")
def stored(spark, odd):
    """The imported history, deals and dates, in Spark and in DuckDB."""
    h = spark.read.parquet(f"{odd}/history_import.parquet")
    csv = spark.read.parquet(f"{odd}/snapshot_csv.parquet")
    con = duckdb.connect()
    deals = "SELECT file_nm, line_no, CAST(make_date(2022 + line_no % 3, 1 + line_no % 12, 10) AS DATE) AS deal_dt, nullif(inn_num, '') AS inn_num FROM"
    for name in ("history_import", "snapshot_csv", "register_records"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    con.execute("CREATE VIEW history AS SELECT * FROM history_import")
    con.execute(f"CREATE VIEW deals AS {deals} snapshot_csv")
    con.execute("CREATE VIEW dumps AS SELECT DISTINCT CAST(make_date(2022 + i // 12, 1 + i % 12, 10) AS DATE) AS report_dt FROM range(30) t(i)")
    asked = csv.selectExpr("file_nm", "line_no", "make_date(2022 + line_no % 3, 1 + line_no % 12, 10) AS deal_dt", "nullif(inn_num, '') AS inn_num")
    days = spark.range(30).selectExpr("make_date(int(2022 + id div 12), int(1 + id % 12), 10) AS report_dt")
    return h, asked, days, con


def equal(df, con, sql):
    from collections import Counter

    from regledger.testing import _norm

    rel = con.sql(sql)
    assert df.columns == rel.columns
    only_job, only_sql = bag_difference(spark_bag(df), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall()))
    assert not only_job and not only_sql, (only_job, only_sql)


def test_stored_history_equals_reference_sql(spark, stored):
    h, deals, days, con = stored
    equal(intervals.coalesce_versions(h)[0], con, reference_sql.COALESCED_HISTORY_SQL)
    equal(intervals.client_status(deals, h), con, reference_sql.CLIENT_STATUS_SQL)
    spans = intervals.member_spans(h, days)
    equal(intervals.register_statistics(spans, days), con, reference_sql.REGISTER_STATISTICS_SQL)
    unclear = intervals.unclear_members(spans, days)
    assert unclear.count() and not unclear.join(h, "ogrn_num", "left_anti").count()


def test_reconciliation_equals_reference_sql(spark, stored, odd):
    con = stored[3]
    loaded = jobs.xml_typed_snapshot(spark, odd)
    con.execute(f"CREATE VIEW loaded AS {reference_sql.XML_TYPED_SNAPSHOT_SQL}")
    built = jobs.xml_direct_history_build(spark, odd)
    con.register("built", built.drop("processed_dttm").withColumn("effective_to_dt", F.least("effective_to_dt", F.lit(D(2200, 1, 1)))).toPandas())
    con.execute("CREATE TABLE kept AS SELECT * FROM built")
    con.execute("CREATE OR REPLACE VIEW history AS SELECT * REPLACE (CAST(effective_from_dt AS DATE) AS effective_from_dt, CAST(effective_to_dt AS DATE) AS effective_to_dt, CAST(msp_adding_dt AS DATE) AS msp_adding_dt) FROM kept")
    equal(membership.reconcile(built, loaded), con, reference_sql.RECONCILIATION_SQL)
