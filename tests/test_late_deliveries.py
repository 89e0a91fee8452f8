"""Late, repaired and half-arrived deliveries, and failures that must leave files alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regledger.operators.records import flatten_records
from regledger.plans import build
from regledger.schema import HISTORY_COLUMNS, RAW_SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS
from regledger.sources.csv import snapshot_csv_read, snapshot_csv_write
from regledger.sources.xml import unfinished_files
from regledger.streaming import stream_load
from regledger.streaming.stream_load import LANDED_RECORD_SCHEMA, RegisterStreamLoad

MAY, JUNE, JULY = (dt.date(2023, m, 10) for m in (5, 6, 7))


def delivery(day, *keys, headcount="5"):
    return [(day, "1.2.2020", "1", "1", "2", "2", headcount, "77", k, f"Firm {k}") for k in keys]


@pytest.fixture()
def rows(spark):
    schema = "report_dt date, " + ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS)
    return lambda *parts: spark.createDataFrame([r for p in parts for r in p], schema)


def bag(df):
    return sorted(map(str, df.drop("id").collect()))


def test_repaired_delivery_is_listed_then_replayed(spark, workdir, rows):
    may, july = delivery(MAY, "a", "b"), delivery(JULY, "b", "d")
    bad, good = delivery(JUNE, "a", "c", headcount="many"), delivery(JUNE, "a", "c")
    run = lambda folder, df, **options: build.build_history(spark, f"{workdir}/{folder}", csv_rows=df, **options)
    first = run("x", rows(may, bad, july))
    assert [ld.report_dt for ld in first.refused()] == [JUNE]
    again = run("x", rows(may, good, july))
    assert not again.published and "replay" in again.refused()[0].refused
    assert {(r.report_dt, r.source) for r in build.refused_loads(first.store).collect()} == {(JUNE, "csv")}
    before = bag(first.store.read())
    replayed = run("x", rows(may, good, july), replay=True)
    whole = run("y", rows(may, good, july))
    assert bag(replayed.history()) == bag(whole.history()) != before
    assert sorted(build.load_reports(replayed.store).collect()) == sorted(build.load_reports(whole.store).collect())
    assert build.refused_loads(first.store).count() == 0
    rerun = run("x", rows(may, good, july))
    assert rerun.staged is None and not rerun.published and not rerun.refused()  # nothing new: nothing typed
    assert rerun.history().columns == HISTORY_COLUMNS


def record(name, day, at, key):
    company = [{"inn": "77", "ogrn": key, "short_nm": f"Firm {key}"}]
    return dict(file_nm=name, report_dt=day, received_ts=at, doc_id=key, state_dt="1.5.2023", adding_dt="1.2.2020", subject_type_cd="1",
        category_cd="1", new_flag_cd="2", social_flag_cd="2", headcount=None, company=company, proprietor=None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_second_subject_fails_in_any_session(spark, ansi):
    two = record("f", MAY, None, "a")
    two["proprietor"] = [{"inn": "1", "ogrnip": "2", "person_name": []}]
    one = record("f", MAY, None, "b")
    more = record("f", MAY, None, "c")
    more["company"] = more["company"] * 2
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert flatten_records(spark.createDataFrame([one], LANDED_RECORD_SCHEMA)).count() == 1
        for bad in (two, more):
            with pytest.raises(Exception, match="more than one subject"):
                flatten_records(spark.createDataFrame([bad], LANDED_RECORD_SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_stream_waits_for_whole_files(spark, workdir):
    t = [dt.datetime(2023, 5, 11, h) for h in range(4)]
    files = spark.createDataFrame([("f1", MAY, t[0], 3), ("f2", MAY, t[1], 5), ("f3", JUNE, t[2], 1)], "file_nm string, report_dt date, received_ts timestamp, declared_docs int")
    # f2 holds fewer records than it declares.
    batches = [[("f1", MAY, t[0], "a"), ("f1", MAY, t[0], "b")], [("f1", MAY, t[0], "c"), ("f2", MAY, t[1], "d")], [("f2", MAY, t[1], "e")], [("f3", JUNE, t[2], "a")]]
    seen = []
    for i, rows in enumerate(batches):
        load = RegisterStreamLoad(spark, workdir, files)  # a restart before each batch
        load.process_batch(spark.createDataFrame([record(*r) for r in rows], LANDED_RECORD_SCHEMA), i)
        seen.append(load.store.read().where("effective_to_dt = '5999-12-31'").count())
    assert seen == [0, 0, 0, 1]
    assert load.store.read().select("ogrn_num").distinct().count() == 5


def test_stream_goes_on_without_missing_records(spark, workdir):
    t = [dt.datetime(2023, 4, 11, h) for h in range(5)]
    april = dt.date(2023, 4, 10)
    listed = [("none", april, t[0], 4), ("f1", MAY, t[1], 1), ("empty", MAY, t[2], 2), ("bad", JUNE, t[3], 1), ("f2", JULY, t[4], 1)]
    files = spark.createDataFrame(listed, "file_nm string, report_dt date, received_ts timestamp, declared_docs int")
    load = RegisterStreamLoad(spark, workdir, files)
    load.merge_ready()  # nothing has landed yet
    untyped = record("bad", JUNE, t[3], "b") | {"headcount": "many"}
    load.process_batch(spark.createDataFrame([record("f1", MAY, t[1], "a"), untyped, record("f2", JULY, t[4], "c")], LANDED_RECORD_SCHEMA), 0)
    assert load.store.latest() is None
    load.merge_ready(drained=True)
    load.merge_ready(drained=True)
    assert sorted(r.ogrn_num for r in load.store.read().collect()) == ["a", "c"]
    assert [tuple(r) for r in load.files_without_records().collect()] == [("empty", MAY)]
    refused = {r.report_dt: r.reason for r in build.refused_loads(load.store).collect()}
    assert refused == {april: "no records", JUNE: "1 rows hold values that cannot be typed"}


def test_stream_merges_a_stored_typed_dump(spark, workdir, monkeypatch):
    merge, read = stream_load.merge_tagged, []
    monkeypatch.setattr(stream_load, "merge_tagged", lambda history, snapshot, *a, **k: read.extend(snapshot.inputFiles()) or merge(history, snapshot, *a, **k))
    at = dt.datetime(2023, 5, 11)
    files = spark.createDataFrame([("f1", MAY, at, 1)], "file_nm string, report_dt date, received_ts timestamp, declared_docs int")
    load = RegisterStreamLoad(spark, workdir, files)
    load.process_batch(spark.createDataFrame([record("f1", MAY, at, "a")], LANDED_RECORD_SCHEMA), 0)
    assert read and not [p for p in read if "/held/" in p]
    assert [r.ogrn_num for r in load.store.read().collect()] == ["a"]


def test_failed_conversion_leaves_the_delivery(spark, workdir):
    good = spark.createDataFrame([("1.2.2020", "1", "1", "2", "2", "5", "77", "a", ' Name, "x"')], RAW_SNAPSHOT_SCHEMA)
    snapshot_csv_write(good, f"{workdir}/out")
    bad = good.withColumn("client_nm", F.raise_error(F.lit("broken record")).cast("string"))
    with pytest.raises(Exception, match="broken record"):
        snapshot_csv_write(bad, f"{workdir}/out")
    assert snapshot_csv_read(spark, f"{workdir}/out").collect() == good.collect()
    snapshot_csv_write(good.union(good), f"{workdir}/out")
    assert snapshot_csv_read(spark, f"{workdir}/out").count() == 2


def test_only_files_without_a_closing_root_are_unfinished(spark, tmp_path):
    whole = "<Файл><Документ a='1'/></Файл>"
    texts = {"plain": whole, "comment": whole + "\n<!-- sent > twice -->\n", "tab": whole + "\t", "spaced": whole[:-1] + " >", "broken": whole[:-1] + "\n>", "cut": whole[:-9], "half": whole[:-1]}
    for name, text in texts.items():
        for encoding in ("utf-8", "windows-1251"):
            folder = tmp_path / encoding
            folder.mkdir(exist_ok=True)
            (folder / f"{name}.xml").write_bytes(text.encode(encoding))
    for encoding in ("utf-8", "windows-1251"):
        found = {r.file_path.rsplit("/", 1)[-1] for r in unfinished_files(spark, str(tmp_path / encoding), encoding, "Файл").collect()}
        assert found - {"half.xml"} == {"cut.xml"}
