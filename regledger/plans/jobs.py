"""Ready-to-run jobs over the register's stored tables.

Every job takes a session and the folder holding the tables (one Parquet
dataset per table, see :mod:`regledger.sources.tables`) and returns a
DataFrame.  Report dates and other settings are keyword arguments with the
values a monthly run uses as defaults.  Jobs that build histories publish
their versions below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regledger.functions import dates
from regledger.operators import checks, diff, history, intervals, known, membership, name_lookup, records, snapshot
from regledger.plans import build
from regledger.schema import HISTORY_COLUMNS, KEY, SNAPSHOT_COLUMNS
from regledger.session import work_dir
from regledger.sources import csv as csv_io
from regledger.sources.tables import read_table

FIRST_XML_LOAD = _dt.date(2024, 1, 10)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def typed_dump(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    """The XML dump of one report date, flattened and typed; a value that
    cannot be typed, or a record with two subjects, fails the job."""
    (recs,) = _tables(spark, folder, "register_records")
    flat = records.flatten_records(recs.where(F.col("report_dt") == F.lit(report_dt)))
    return snapshot.typed_or_fail(flat)


def _h_and_s(spark: SparkSession, folder: str, report_dt: _dt.date) -> tuple[DataFrame, DataFrame]:
    """The imported history and the dump of ``report_dt``, typed once into
    the staging table so that later steps read Parquet, not XML records."""
    from regledger.sources.staging import StagingTable

    (h,) = _tables(spark, folder, "history_import")
    staging = StagingTable(spark, work_dir(spark, "staging"))
    staging.replace(typed_dump(spark, folder, report_dt))
    return h, staging.read()


# --- records -----------------------------------------------------------


def record_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Entry date, four codes and headcount of every record, as text."""
    (recs,) = _tables(spark, folder, "register_records")
    return records.record_attributes(recs)


def required_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its five required attributes; fails if one is absent."""
    (recs,) = _tables(spark, folder, "register_records")
    return records.required_attributes(recs)


def missing_required_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Records lacking a required attribute (the side output of the check)."""
    (recs,) = _tables(spark, folder, "register_records")
    return records.missing_required(recs).select("file_nm", "doc_id")


def company_fields(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return records.company_fields(recs)


def proprietor_fields(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return records.proprietor_fields(recs)


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return records.flatten_records(recs)


def truncate_name(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return records.truncated_names(recs)


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return records.full_names(recs)


def subject_kind_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return records.subject_kind_mismatch(recs)


def null_key_records(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return records.null_key_records(records.flatten_records(recs))


def union_files(spark: SparkSession, folder: str, report_dt: _dt.date = _dt.date(2024, 3, 10)) -> DataFrame:
    """Records of every file of one dump, copies kept."""
    (recs,) = _tables(spark, folder, "register_records")
    return records.union_files(recs.where(F.col("report_dt") == F.lit(report_dt)))


def xml_typed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot rows of every dump, straight from the records."""
    (recs,) = _tables(spark, folder, "register_records")
    return snapshot.typed_or_fail(records.flatten_records(recs, keep=["report_dt"]), keep=["report_dt"])


def duplicate_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return checks.duplicate_snapshot_rows(records.flatten_records(recs, keep=["report_dt"]))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Removed, added and changed keys between consecutive dumps.

    The dumps are typed once into a table partitioned by report date, so the
    comparison reads Parquet instead of re-typing records for every step.
    """
    (recs,) = _tables(spark, folder, "register_records")
    staged = build.stage_snapshots(spark, work_dir(spark, "dumps"), records=recs)
    return diff.snapshot_diff(staged.select("report_dt", *SNAPSHOT_COLUMNS)).withColumnRenamed(KEY, "ogrn_num")


def history_as_known(spark: SparkSession, folder: str, refused: str | None = None) -> DataFrame:
    """The days each row of the XML dumps applied, and the time during which the dumps said so.

    Dumps with a value that cannot be typed don't count.  They are named in
    ``refused``, a new folder, by default one in the work folder, with the
    number of their bad rows.
    """
    (recs,) = _tables(spark, folder, "register_records")
    staged = build.stage_snapshots(spark, work_dir(spark, "known-dumps"), records=recs)
    dumps = staged.groupBy("report_dt").agg(F.count_if("bad").alias("n_bad"))
    bad = refused or work_dir(spark, "refused-dumps")
    dumps.where("n_bad > 0").write.parquet(bad)
    arrivals = recs.groupBy("report_dt").agg(F.max("received_ts").alias("arrived_ts"))
    named = F.broadcast(spark.read.parquet(bad))  # at most a row for each report date
    return known.history_as_known(*[d.join(named, "report_dt", "left_anti") for d in (staged, arrivals)])


def client_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers of the XML dumps for the clients named in the CSV deliveries."""
    csv, recs = _tables(spark, folder, "snapshot_csv", "register_records")
    return name_lookup.find_by_name(csv, records.flatten_records(recs, keep=[]))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted dump, the rows of keys a duplicate-collapsing build holds out.

    These are the keys whose conflicting rows ``collapse_duplicate_keys``
    quarantines instead of merging, found from the typed dumps alone, so a
    data team can review them without running or rereading a build.
    """
    (recs,) = _tables(spark, folder, "register_records")
    staged = build.stage_snapshots(spark, work_dir(spark, "quarantine"), records=recs)
    return build.quarantine_report(staged)


# --- dump files --------------------------------------------------------


def dump_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    files, recs = _tables(spark, folder, "dump_files", "register_records")
    return checks.dump_completeness(files, recs)


def duplicate_file_check(spark: SparkSession, folder: str) -> DataFrame:
    (recs,) = _tables(spark, folder, "register_records")
    return checks.duplicate_files(recs)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    (files,) = _tables(spark, folder, "dump_files")
    return checks.late_files(files)


# --- membership over all dumps -------------------------------------------


def _listed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The text rows of every dump; a date with XML records takes them, not its CSV rows."""
    csv, recs = _tables(spark, folder, "snapshot_csv", "register_records")
    dates = recs.select("report_dt").distinct()
    return records.flatten_records(recs, keep=["report_dt"]).unionByName(
        csv.join(F.broadcast(dates), "report_dt", "left_anti").select("report_dt", *SNAPSHOT_COLUMNS)
    )


def membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every entity's unbroken stays in the register, returns included."""
    return membership.membership_spells(_listed_rows(spark, folder))


def category_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How members entered, left, returned, stayed or changed category from dump to dump."""
    return membership.category_flows(_listed_rows(spark, folder))


def membership_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long new members stay in the register, by kind of subject."""
    return membership.membership_survival(_listed_rows(spark, folder))


def corrected_dumps(spark: SparkSession, folder: str, replaced: str | None = None) -> DataFrame:
    """Every dump with the latest version of each document.

    Rows of earlier versions are written to ``replaced``, a new folder, by
    default one in the work folder.
    """
    (recs,) = _tables(spark, folder, "register_records")
    current, earlier = records.latest_deliveries(recs)
    earlier.write.parquet(replaced or work_dir(spark, "replaced-rows"))
    return current


def field_change_log(spark: SparkSession, folder: str, unclear: str | None = None) -> DataFrame:
    """What changed for each entity from dump to dump, column by column.

    Entities with several different rows in a dump are listed in ``unclear``,
    a new folder, by default one in the work folder.
    """
    pairs = work_dir(spark, "neighbouring-rows")
    membership.neighbouring_rows(xml_typed_snapshot(spark, folder)).write.parquet(pairs)
    stored = spark.read.parquet(pairs)
    stored.where("NOT clear").select("report_dt", KEY).write.parquet(unclear or work_dir(spark, "unclear-keys"))
    return membership.field_changes(stored)


# --- CSV snapshots -------------------------------------------------------


def enforce_types(spark: SparkSession, folder: str) -> DataFrame:
    (rows,) = _tables(spark, folder, "snapshot_csv")
    return snapshot.enforce_types(rows, keep=["file_nm", "line_no"])


def snapshot_type_check(spark: SparkSession, folder: str) -> DataFrame:
    (rows,) = _tables(spark, folder, "snapshot_csv")
    return snapshot.type_errors(rows, keep=["file_nm", "line_no"])


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    (rows,) = _tables(spark, folder, "snapshot_csv")
    parsed = dates.parse_date(F.nullif(F.col("msp_adding_dt"), F.lit("")))
    return rows.select("file_nm", "line_no", parsed.alias("parsed_dt")).withColumn(
        "valid", F.col("parsed_dt").isNotNull()
    )


def snapshot_csv_write(
    spark: SparkSession, folder: str, report_dt: _dt.date = _dt.date(2024, 6, 10), target: str | None = None
) -> DataFrame:
    """Write one dump's flattened records as snapshot CSV and read it back."""
    (recs,) = _tables(spark, folder, "register_records")
    flat = records.flatten_records(recs.where(F.col("report_dt") == F.lit(report_dt)))
    target = target or work_dir(spark, "snapshot-csv")
    csv_io.snapshot_csv_write(flat, target)
    return csv_io.snapshot_csv_read(spark, target).select(*SNAPSHOT_COLUMNS)


def staging_replace(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Replace the staging table with each accepted delivery in date order."""
    from regledger.sources.staging import StagingTable

    (rows,) = _tables(spark, folder, "snapshot_csv")
    staging = StagingTable(spark, table_path or work_dir(spark, "staging"))
    days = [r[0] for r in rows.select("report_dt").distinct().orderBy("report_dt").collect()]
    for d in days:
        staging.replace_if_valid(snapshot.typed_snapshot(rows.where(F.col("report_dt") == F.lit(d))))
    return staging.read()


# --- history ---------------------------------------------------------------


def open_versions(spark: SparkSession, folder: str) -> DataFrame:
    (h,) = _tables(spark, folder, "history_import")
    return diff.open_versions(h)


def history_as_of(spark: SparkSession, folder: str, day: _dt.date = _dt.date(2023, 4, 1)) -> DataFrame:
    (h,) = _tables(spark, folder, "history_import")
    return history.as_of(h, day)


def previous_day(spark: SparkSession, folder: str) -> DataFrame:
    (h,) = _tables(spark, folder, "history_import")
    return h.select("id", dates.previous_day(F.col("effective_from_dt")).alias("prev_dt"))


def iso_date(spark: SparkSession, folder: str) -> DataFrame:
    (h,) = _tables(spark, folder, "history_import")
    return h.select("id", dates.iso_date(F.col("effective_to_dt")).alias("to_txt"))


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    (h,) = _tables(spark, folder, "history_import")
    return checks.history_integrity(h)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    names = ["register_records", "dump_files", "snapshot_csv", "history_import"]
    return diff.row_count(dict(zip(names, _tables(spark, folder, *names))))


# --- one load against the imported history ------------------------------


def removed_keys(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return diff.removed_keys(h, s)


def new_keys(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return diff.new_keys(h, s)


def rows_for_keys(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return diff.rows_for_keys(s, diff.new_keys(h, s))


def versions_for_keys(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return diff.versions_for_keys(h, diff.removed_keys(h, s))


def changed_keys(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return diff.changed_keys(h, s)


def union_distinct(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return diff.union_distinct(h, s)


def returned_entities(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return diff.returned_entities(h, s)


def close_removed(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return history.close_removed(h, s, report_dt)


def close_superseded(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return history.close_superseded(h, diff.changed_keys(h, s), report_dt)


def insert_changed(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return history.insert_changed(h, s, diff.changed_keys(h, s), report_dt)


def insert_new(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return history.insert_new(h, s, diff.new_keys(h, s))


def apply_snapshot(
    spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD, counts: Observation | None = None
) -> DataFrame:
    """The imported history after one dump; ``counts`` takes the removed, changed and added rows."""
    h, s = _h_and_s(spark, folder, report_dt)
    return history.apply_snapshot(h, s, report_dt, counts=counts)


def assign_ids(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    """The rows one load adds, with their new ids."""
    h, s = _h_and_s(spark, folder, report_dt)
    tagged = history.assign_ids(history.merge_tagged(h, s, report_dt), history.max_id(h))
    return tagged.where(F.col(history.TAG).isin(history.CHANGED, history.ADDED)).select(*HISTORY_COLUMNS)


def load_report(spark: SparkSession, folder: str, report_dt: _dt.date = FIRST_XML_LOAD) -> DataFrame:
    h, s = _h_and_s(spark, folder, report_dt)
    return history.load_report(h, s, report_dt)


# --- builds ------------------------------------------------------------------


def history_load_one(spark: SparkSession, folder: str, report_dt: _dt.date = _dt.date(2023, 7, 10)) -> DataFrame:
    """Apply one CSV delivery to the imported history and publish the result."""
    h, rows = _tables(spark, folder, "history_import", "snapshot_csv")
    res = build.build_history(
        spark, work_dir(spark, "history-load-one"), h, csv_rows=rows.where(F.col("report_dt") == F.lit(report_dt))
    )
    return res.history()


def history_build_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Fold every CSV delivery, in date order, into the imported history."""
    h, rows = _tables(spark, folder, "history_import", "snapshot_csv")
    return build.build_history(spark, work_dir(spark, "history-csv"), h, csv_rows=rows).history()


def _full_build(spark: SparkSession, folder: str) -> build.BuildResult:
    h, rows, recs = _tables(spark, folder, "history_import", "snapshot_csv", "register_records")
    return build.build_history(spark, work_dir(spark, "register-history"), h, csv_rows=rows, records=recs)


def register_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Imported history, then CSV deliveries, then XML dumps, load by load."""
    return _full_build(spark, folder).history()


def point_in_time_register(spark: SparkSession, folder: str) -> DataFrame:
    """The open register as published after every load of the full build.

    One row per open version and report date, read from each load's
    published version, so the register of any past date can be audited
    without replaying the loads up to it.
    """
    return _full_build(spark, folder).store.published_registers()


def history_diff_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load of the full build, every version it opened and every version it closed.

    Read from each load's published version, so a build can be audited
    entity by entity without rereading or replaying it.
    """
    return _full_build(spark, folder).store.load_changes()


def refused_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery that a build with all checks on would refuse, with each reason, for repair."""
    return checks.refused_deliveries(*_tables(spark, folder, "snapshot_csv", "register_records", "dump_files"))


def history_coalesce(spark: SparkSession, folder: str, aside: str | None = None) -> DataFrame:
    """The built history with versions joined that say the same and touch.

    Versions without a key or a sound interval are written to ``aside``, a
    new folder, by default one in the work folder.
    """
    condensed, unsound = intervals.coalesce_versions(_full_build(spark, folder).history())
    unsound.write.parquet(aside or work_dir(spark, "unsound-versions"))
    return condensed


def register_statistics(spark: SparkSession, folder: str, unclear: str | None = None) -> DataFrame:
    """Members and headcount on every report date, by kind and category, with subtotals.

    Keys with several different rows on a date are not counted but listed in
    ``unclear``, a new folder, by default one in the work folder.
    """
    csv, recs = _tables(spark, folder, "snapshot_csv", "register_records")
    dumps = csv.select("report_dt").union(recs.select("report_dt")).distinct()
    stored = work_dir(spark, "member-spans")
    intervals.member_spans(_full_build(spark, folder).history(), dumps).write.parquet(stored)
    spans = spark.read.parquet(stored)
    intervals.unclear_members(spans, dumps).write.parquet(unclear or work_dir(spark, "unclear-members"))
    return intervals.register_statistics(spans, dumps)


def load_report_series(spark: SparkSession, folder: str) -> DataFrame:
    """Removed, changed and added rows of every load of the full build."""
    return build.load_reports(_full_build(spark, folder).store).drop("returned")


def current_register(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions with a key after the full build."""
    return history.current_register(_full_build(spark, folder).history())


def _xml_build(spark: SparkSession, folder: str, name: str, **options) -> build.BuildResult:
    recs, files = _tables(spark, folder, "register_records", "dump_files")
    return build.build_history(spark, work_dir(spark, name), records=recs, dump_files=files, **options)


def xml_direct_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """History of the XML dumps alone, from an empty start."""
    return _xml_build(spark, folder, "xml-history").history()


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the XML history, read as of each load date, is not the dump loaded that day."""
    res = _xml_build(spark, folder, "xml-reconciliation")
    return membership.reconcile(res.history(), res.staged.join(res.store.manifest().select("report_dt"), "report_dt", "left_semi"))


def history_versioned_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The versions an XML build publishes: number, date, rows, open rows."""
    return build.versions(_xml_build(spark, folder, "xml-versions").store)


def reopen_returning(spark: SparkSession, folder: str) -> DataFrame:
    return _xml_build(spark, folder, "xml-reopen", reopen_returning=True).history()


def collapse_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _xml_build(spark, folder, "xml-collapse", collapse_duplicates=True).history()


def reject_out_of_order_load(spark: SparkSession, folder: str) -> DataFrame:
    return _xml_build(spark, folder, "xml-arrival", arrival_order=True).history()


def history_build_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """History of the XML dumps merged as they arrived, whatever their report dates."""
    (recs,) = _tables(spark, folder, "register_records")
    base = work_dir(spark, "xml-any-date")
    return build.build_history(spark, base, records=recs, dump_files=recs, arrival_order=True, any_date=True).history()


def refuse_partial_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _xml_build(spark, folder, "xml-complete", refuse_partial_dumps=True).history()
