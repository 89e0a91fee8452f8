"""Multi-load history builds: fold dumps into the version history load by load.

A build starts from an imported history (or from nothing), stages every
snapshot once, typed, in a table partitioned by report date.  The accepted
snapshots are compared in one pass (see :mod:`regledger.operators.load_series`),
and then each load publishes its result as a new version (see
:mod:`regledger.sources.store`), one report date at a time, so a stopped build
resumes after the last published load and never applies a load twice.

Sources of a load: a report date present in the XML records uses its XML
dump (every file of the date, flattened and typed); otherwise the legacy
CSV delivery of that date is used.  A snapshot holding a value that cannot
be typed refuses its load and leaves the history as it was.

Only load metadata reaches the driver: one row per report date.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regledger.operators.load_series import different_rows, merged_load, version_lives
from regledger.operators.records import flatten_records
from regledger.operators.snapshot import typed_snapshot
from regledger.schema import HISTORY_COLUMNS, KEY, SNAPSHOT_COLUMNS
from regledger.session import path_exists
from regledger.sources.store import HistoryStore, publish_plain

REFUSED_SCHEMA = "source string, report_dt date, reason string"
LOADS_AT_ONCE = 24  # snapshots compared in one pass; each adds a few columns to it


@dataclass
class Load:
    report_dt: _dt.date
    source: str
    n_rows: int = 0
    n_bad: int = 0
    arrival_ts: _dt.datetime | None = None
    refused: str | None = None


@dataclass
class BuildResult:
    store: HistoryStore
    loads: list[Load] = field(default_factory=list)
    published: list[dict] = field(default_factory=list)
    staged: DataFrame | None = None
    quarantine_path: str | None = None

    def history(self) -> DataFrame:
        return self.store.read()

    def quarantined(self) -> DataFrame | None:
        """Rows held out by duplicate collapsing in this run, with report_dt."""
        if self.quarantine_path is None:
            return None
        return self.store.spark.read.parquet(self.quarantine_path)

    def refused(self) -> list[Load]:
        return [ld for ld in self.loads if ld.refused]


def typed_xml_snapshots(records: DataFrame) -> DataFrame:
    """Typed snapshot rows of XML records: report_dt, the nine fields, bad.

    A record with more than one subject element fails the job.
    """
    return typed_snapshot(flatten_records(records, keep=["report_dt"]), keep=["report_dt"])


def typed_csv_snapshots(csv_rows: DataFrame) -> DataFrame:
    """Typed snapshot rows of CSV deliveries: report_dt, the nine fields, bad."""
    return typed_snapshot(csv_rows, keep=["report_dt"])


def stage_snapshots(
    spark: SparkSession,
    path: str,
    csv_rows: DataFrame | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Type every snapshot once and store it partitioned by report date.

    A report date with XML records takes them; its CSV rows are then left
    out.  Output columns: report_dt, source, the nine typed fields, bad.
    """
    parts = []
    xml_dates: list = []
    if records is not None:
        xml_dates = [r[0] for r in records.select("report_dt").distinct().collect()]
        parts.append(typed_xml_snapshots(records).withColumn("source", F.lit("xml")))
    if csv_rows is not None:
        csv = csv_rows.where(~F.col("report_dt").isin(xml_dates)) if xml_dates else csv_rows
        parts.append(typed_csv_snapshots(csv).withColumn("source", F.lit("csv")))
    if not parts:
        raise ValueError("no snapshots given")
    staged = parts[0]
    for p in parts[1:]:
        staged = staged.unionByName(p)
    staged.select("report_dt", "source", *SNAPSHOT_COLUMNS, "bad").write.mode("errorifexists").partitionBy(
        "report_dt", "source"
    ).parquet(path)
    return spark.read.parquet(path)


def plan_loads(staged: DataFrame, extra_dates: list[_dt.date] | None = None) -> list[Load]:
    """One load per staged report date, ascending; bad snapshots refused."""
    rows = (
        staged.groupBy("report_dt", "source")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"))
        .orderBy("report_dt")
        .collect()
    )
    loads = {r.report_dt: Load(r.report_dt, r.source, r.n, r.n_bad) for r in rows}
    for d in extra_dates or []:
        loads.setdefault(d, Load(d, "xml"))
    for ld in loads.values():
        if ld.n_bad:
            ld.refused = f"{ld.n_bad} rows hold values that cannot be typed"
    return [loads[d] for d in sorted(loads)]


def refuse_partial(loads: list[Load], dump_files: DataFrame, records: DataFrame) -> list[Load]:
    """Refuse empty dumps and dumps with a file that holds fewer records than
    its header declares."""
    found = records.groupBy("file_nm").agg(F.count(F.lit(1)).alias("found"))
    short = (
        dump_files.join(found, "file_nm", "left")
        .where(F.coalesce(F.col("found"), F.lit(0)) < F.col("declared_docs"))
        .groupBy("report_dt")
        .agg(F.count(F.lit(1)).alias("n_short"))
        .collect()
    )
    n_short = {r.report_dt: r.n_short for r in short}
    for ld in loads:
        if ld.refused:
            continue
        if ld.n_rows == 0:
            ld.refused = "empty dump"
        elif n_short.get(ld.report_dt):
            ld.refused = f"{n_short[ld.report_dt]} files hold fewer records than declared"
    return loads


def order_by_arrival(loads: list[Load], dump_files: DataFrame, latest: _dt.date | None = None, any_date: bool = False) -> list[Load]:
    """Take dumps in order of arrival (the latest landing time of their
    files), earlier report date first on ties, and refuse a dump dated on or
    before the latest one applied before it, unless ``any_date`` is welcome;
    ``latest`` is the newest date published so far."""
    arrivals = {
        r.report_dt: r.arrival_ts
        for r in dump_files.groupBy("report_dt").agg(F.max("received_ts").alias("arrival_ts")).collect()
    }
    for ld in loads:
        ld.arrival_ts = arrivals.get(ld.report_dt)
    far = _dt.datetime.max.replace(tzinfo=None)
    ordered = sorted(loads, key=lambda ld: ((ld.arrival_ts.replace(tzinfo=None) if ld.arrival_ts else far), ld.report_dt))
    for ld in ordered:
        if ld.refused or any_date:
            continue
        if latest is not None and ld.report_dt <= latest:
            ld.refused = f"dated on or before the latest applied dump {latest.isoformat()}"
            continue
        latest = ld.report_dt
    return ordered


def _conflict_counts(distinct: DataFrame, key: str, by: list[str]) -> DataFrame:
    """Keys (within ``by``) holding more than one distinct row, with that number."""
    return (
        distinct.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .where("n_variants > 1")
    )


def quarantine_conflicts(snapshot: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Collapse identical snapshot rows; split off keys with conflicting rows.

    Returns (clean snapshot, quarantined rows).  Both steps are aggregates
    that combine map-side, so a hot key costs one partial row per partition.
    """
    distinct = snapshot.select(*SNAPSHOT_COLUMNS).distinct()
    conflicts = _conflict_counts(distinct, key, []).select(key)
    clean = distinct.join(conflicts, key, "left_anti")
    held = distinct.join(conflicts, key, "left_semi")
    return clean, held


def quarantine_report(staged: DataFrame, key: str = KEY) -> DataFrame:
    """The rows a duplicate-collapsing build holds out of each load.

    Per report date of an accepted snapshot (one without a bad value), every
    distinct row of a key that has more than one distinct row that day, with
    the number of such rows.  Quarantine depends on each snapshot alone, so
    all dates are handled in one pass instead of load by load: one distinct
    and one count, both keyed by (report_dt, key) and combined map-side, and
    one join of the rows to the (small) list of conflicting keys.
    """
    refused = staged.where("bad").select("report_dt", "source").distinct()
    accepted = staged.join(refused, ["report_dt", "source"], "left_anti")
    distinct = accepted.select("report_dt", *SNAPSHOT_COLUMNS).distinct()
    conflicts = _conflict_counts(distinct, key, ["report_dt"])
    return distinct.join(conflicts, ["report_dt", key], "inner").select(
        "report_dt", *SNAPSHOT_COLUMNS, "n_variants"
    )


def build_history(
    spark: SparkSession,
    base: str,
    history_import: DataFrame | None = None,
    csv_rows: DataFrame | None = None,
    records: DataFrame | None = None,
    *,
    dump_files: DataFrame | None = None,
    reopen_returning: bool = False,
    collapse_duplicates: bool = False,
    refuse_partial_dumps: bool = False,
    arrival_order: bool = False,
    any_date: bool = False,
    replay: bool = False,
    max_loads: int | None = None,
    key: str = KEY,
) -> BuildResult:
    """Fold all snapshots into the history stored under ``base``.

    Starts from ``history_import`` (published as version 1) or from an empty
    history, unless ``base`` already holds published versions.  Which dates
    are published is read from the manifest, and only the others are typed.

    A sound delivery older than the latest published one, late or repaired,
    is refused with that reason.  With ``replay`` it is taken in instead:
    the history goes back to how it stood before that date, and all loads
    from there on are merged again.  Readers see the old history until the
    last of them is complete.

    With ``arrival_order`` dumps are merged as they arrived, and one that is
    older than a load before it is refused.  ``any_date`` merges it all the
    same, at its own date: versions that it lacks or changes then end on the
    day before it, even if they start later.

    ``max_loads`` bounds the number of loads this call applies.  The opt-in
    corrections are off by default, which reproduces the plain merge with
    all its quirks.
    """
    if refuse_partial_dumps and (dump_files is None or records is None):
        raise ValueError("refusing partial dumps needs dump_files and records")
    if arrival_order and dump_files is None:
        raise ValueError("arrival order needs dump_files")
    if any_date and not arrival_order:
        raise ValueError("loads of any date are taken in arrival order")
    if replay and (arrival_order or max_loads is not None):
        raise ValueError("a replay is in report-date order and complete")
    store = HistoryStore(spark, base)
    run = uuid.uuid4().hex[:12]
    line = store.line()
    published = {e["report_dt"] for e in line if e["report_dt"] is not None}
    latest = max(published, default=None)
    given = [df for df in (csv_rows, records, dump_files if refuse_partial_dumps else None) if df is not None]
    if csv_rows is None and records is None:
        raise ValueError("no snapshots given")
    offered = {r[0] for df in given for r in df.select("report_dt").distinct().collect()}

    def planned(dates: set, name: str) -> tuple[DataFrame | None, list[Load]]:
        if not dates:
            return None, []
        of = lambda df: None if df is None else df.where(F.col("report_dt").isin(sorted(dates)))
        staged = stage_snapshots(spark, f"{base}/staging/run-{run}-{name}", of(csv_rows), of(records))
        loads = plan_loads(staged, sorted(dates) if refuse_partial_dumps else None)
        return staged, refuse_partial(loads, of(dump_files), of(records)) if refuse_partial_dumps else loads

    staged, loads = planned(offered - published, "new")
    if arrival_order:
        loads = order_by_arrival(loads, dump_files, latest, any_date)
    late = [ld for ld in loads if not ld.refused and not any_date and latest is not None and ld.report_dt < latest]
    prev = line[-1] if line else None
    replaying = bool(replay and late)
    if replaying:
        start = min(ld.report_dt for ld in late)
        again = {d for d in published if d >= start}
        if again - offered:
            raise ValueError(f"a replay from {start} needs the deliveries of {sorted(again - offered)} too")
        more, repeated = planned(again, "again")
        staged = staged.unionByName(more)
        loads = sorted([*loads, *repeated], key=lambda ld: ld.report_dt)
        prev = next((e for e in reversed(line) if e["report_dt"] is None or e["report_dt"] < start), None)
    else:
        for ld in late:
            ld.refused = f"dated before the latest published load {latest.isoformat()}; a replay takes it in"
    if any(ld.refused for ld in loads):
        refused = [(ld.source, ld.report_dt, ld.refused) for ld in loads if ld.refused]
        spark.createDataFrame(refused, REFUSED_SCHEMA).coalesce(1).write.parquet(f"{base}/refused/run-{run}")

    result = BuildResult(store, loads, staged=staged)
    if collapse_duplicates:
        result.quarantine_path = f"{base}/quarantine/run-{run}"
    if not line and history_import is not None:
        prev = publish_plain(store, history_import.select(*HISTORY_COLUMNS), None, "import", None)
        result.published.append(prev)
    accepted = [ld for ld in loads if not ld.refused][:max_loads]
    for first in range(0, len(accepted), LOADS_AT_ONCE):
        some = accepted[first : first + LOADS_AT_ONCE]
        days = [ld.report_dt for ld in some]
        snapshots = staged.where(F.col("report_dt").isin(days))  # a date is staged from one source
        if collapse_duplicates:
            held = quarantine_report(snapshots, key).select(*SNAPSHOT_COLUMNS, "report_dt")
            held.write.mode("append").parquet(result.quarantine_path)
        history, gone = store.read(prev), store.gone(prev)
        stored = f"{base}/staging/run-{run}-from-{days[0]}"
        different_rows(history, snapshots, days, key).write.parquet(f"{stored}/rows")
        different = spark.read.parquet(f"{stored}/rows")
        version_lives(history, different, gone, days, key, reopen_returning, collapse_duplicates).write.parquet(f"{stored}/lives")
        lives = spark.read.parquet(f"{stored}/lives")
        max_ids = []
        for i, ld in enumerate(some):
            max_ids.append((prev or {}).get("max_id") or 0)
            number = line[-1]["version_no"] + first + i + 1 if replaying else None
            prev = store.publish(merged_load(lives, i, ld.report_dt, max_ids), ld.report_dt, ld.source, prev, number, commit=not replaying)
            result.published.append(prev)
    if replaying:
        store.commit(result.published)
    return result


def refused_loads(store: HistoryStore) -> DataFrame:
    """Every delivery that a run on this store refused and no run has taken in since: source, report_dt, reason."""
    if not path_exists(store.spark, f"{store.base}/refused"):
        return store.spark.createDataFrame([], REFUSED_SCHEMA)
    listed = store.spark.read.schema(REFUSED_SCHEMA).parquet(f"{store.base}/refused/*").distinct()
    return listed.join(store.manifest().select("report_dt"), "report_dt", "left_anti").select("source", "report_dt", "reason")


def load_reports(store: HistoryStore) -> DataFrame:
    """Per published load: report_dt, source, removed, changed, added, returned."""
    m = store.manifest().where(F.col("source").isin("csv", "xml"))
    return m.select(
        "report_dt",
        "source",
        F.col("removed").cast("bigint"),
        F.col("changed").cast("bigint"),
        F.col("added").cast("bigint"),
        F.col("returned").cast("bigint"),
    )


def backdated_loads(store: HistoryStore) -> DataFrame:
    """Published loads dated before an earlier one: version_no, report_dt, latest_dt (the newest date before them)."""
    before = Window.orderBy("version_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each load
    loads = store.manifest().select("version_no", "report_dt", F.max("report_dt").over(before).alias("latest_dt"))
    return loads.where("report_dt < latest_dt")


def versions(store: HistoryStore) -> DataFrame:
    """Per published version: version_no, report_dt, n_rows, n_open."""
    return store.manifest().select("version_no", "report_dt", "n_rows", "n_open")
