"""Versioned history store: each load publishes a complete new version.

Layout under a base folder (any Hadoop file system path)::

    versions/v00001-<run>/part=closed/*.parquet   versions closed by load 1
    versions/v00001-<run>/part=open/*.parquet     versions open after load 1
    manifest/v00001-<run>/part-*.json             one row describing version 1

A version is the list of closed-row segments of all earlier versions plus
the two folders its own load wrote.  Closed versions never change, so a
load writes only the rows it touched and the open register; earlier
segments are shared, never rewritten, and a history of many loads costs
each load only its new rows.  Every version stays readable as a whole.

A version's folder is new, never the one being read, and the version
becomes visible only when its manifest row is committed after the data.
Readers and restarts take the highest version with a manifest; a crashed or
stopped write leaves an unlisted folder behind and the previous version
stays current.  Reading the published version back also cuts the plan's
lineage from load to load.  The store assumes one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regledger.operators.diff import is_open
from regledger.operators.history import KEPT, TAG, report_counts
from regledger.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from regledger.session import path_exists

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version_no", T.IntegerType()),
        T.StructField("previous_no", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("n_closed", T.LongType()),
        T.StructField("report_dt", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_open", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("removed", T.LongType()),
        T.StructField("changed", T.LongType()),
        T.StructField("added", T.LongType()),
        T.StructField("returned", T.LongType()),
        T.StructField("published_ts", T.TimestampType()),
    ]
)


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField("report_dt", T.DateType()), T.StructField("version_no", T.IntegerType())] + list(schema.fields)
    )


class HistoryStore:
    """A folder of published history versions and their manifest."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def line(self) -> list[dict]:
        """Manifest rows of the newest version and those it was built on, oldest first.

        Versions that a replay has replaced are not among them.  There is one
        row for each load, so they fit on the driver.
        """
        if not path_exists(self.spark, f"{self.base}/manifest"):
            return []
        rows = {r.version_no: r.asDict() for r in self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.base}/manifest/*").collect()}
        line, number = [], max(rows, default=None)
        while number in rows:
            line.append(rows[number])
            number = rows[number]["previous_no"]
        return line[::-1]

    def manifest(self) -> DataFrame:
        """One row per version in the current line (empty when none is published)."""
        return self.spark.createDataFrame(self.line(), MANIFEST_SCHEMA)

    def latest(self) -> dict | None:
        """Manifest row of the newest complete version, or None."""
        return (self.line() or [None])[-1]

    def read(self, entry: dict | None = None) -> DataFrame:
        """The history of a version (the latest by default); empty if none."""
        entry = entry if entry is not None else self.latest()
        if entry is None or not entry["segments"]:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(*entry["segments"])

    def gone(self, entry: dict | None) -> DataFrame:
        """Closed versions of a published history, among them one for every key without an open version.

        A load replaces a version that it marks as superseded (flag 0) at
        once, so only the versions of removed entities (flag 1) can be a
        key's last.  An imported history keeps no such promise: all its
        closed versions are taken.
        """
        closed = [p for p in (entry["segments"] if entry else []) if p.endswith("/part=closed")]
        imported = [p for p in closed if "/versions/v00001-" in p]
        loaded = [p for p in closed if p not in imported]
        rows = self.spark.createDataFrame([], HISTORY_SCHEMA)
        read = self.spark.read.schema(HISTORY_SCHEMA)
        if imported:
            rows = read.parquet(*imported)
        if loaded:
            removed = read.parquet(*loaded).where("is_active_flg = 1")
            rows = rows.unionByName(removed) if imported else removed
        return rows

    def _load_entries(self) -> list:
        """Manifest rows of the loads (not the import), oldest first, with the previous max id."""
        rows = [Row(**r) for r in self.line()]
        out, prev_max = [], 0
        for r in rows:
            if r.report_dt is not None:
                out.append((r, prev_max))
            prev_max = max(prev_max, r.max_id or 0)
        return out

    def _read_parts(self, entries: list, part: str) -> DataFrame | None:
        """Rows of one part of the given versions, each with its version's
        report_dt, version_no and previous max id.

        All folders are read in one scan; each row finds its version through
        the folder it was read from, joined to the manifest rows, which number
        one per load and are broadcast.
        """
        listed = [(r, m) for r, m in entries if f"{r.path}/part={part}" in (r.segments or [])]
        if not listed:
            return None
        by_folder = self.spark.createDataFrame(
            [(r.path.rstrip("/").rsplit("/", 1)[-1], r.version_no, r.report_dt, m) for r, m in listed],
            "version_dir string, version_no int, report_dt date, prev_max_id long",
        )
        pattern = f"/(v[0-9]+-[0-9a-f]+)/part={part}/"
        rows = (
            self.spark.read.schema(HISTORY_SCHEMA)
            .parquet(*[f"{r.path}/part={part}" for r, _ in listed])
            .withColumn("version_dir", F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))
        )
        return rows.join(F.broadcast(by_folder), "version_dir")

    def published_registers(self) -> DataFrame:
        """The open register as each load published it: report_dt, version_no, the history columns.

        A load's version holds its whole open register in its own
        ``part=open`` folder, so the register at every report date is read
        as published, not rebuilt.
        """
        rows = self._read_parts(self._load_entries(), "open")
        if rows is None:
            return self.spark.createDataFrame([], _with_load(HISTORY_SCHEMA))
        return rows.select("report_dt", "version_no", *HISTORY_COLUMNS)

    def load_changes(self) -> DataFrame:
        """Per load, the versions it opened and closed: report_dt, version_no, change, the history columns.

        A load's ``part=closed`` folder holds exactly the versions it closed
        (with their new end date and flag); the versions it opened are the
        rows of its open register with ids above every earlier id.
        """
        entries = self._load_entries()
        parts = []
        opened = self._read_parts(entries, "open")
        if opened is not None:
            parts.append(opened.where(F.col("id") > F.col("prev_max_id")).withColumn("change", F.lit("opened")))
        closed = self._read_parts(entries, "closed")
        if closed is not None:
            parts.append(closed.withColumn("change", F.lit("closed")))
        if not parts:
            fields = _with_load(HISTORY_SCHEMA).fields
            schema = T.StructType(fields[:2] + [T.StructField("change", T.StringType())] + fields[2:])
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("report_dt", "version_no", "change", *HISTORY_COLUMNS)

    def publish(
        self,
        tagged: DataFrame,
        report_dt: _dt.date | None,
        source: str,
        previous: dict | None,
        version_no: int | None = None,
        commit: bool = True,
    ) -> dict:
        """Write a merged history (with ids and ``_tag``) as the next version.

        Without ``commit`` the version stays invisible until its manifest row
        is handed to :meth:`commit`.

        Row counts, open rows, the largest id and the load report are
        observed while the data is written, so no extra pass is needed.
        """
        version_no = version_no or (previous["version_no"] if previous else 0) + 1
        path = f"{self.base}/versions/v{version_no:05d}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"publish_{uuid.uuid4().hex}")
        # rows that were closed before this load live in earlier segments
        touched = tagged.where(F.col(TAG) != KEPT)
        observed = touched.observe(
            obs,
            F.count_if(~is_open()).alias("n_new_closed"),
            F.count_if(is_open()).alias("n_open"),
            F.max("id").alias("max_id"),
            *report_counts(),
        )
        part = F.when(is_open(), F.lit("open")).otherwise(F.lit("closed")).alias("part")
        observed.select(*HISTORY_COLUMNS, part).write.mode("errorifexists").partitionBy("part").parquet(path)
        m = obs.get
        prev_max = previous["max_id"] if previous else 0
        n_new_closed = int(m.get("n_new_closed") or 0)
        n_open = int(m.get("n_open") or 0)
        n_closed = (previous["n_closed"] if previous else 0) + n_new_closed
        segments = [p for p in (previous["segments"] if previous else []) if not p.endswith("/part=open")]
        if n_new_closed:
            segments.append(f"{path}/part=closed")
        if n_open:
            segments.append(f"{path}/part=open")
        entry = {
            "version_no": version_no,
            "previous_no": previous["version_no"] if previous else None,
            "path": path,
            "segments": segments,
            "n_closed": n_closed,
            "report_dt": report_dt,
            "source": source,
            "n_rows": n_closed + n_open,
            "n_open": n_open,
            "max_id": max(int(m.get("max_id") or 0), int(prev_max or 0)),
            "removed": int(m.get("removed") or 0),
            "changed": int(m.get("changed") or 0),
            "added": int(m.get("added") or 0),
            "returned": int(m.get("returned") or 0),
            "published_ts": _dt.datetime.now(_dt.timezone.utc),
        }
        if commit:
            self.commit([entry])
        return entry

    def commit(self, entries: list[dict]) -> None:
        """Make written versions visible, all at once: their manifest rows go into one new file."""
        rows = self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1)
        rows.write.mode("errorifexists").json(f"{self.base}/manifest/v{entries[-1]['version_no']:05d}-{uuid.uuid4().hex[:12]}")


def publish_plain(store: HistoryStore, history: DataFrame, report_dt, source: str, previous: dict | None) -> dict:
    """Publish a history that carries no load tags, an import, as the first version."""
    if previous is not None:
        raise ValueError("a history is imported before the first load")
    return store.publish(history.withColumn(TAG, F.lit(-1)), report_dt, source, previous)
