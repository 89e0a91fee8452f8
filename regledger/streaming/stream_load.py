"""Streaming register load: merge each dump as soon as all its files landed.

Records arrive in order of their landing time.  A file has landed once as
many records as its header declares are held, or once a record of a later
file has come, or when the input is drained: a file can hold fewer records
than declared, or none.  Each micro-batch is first held in a table partitioned
by batch id and report date: a replayed batch replaces its own partitions, so
holding is idempotent, and merged dumps are not read again.  The batch
function then merges, in report-date order, every dump whose files have
all arrived and whose earlier dumps are merged; a late file holds back the
dumps after it.  A dump with a value that cannot be typed, or without any
record, is refused and listed.  Progress lives in two places that survive a restart: the
stream's checkpoint (which input files were consumed) and the history
store's manifest (which loads were published), so a restarted stream
neither repeats nor skips a load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regledger.operators.history import assign_ids, merge_tagged
from regledger.operators.records import flatten_records
from regledger.operators.snapshot import typed_snapshot
from regledger.plans.build import REFUSED_SCHEMA
from regledger.schema import RECORD_FIELDS, SNAPSHOT_COLUMNS
from regledger.session import path_exists
from regledger.sources.store import HistoryStore

LANDED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_nm", T.StringType()),
        T.StructField("report_dt", T.DateType()),
        T.StructField("received_ts", T.TimestampType()),
        *RECORD_FIELDS,
    ]
)
HELD_SCHEMA = T.StructType([*LANDED_RECORD_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


class RegisterStreamLoad:
    """Merge complete dumps from a stream of landed records."""

    def __init__(self, spark: SparkSession, base: str, dump_files: DataFrame):
        self.spark = spark
        self.base = base.rstrip("/")
        self.store = HistoryStore(spark, f"{self.base}/history")
        self.held_path = f"{self.base}/held"
        # the expected files of each dump: one row per file
        self.dump_files = dump_files.select("file_nm", "report_dt", "received_ts", "declared_docs")
        self.refused: set = set()

    def _held(self, after=None) -> DataFrame:
        """The held records, if ``after`` is given only of dumps with a later report date."""
        if not path_exists(self.spark, self.held_path):
            return self.spark.createDataFrame([], HELD_SCHEMA)
        held = self.spark.read.schema(HELD_SCHEMA).parquet(self.held_path)
        return held if after is None else held.where(F.col("report_dt") > F.lit(after))

    def _complete_dates(self, after, drained: bool) -> list:
        """(report date, number of records) of the dumps ready to merge, in order
        of date: all files landed and every earlier dump merged (or ready)."""
        held = self._held(after).groupBy("file_nm").agg(F.count(F.lit(1)).alias("n"), F.max("received_ts").alias("at"))
        newest = held.agg(F.max("at")).first()[0]
        expected = self.dump_files if after is None else self.dump_files.where(F.col("report_dt") > F.lit(after))
        n = F.coalesce("n", F.lit(0))
        passed = F.col("n").isNotNull() & (F.col("received_ts") < F.lit(newest))
        whole = F.lit(drained) | (n >= F.col("declared_docs")) | passed
        per_date = (
            expected.join(held, "file_nm", "left")
            .groupBy("report_dt")
            .agg(F.bool_and(F.coalesce(whole, F.lit(False))).alias("complete"), F.sum(n).alias("n_records"))
            .orderBy("report_dt")
            .collect()
        )
        ready = []
        for r in per_date:
            if not r.complete:
                break  # a late file holds back this dump and every later one
            ready.append((r.report_dt, r.n_records))
        return ready

    def files_without_records(self) -> DataFrame:
        """Listed files of merged dumps of which no record has come: file_nm, report_dt."""
        merged = self.dump_files.join(self.store.manifest().select("report_dt"), "report_dt", "left_semi")
        return merged.join(self._held().select("file_nm"), "file_nm", "left_anti").select("file_nm", "report_dt")

    def _refuse(self, day, reason: str) -> None:
        """List a refused dump beside the history, where ``refused_loads`` finds it."""
        if day not in self.refused:
            self.refused.add(day)
            listed = self.spark.createDataFrame([("xml", day, reason)], REFUSED_SCHEMA).coalesce(1)
            listed.write.parquet(f"{self.store.base}/refused/stream-{uuid.uuid4().hex[:12]}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*[f.name for f in LANDED_RECORD_SCHEMA.fields])
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "report_dt")
            .parquet(self.held_path)
        )
        self.merge_ready()

    def merge_ready(self, drained: bool = False) -> None:
        """Merge every dump that is complete; ``drained`` says that no more records will come."""
        prev = self.store.latest()
        after = prev["report_dt"] if prev else None
        for day, n_records in self._complete_dates(after, drained):
            if not n_records:
                self._refuse(day, "no records")
                continue
            recs = self._held().where(F.col("report_dt") == F.lit(day))
            # Typed once: the merge reads its snapshot several times.
            path = f"{self.base}/typed/{uuid.uuid4().hex[:12]}"
            typed_snapshot(flatten_records(recs, keep=[]), keep=[]).write.parquet(path)
            typed = self.spark.read.parquet(path)
            n_bad = typed.where("bad").count()
            if n_bad:
                self._refuse(day, f"{n_bad} rows hold values that cannot be typed")
                continue
            snapshot, gone = typed.select(*SNAPSHOT_COLUMNS), self.store.gone(prev)
            tagged = merge_tagged(self.store.read(prev), snapshot, day, include_closed=False, gone=gone)
            tagged = assign_ids(tagged, (prev or {}).get("max_id") or 0)
            prev = self.store.publish(tagged, day, "xml", prev)

    def run(self, landing: str, checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
        """Consume all landed files (available-now trigger), take the input as drained and return the history."""
        stream = (
            self.spark.readStream.schema(LANDED_RECORD_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
        )
        q = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        self.merge_ready(drained=True)
        return self.store.read()
