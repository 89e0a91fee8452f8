"""The staging table: the latest accepted snapshot, replaced on every load.

The table is a folder of versions like the history store: each accepted
snapshot is written to a new folder and a one-row pointer written after it
makes it current, so a refused or failed load leaves the previous content
readable and nothing of an earlier snapshot mixes into a later one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regledger.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from regledger.session import path_exists

_POINTER = T.StructType([T.StructField("seq", T.LongType()), T.StructField("path", T.StringType())])


class StagingTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _current(self):
        if not path_exists(self.spark, f"{self.base}/pointer"):
            return None
        pointers = self.spark.read.schema(_POINTER).json(f"{self.base}/pointer/*")
        rows = pointers.orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0] if rows else None

    def read(self) -> DataFrame:
        """The current content (empty before the first accepted snapshot)."""
        cur = self._current()
        if cur is None:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(cur.path)

    def replace(self, typed: DataFrame) -> None:
        """Make ``typed`` (the nine typed columns) the whole content."""
        cur = self._current()
        seq = (cur.seq if cur else 0) + 1
        path = f"{self.base}/data/s{seq:06d}-{uuid.uuid4().hex[:12]}"
        typed.select(*SNAPSHOT_COLUMNS).write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(seq, path)], _POINTER).coalesce(1).write.mode("errorifexists").json(
            f"{self.base}/pointer/s{seq:06d}-{uuid.uuid4().hex[:12]}"
        )

    def replace_if_valid(self, typed_with_flag: DataFrame) -> int:
        """Replace the content unless a row is flagged ``bad``; returns the
        number of bad rows (0 when the snapshot was accepted)."""
        n_bad = typed_with_flag.where("bad").count()
        if n_bad == 0:
            self.replace(typed_with_flag)
        return n_bad
