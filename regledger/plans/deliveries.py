"""Delivered snapshot CSV files: typed loading with refusal of bad deliveries.

Every delivery (one folder ``report_dt=<date>``) is read by position,
typed and length-checked.  A delivery holding any value that cannot be
typed is refused as a whole; the refusals and their numbers of bad rows
are returned for repair.  The staging table ends holding the accepted
delivery with the latest report date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.operators.snapshot import typed_snapshot
from regledger.schema import SNAPSHOT_COLUMNS
from regledger.session import work_dir
from regledger.sources.csv import snapshot_csv_read
from regledger.sources.staging import StagingTable


def load_deliveries(
    spark: SparkSession, root: str, staging: StagingTable | None = None
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with report_dt, refused deliveries with n_bad_rows).

    The files are parsed and typed once, into a table that all later steps read.
    """
    folder = work_dir(spark, "typed-deliveries")
    typed_snapshot(snapshot_csv_read(spark, root), keep=["report_dt"]).write.parquet(folder)
    typed = spark.read.parquet(folder)
    per_delivery = typed.groupBy("report_dt").agg(F.count_if("bad").alias("n_bad_rows"))
    refused = per_delivery.where("n_bad_rows > 0")
    accepted = typed.join(refused.select("report_dt"), "report_dt", "left_anti").select("report_dt", *SNAPSHOT_COLUMNS)
    if staging is not None:
        latest = accepted.agg(F.max("report_dt")).first()[0]
        if latest is not None:
            staging.replace(accepted.where(F.col("report_dt") == F.lit(latest)))
    return accepted, refused
