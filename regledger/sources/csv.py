"""Nine-field snapshot CSV files: the interchange format between parser and loader.

Writing keeps what the register parser writes: a header line, fields in
schema order, embedded quotes doubled, leading and trailing spaces kept
(personal names start with a space), and NULL and '' both as an empty
field.  Reading goes by position, not by header names, treats an empty
field (quoted or not) as NULL and fails on a line with the wrong number of
fields, as a bulk load does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.schema import RAW_SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS

# Writer options that keep the parser's text exactly.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def snapshot_csv_write(raw: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write the nine text fields as header CSV to ``path``.

    The files are written beside ``path`` and take its place only once all
    are complete: a failed job leaves an earlier delivery as it was.  What
    was at ``path`` is kept under the same name with ``.replaced-`` and the
    run's id; remove it when no reader needs it.

    With ``partition_by`` (for example ``["report_dt"]``) each report date
    becomes its own folder of part files, every part with its header.
    """
    cols = (partition_by or []) + SNAPSHOT_COLUMNS
    writer = raw.select(*cols).write.mode("errorifexists").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark, run = raw.sparkSession, uuid.uuid4().hex[:12]
    where = lambda name: spark._jvm.org.apache.hadoop.fs.Path(name)
    path = path.rstrip("/")
    writer.csv(f"{path}.writing-{run}")
    files = where(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(where(path)) and not files.rename(where(path), where(f"{path}.replaced-{run}")):
        raise OSError(f"can't set the earlier files at {path} aside")
    if not files.rename(where(f"{path}.writing-{run}"), where(path)):
        raise OSError(f"can't move the new files to {path}; they are complete in {path}.writing-{run}")


def snapshot_csv_read(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The nine fields of every data line as text, read by position.

    Quoted fields may hold commas, quotes and (with ``multi_line``) line
    breaks.  A file read with ``multi_line`` is one task; turn it off for a
    single large file without embedded line breaks so Spark can split it.
    Partition folders such as ``report_dt=`` are kept as columns.
    """
    raw = (
        spark.read.schema(RAW_SNAPSHOT_SCHEMA)
        .options(
            header="true",
            enforceSchema="true",
            quote='"',
            escape='"',
            multiLine=str(multi_line).lower(),
            mode="FAILFAST",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            encoding="UTF-8",
        )
        .csv(path)
    )
    extra = [c for c in raw.columns if c not in SNAPSHOT_COLUMNS]
    return raw.select(*extra, *[F.nullif(F.col(c), F.lit("")).alias(c) for c in SNAPSHOT_COLUMNS])
