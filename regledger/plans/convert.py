"""Register dumps to snapshot files: the XML-to-CSV conversion job.

Reads every dump file under a folder (laid out as ``report_dt=<date>``
folders), checks the required attributes and the single subject element,
flattens the records to the nine text fields and writes one header CSV per
report date.  The whole job is narrow: a record maps to one line, and files
are read and written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regledger.operators.records import flatten_records
from regledger.schema import SNAPSHOT_COLUMNS
from regledger.sources.csv import snapshot_csv_read, snapshot_csv_write
from regledger.sources.xml import xml_record_scan


def register_xml_to_csv(
    spark: SparkSession, dump_sources: list[tuple[str, str]], target: str
) -> DataFrame:
    """Convert the dumps and return the written CSV read back as text.

    ``dump_sources`` pairs folders with the encoding their files declare.
    A record lacking a required attribute, or holding two subjects, fails
    the job before anything is written.
    """
    recs = xml_record_scan(spark, dump_sources)
    flat = flatten_records(recs, keep=["report_dt"], check_required=True)
    snapshot_csv_write(flat, target, partition_by=["report_dt"])
    back = snapshot_csv_read(spark, target)
    return back.select("report_dt", *SNAPSHOT_COLUMNS)
