"""Catalog tables of the register: the staging table and the history table.

``tables_init`` creates both, empty and typed, as Parquet tables at given
locations, and leaves tables that already exist alone.  Jobs can then read
and write them by name (``spark.table``, ``insertInto``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from regledger.schema import HISTORY_SCHEMA, SNAPSHOT_SCHEMA


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def tables_init(
    spark: SparkSession,
    location: str,
    staging_table: str = "msp_transit",
    history_table: str = "msp",
) -> None:
    """Create the staging and history tables below ``location`` if absent."""
    base = location.rstrip("/")
    for name, schema in ((staging_table, SNAPSHOT_SCHEMA), (history_table, HISTORY_SCHEMA)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{base}/{name}'")
