"""Helpers to compare a job's result with reference SQL run by DuckDB.

Results are compared as bags of rows after normalising values to text, so
row order, partitioning and numeric widths do not matter.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("register_records", "dump_files", "snapshot_csv", "history_import")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v).lower()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return str(v)


def spark_bag(df: DataFrame, drop: tuple[str, ...] = ()) -> Counter:
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).toLocalIterator())


def duckdb_bag(sql: str, folder: str, drop: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    idx = [rel.columns.index(c) for c in cols]
    return cols, Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def bag_difference(left: Counter, right: Counter, limit: int = 5) -> tuple[list, list]:
    """Up to ``limit`` rows only in ``left`` and only in ``right``."""
    return list((left - right).elements())[:limit], list((right - left).elements())[:limit]
