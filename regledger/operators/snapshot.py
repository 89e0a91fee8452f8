"""Typing and validation of nine-field text snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regledger.functions.typing import typed_value_columns
from regledger.schema import SNAPSHOT_COLUMNS


def enforce_types(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the nine text fields, marking every value that does not fit.

    Output: the ``keep`` columns, the nine typed columns (NULL where missing
    or bad) and ``bad_cols``, the names of the bad fields in column order.
    """
    keep = keep if keep is not None else []
    rules = typed_value_columns()
    # array_except drops the NULL entries and keeps column order; unlike a
    # lambda filter it stays inside generated code
    bad_cols = F.array_except(
        F.array(*[F.when(bad, F.lit(name)) for name, _, bad in rules]), F.array(F.lit(None).cast("string"))
    )
    return raw.select(*keep, *[typed.alias(name) for name, typed, _ in rules], bad_cols.alias("bad_cols"))


def type_errors(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per value that cannot be typed: the ``keep`` columns, column_nm, value_txt."""
    keep = keep if keep is not None else []
    rules = typed_value_columns()
    found = F.array(
        *[
            F.when(bad, F.struct(F.lit(name).alias("column_nm"), F.col(name).alias("value_txt")))
            for name, _, bad in rules
        ]
    )
    exploded = raw.select(*keep, F.explode(F.filter(found, lambda x: x.isNotNull())).alias("e"))
    return exploded.select(*keep, "e.column_nm", "e.value_txt")


def typed_or_fail(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed snapshot; the job fails on the first value that cannot be typed.

    The check is part of every output column, so it runs whichever columns
    a later step keeps, and the typing is computed once per row.
    """
    typed = enforce_types(raw, keep)
    bad = F.size("bad_cols") > 0
    fail = F.raise_error(F.concat(F.lit("snapshot value cannot be typed: "), F.array_join("bad_cols", ",")))
    return typed.select(
        *(keep or []), *[F.when(bad, fail).otherwise(F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS]
    )


def typed_snapshot(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed snapshot with the ``bad`` flag kept, for loads that refuse bad deliveries."""
    typed = enforce_types(raw, keep)
    return typed.select(*(keep or []), *SNAPSHOT_COLUMNS, (F.size("bad_cols") > 0).alias("bad"))
