"""Typing rules of the nine snapshot fields.

Every rule is a pair of expressions over the text value: the typed value
(NULL when the text does not fit) and a flag saying the text was a real
value that did not fit.  NULL and '' are both missing, never bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regledger.functions.dates import parse_date
from regledger.schema import SNAPSHOT_COLUMNS, TEXT_LIMITS

_INTEGER_TYPES = {
    "msp_type_flg": "smallint",
    "msp_category_flg": "smallint",
    "new_msp_flg": "smallint",
    "social_company_flg": "smallint",
    "employees_cnt": "int",
}


def _typed(name: str, text: Column) -> Column:
    if name == "msp_adding_dt":
        return parse_date(text)
    if name in _INTEGER_TYPES:
        # try_cast refuses fractions, words and out-of-range values
        return text.try_cast(_INTEGER_TYPES[name])
    limit = TEXT_LIMITS[name]
    return F.when(F.char_length(text) <= limit, text)


def typed_value_columns(prefix: str = "") -> list[tuple[str, Column, Column]]:
    """For each snapshot field: (name, typed value, is-bad flag).

    ``prefix`` names the text columns to read (``prefix + name``).
    """
    out = []
    for name in SNAPSHOT_COLUMNS:
        text = F.nullif(F.col(prefix + name), F.lit(""))
        typed = _typed(name, text)
        bad = text.isNotNull() & typed.isNull()
        out.append((name, typed, bad))
    return out
