"""Column expressions shared by the register jobs (all JVM-side built-ins)."""

from regledger.functions.dates import iso_date, parse_date, previous_day
from regledger.functions.names import full_name, truncate_name
from regledger.functions.typing import typed_value_columns

__all__ = ["full_name", "iso_date", "parse_date", "previous_day", "truncate_name", "typed_value_columns"]
