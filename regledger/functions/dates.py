"""Date columns: the register writes dates day first, the history stores ISO dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day.month.year with one- or two-digit day and month and a four-digit year
DAY_FIRST_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Day-first date text, padded or not, to a date; NULL for anything else.

    Text that does not have the shape d.M.yyyy, or names no real calendar
    day (such as 31.02), gives NULL rather than an error.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d.M.yyyy"))


def previous_day(c: Column | str) -> Column:
    """The calendar day before a date: the last day of a version closed on it."""
    return F.date_sub(_col(c), 1)


def iso_date(c: Column | str) -> Column:
    """A date as year-month-day text, e.g. '5999-12-31'."""
    return F.date_format(_col(c), "yyyy-MM-dd")
