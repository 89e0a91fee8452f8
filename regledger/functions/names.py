"""Name columns of register records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_LIMIT = 150


def truncate_name(c: Column | str, n: int = NAME_LIMIT) -> Column:
    """First ``n`` characters (code points, not bytes) of a name; NULL stays NULL."""
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, n)


def full_name(surname: Column | str, given: Column | str, patronymic: Column | str) -> Column:
    """Personal name as the register parser builds it.

    Each part that is not NULL adds a space and the part, so the result
    starts with a space and an empty part still adds its space.  No parts
    gives ''.  No length limit is applied here.
    """
    parts = [F.col(p) if isinstance(p, str) else p for p in (surname, given, patronymic)]
    return F.concat_ws("", *[F.concat(F.lit(" "), p) for p in parts])


def plain_name(c: Column | str) -> Column:
    """A name as it is compared: its letters and digits alone, in lower case."""
    return F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^\p{L}\p{Nd}]", ""))
