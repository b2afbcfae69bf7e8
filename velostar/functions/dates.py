"""Calendar expressions: the integer yyyymmdd key and week numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column | str) -> Column:
    """yyyymmdd of a date or timestamp as an integer, e.g. 2024-03-07 -> 20240307."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_parts(key: Column | str) -> tuple[Column, Column, Column]:
    """(year, month, day) read back from a yyyymmdd integer key, without parsing text."""
    k = F.col(key) if isinstance(key, str) else key
    year = (k / 10000).cast("int")
    month = ((k % 10000) / 100).cast("int")
    day = (k % 100).cast("int")
    return year, month, day


def sunday_week_of_year(d: Column | str) -> Column:
    """Week of the year, 1-54, where weeks start on Sunday and week 1 holds 1 January.

    This is the default week numbering of the source warehouse, which differs from ISO
    weeks (``weekofyear``) on many days.
    """
    c = F.col(d) if isinstance(d, str) else d
    jan1_weekday = F.dayofweek(F.trunc(c, "year"))
    return (F.floor((F.dayofyear(c) + jan1_weekday - 2) / 7) + 1).cast("int")
