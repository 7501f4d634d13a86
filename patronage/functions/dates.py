"""Date arithmetic with the semantics the models need."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value) -> Column:
    """A zone-less timestamp literal from a ``datetime``, ``date`` or ISO string."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    # a text literal, since a datetime one would pass through the session's time zone
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (floored), as double.

    A 30-hour gap is one day, unlike ``datediff`` which counts calendar
    boundaries.
    """
    return F.timestamp_diff("DAY", start, end).cast("double")


def calendar_days(start_date: Column, end_date: Column) -> Column:
    """Calendar days between two dates (``end - start``)."""
    return F.datediff(end_date, start_date)
