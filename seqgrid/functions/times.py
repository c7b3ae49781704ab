"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert through the session time zone and are incorrect
around daylight-saving transitions. Intervals are unaffected, so these helpers use interval arithmetic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqgrid.functions.scalars import integer_divide


def midnight(day: date) -> Column:
    """Return the timestamp at the start of a calendar day."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def interval(duration: str) -> Column:
    """Build an interval literal from a string such as ``"30 minutes"``."""
    return F.expr(f"INTERVAL {duration}")


def whole_units(start: Column, end: Column, unit: str) -> Column:
    """Count the complete seconds, minutes, hours or days from ``start`` to a later ``end``."""
    return integer_divide(end - start, interval(f"1 {unit}"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return whole_units(start, end, "microsecond") / 1e6


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    day = ts.cast("date")
    return F.date_sub(day, F.weekday(day))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.hour(ts) * interval("1 hour")


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to UTC wall-clock time."""
    return midnight(date(1970, 1, 1)) + millis * interval("1 millisecond")
