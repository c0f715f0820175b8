"""Parsing of trip times written as ``MM-dd-yyyy H:mm``.

A value parses only when the whole text has that shape: two-digit month
and day forming a real date, a four-digit year, one space, an hour of one
or two digits in 0-23 and a two-digit minute.  Anything else (padding,
seconds, one-digit month, hour 24, junk) gives null and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIP_TIME_FORMAT = "MM-dd-yyyy H:mm"
# Whole-text shape of a trip time; the calendar check is left to the parser.
TRIP_TIME_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(c, fmt: str = TRIP_TIME_FORMAT, shape: str | None = TRIP_TIME_SHAPE) -> Column:
    """Text to timestamp by pattern; null when the text does not match exactly."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def reference_date(c, fmt: str = TRIP_TIME_FORMAT, shape: str | None = TRIP_TIME_SHAPE) -> Column:
    """Calendar date of a trip time, or null when it does not parse."""
    return parse_trip_time(c, fmt, shape).cast("date")


def month_start(c) -> Column:
    """First day of the date's month (year included)."""
    return F.trunc(_col(c), "month")
