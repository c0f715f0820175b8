"""Raw and silver transformations of the ride log.

Each function is a ``DataFrame -> DataFrame`` step made of one projection,
so a chain of them collapses into a single ``Project`` under Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.text import MISSING_MARKERS, PLACEHOLDER, fill_missing_value
from tripkit.functions.times import TRIP_TIME_FORMAT, parse_trip_time, reference_date
from tripkit.operators import trip_schema as ts


def add_reference_date(
    df: DataFrame,
    source: str = ts.START,
    out: str = ts.REF_DATE,
    fmt: str = TRIP_TIME_FORMAT,
) -> DataFrame:
    """Add ``out``: the date of ``source`` parsed by ``fmt``, null when it does not parse."""
    return df.withColumn(out, reference_date(source, fmt))


def cast_columns(
    df: DataFrame,
    columns: Iterable[str] = (ts.START, ts.END),
    data_type: str = "timestamp",
    fmt: str | None = TRIP_TIME_FORMAT,
) -> DataFrame:
    """Cast columns in place to ``data_type``; values that do not convert become null.

    Timestamps are parsed with ``fmt`` when one is given (the trip time
    pattern by default); other types use ``try_cast``.
    """
    def convert(c: str):
        if data_type == "timestamp" and fmt is not None:
            return parse_trip_time(c, fmt)
        return F.col(c).try_cast(data_type)

    return df.withColumns({c: convert(c) for c in columns})


def fill_missing(
    df: DataFrame,
    columns: Iterable[str] = ts.FILLED_COLUMNS,
    value: str = PLACEHOLDER,
    markers: Iterable[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace null and marker values (whole value, case ignored) with ``value``."""
    markers = tuple(markers)
    return df.withColumns({c: fill_missing_value(c, value, markers) for c in columns})


def to_raw(df: DataFrame, source: str = ts.START, out: str = ts.REF_DATE) -> DataFrame:
    """Source rows plus the reference date: the raw layer."""
    return add_reference_date(df, source, out)


def to_silver(df: DataFrame) -> DataFrame:
    """Raw rows with parsed trip times and filled places and purpose: the silver layer."""
    return df.transform(cast_columns).transform(fill_missing)
