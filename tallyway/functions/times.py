"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of a timestamp's bucket of size ``width``, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_microseconds(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")
