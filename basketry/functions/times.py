"""Wall-clock timestamps as numbers, which no time zone can shift on their way to Python and back."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_to_micros(timestamp: str) -> Column:
    """A TIMESTAMP_NTZ column as microseconds since the start of 1970."""
    return F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{timestamp}`)"
    )


def duration_to_micros(duration: timedelta) -> int:
    """A duration in the unit of `micros`."""
    return duration // timedelta(microseconds=1)


def micros_to_timestamp(column: str) -> Column:
    """The inverse of `micros`."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * {column}"
    )
