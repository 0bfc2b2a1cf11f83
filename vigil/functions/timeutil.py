"""Time helpers: epoch-second windows and UTC timestamps.

Windows compare raw ``clock`` values against a literal cutoff so the
predicate reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400
WEEK = 7 * DAY


def after(clock: Column | str, as_of: int, seconds: int | None) -> Column:
    """``clock > as_of - seconds`` with no upper bound; TRUE when seconds is None."""
    c = F.col(clock) if isinstance(clock, str) else clock
    if seconds is None:
        return F.lit(True)
    return c > F.lit(int(as_of - seconds))


def epoch_ts(clock: Column | str) -> Column:
    """Epoch seconds as a timestamp (the session time zone should be UTC)."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return F.timestamp_seconds(c)


def utc_day(clock: Column | str) -> Column:
    """UTC calendar date of an epoch-second clock, independent of session time zone."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return F.date_from_unix_date(F.floor(c / F.lit(DAY)).cast("int"))


def hour_floor(clock: Column | str) -> Column:
    """Clock floored to a multiple of 3600, as a timestamp."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return F.timestamp_seconds(c - F.pmod(c, F.lit(HOUR)))
