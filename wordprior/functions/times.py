"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
)

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def period_start(instant: Column, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-length, epoch-aligned period."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days_since_epoch = unix_seconds(period_start(instant, DAY)) / DAY.total_seconds()
    return date_from_unix_date(days_since_epoch.cast("int"))


def utc_week(instant: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_day(instant)
    return date_sub(day, weekday(day))


def is_outside_periods(
    instant: Column, start_dates: Collection[date], duration: timedelta
) -> Column:
    """Return whether a timestamp is outside all periods that start on the given UTC dates.

    Contiguous periods are merged into one range, which a Parquet scan can skip through predicate
    pushdown.
    """
    starts = set(map(midnight, start_dates))
    ends = {start + duration for start in starts}
    is_outside = lit(True)
    for range_start, range_end in zip(sorted(starts - ends), sorted(ends - starts)):
        is_outside &= (instant < range_start) | (instant >= range_end)
    return is_outside
