"""Date, hour and period expressions that use an explicit time zone.

Spark's ``to_date``, ``hour`` and ``to_timestamp`` use the session time zone, so the same job would assign
pings to different days on differently configured clusters. These expressions work on epoch seconds instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

Clock = datetime | Column | None


def clock_to_timestamp(clock: Clock) -> Column:
    """Return a job's reference time: a fixed datetime (UTC if naive), a column, or the current time for ``None``."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    return F.lit(clock if clock.tzinfo else clock.replace(tzinfo=timezone.utc))


def _to_local_seconds(timestamp: Column | str, zone: str) -> Column:
    return F.unix_seconds(
        timestamp if zone == UTC else F.from_utc_timestamp(timestamp, zone)
    )


def _local_to_utc(timestamp: Column, zone: str) -> Column:
    return timestamp if zone == UTC else F.to_utc_timestamp(timestamp, zone)


def local_date(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_to_local_seconds(timestamp, zone) / DAY).cast("int")
    )


def local_hour(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the hour of day (0 to 23) of a timestamp in ``zone``."""
    return (F.pmod(_to_local_seconds(timestamp, zone), F.lit(DAY)) / HOUR).cast("int")


def hour_start_timestamp(
    date: Column | str, hour: Column | int = 0, zone: str = UTC
) -> Column:
    """Return the start timestamp of the given date and hour in ``zone``. Defaults to midnight."""
    return _local_to_utc(
        F.timestamp_seconds(F.unix_date(date).cast("long") * DAY + hour * HOUR), zone
    )


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``period_seconds``."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_time(text: Column, time_format: str, zone: str = UTC) -> Column:
    """Parse a local time in ``zone``, returning null unless it matches ``time_format`` exactly.

    At DST transitions, a nonexistent time shifts forward and an ambiguous time resolves to its first occurrence.
    """
    parsed_as_utc = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(f"{time_format}X")
    )
    has_signed_year = text.startswith("+") | text.startswith("-")
    return _local_to_utc(F.when(~has_signed_year, parsed_as_utc), zone)


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return F.sequence(F.lit(0), F.lit(23))
