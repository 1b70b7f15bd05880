"""Arithmetic on TIMESTAMP_NTZ values, which are interpreted as UTC throughout the library.

Built-ins such as `unix_micros`, `date_trunc` and `timestampdiff` convert through the session time zone
and are affected by daylight saving transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
NOW_SQL = f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {EPOCH_SQL})"
# Supported range in epoch microseconds, from the start of year 1 to the end of year 9999.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def instant(moment: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(EPOCH_SQL))


def now() -> Column:
    """Return the start time of the current query in UTC."""
    return expr(NOW_SQL)


def date_range(start_date: date | None, end_date: date | None) -> DateRange | None:
    """Build an inclusive date range, treating a missing bound as open. Return None (all dates) if both are missing."""
    if start_date and end_date and start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    return (
        (start_date or date.min, end_date or date.max)
        if start_date or end_date
        else None
    )


def in_date_range(timestamp: Column | str, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp falls within an inclusive date range.

    Unlike a cast to date, this predicate can use Parquet statistics for data skipping.
    """
    return _to_column(timestamp).between(
        instant(start_date), instant(datetime.combine(end_date, time.max))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return call_function(
        "div", _to_column(end) - _to_column(start), expr("INTERVAL '0.000001' SECOND")
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from `start` to `end`."""
    return micros_between(start, end) / MINUTE


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(EPOCH_SQL), timestamp)


def epoch_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch, rounding down."""
    micros = epoch_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(1000)), lit(1000))


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    millis = _to_column(millis)
    in_range = millis.between(MIN_EPOCH_MICROS // 1000, MAX_EPOCH_MICROS // 1000)
    return when(in_range, timestamp_add("MILLISECOND", millis, expr(EPOCH_SQL)))


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros` since the Unix epoch."""
    remainder = pmod(epoch_micros(timestamp), lit(interval_micros))
    return timestamp_add("MICROSECOND", -remainder, _to_column(timestamp))


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")
