"""Timezone-naive timestamp arithmetic. Clock and file times are UTC in any session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: date | None) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime, or for a date at midnight.

    ``F.lit`` would apply the local time zone offset, and it fails on sentinel dates in year 1.
    """
    return F.lit(value.isoformat() if value else None).cast("timestamp_ntz")


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract ``days`` while preserving the time of day, which ``date_sub`` would drop."""
    return timestamp - F.make_dt_interval(F.lit(days))


def truncate_to_month(column_name: str) -> Column:
    """Return the first day of the month. Casting to date avoids the session time zone."""
    return F.trunc(F.col(column_name).cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds elapsed. ``timestamp_diff`` shifts times in a session-zone DST gap."""
    return (end - start).cast("bigint")


def to_epoch_micros(timestamp: Column) -> Column:
    seconds = (timestamp - timestamp_literal(EPOCH)).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(EPOCH) + micros * F.expr("INTERVAL 1 MICROSECOND")
