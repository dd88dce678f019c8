"""Helpers for naive UTC timestamps, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_epoch_micros(moment: datetime) -> int:
    """Convert a naive datetime to microseconds since the Unix epoch."""
    return (moment - _EPOCH) // timedelta(microseconds=1)


def in_microseconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds, like ``to_epoch_micros``."""
    seconds = (moment - timestamp_ntz_literal(_EPOCH)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone offset."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to UTC ``timestamp_ntz``. A cast would use the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def week_start(moment: Column) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return F.trunc(moment.cast("date"), "week")
