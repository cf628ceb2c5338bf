"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer column down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def period_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned period containing ``timestamp``."""
    return timestamp_seconds((period_number(timestamp, seconds) + 1) * seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return period_start(timestamp, HOUR_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))
