"""Event-time windows over a stream of payments.

A new query's watermark starts at the Unix epoch, so events from producers with an unset clock
would be dropped as late before any other row had been seen. Watermarks are therefore defined on
a ``_clock`` column that is always after the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, session_window, timestamp_millis

from fraudlens.config import CounterPolicy
from fraudlens.functions.clock import DAY_SECONDS, period_start, add_seconds
from fraudlens.schema import EVENT_TIME

# Large enough to shift even year 0 past the Unix epoch.
_EPOCH_OFFSET_DAYS = 720_000


def tumbling_windows(
    payments: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    policy: CounterPolicy,
) -> DataFrame:
    """Aggregate by ``keys`` and ``window_start``, closing windows after the allowed lateness.

    Partial aggregation runs before the shuffle, so a hot key costs one row per task and window.
    """
    windowed = with_tumbling_window(payments, policy)
    return (
        windowed.groupBy("window", "window_start", *keys)
        .agg(*aggregates)
        .drop("window")
    )


def with_tumbling_window(payments: DataFrame, policy: CounterPolicy) -> DataFrame:
    """Add ``window_start`` and a ``window`` column; Spark expires state keyed on the latter."""
    window = F.window("_clock", f"{policy.window_seconds} seconds")
    window_start = period_start(EVENT_TIME, policy.window_seconds).alias("window_start")
    watermarked = _with_watermark(
        payments, greatest(EVENT_TIME, timestamp_millis(lit(1))), policy
    )
    return watermarked.select(*payments.columns, window, window_start)


def sliding_windows(
    payments: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    policy: CounterPolicy,
) -> DataFrame:
    """Aggregate by ``keys``, ``window_start`` and ``window_end``, sliding each refresh interval."""
    size = policy.window_seconds
    slide = policy.refresh_seconds
    offset_seconds = _EPOCH_OFFSET_DAYS * DAY_SECONDS // slide * slide
    bounds = {
        f"window_{edge}": add_seconds(f"window.{edge}", -offset_seconds)
        for edge in ("start", "end")
    }
    return (
        _with_watermark(payments, add_seconds(EVENT_TIME, offset_seconds), policy)
        .groupBy(F.window("_clock", f"{size} seconds", f"{slide} seconds"), *keys)
        .agg(*aggregates)
        .withColumns(bounds)
        .drop("window")
    )


def session_windows(
    payments: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    policy: CounterPolicy,
) -> DataFrame:
    """Aggregate by ``keys`` and session window, using the policy's window length as the gap."""
    session = session_window("_clock", f"{policy.window_seconds} seconds")
    watermarked = _with_watermark(
        payments, add_seconds(EVENT_TIME, _EPOCH_OFFSET_DAYS * DAY_SECONDS), policy
    )
    return watermarked.groupBy(session, *keys).agg(*aggregates).drop("session_window")


def _with_watermark(
    payments: DataFrame, time_col: Column, policy: CounterPolicy
) -> DataFrame:
    watermark_delay = f"{policy.lateness_seconds} seconds"
    return payments.withColumn("_clock", time_col).withWatermark(
        "_clock", watermark_delay
    )
