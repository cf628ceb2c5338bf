"""The velocity counter, recomputed from stored payments.

The live counter is not a sliding five-minute count. It is the last *published* running count of
a *tumbling* window, and never includes the payment that reads it. These operators reproduce it
in event time, assuming in-order arrival and no processing delay.

Payments are first aggregated to one row per key and tick (refresh interval). Window functions
run only on those rows, partitioned by key and day, so hot keys do not cause skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnotnull,
    last,
    lead,
    least,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions.clock import (
    period_end,
    period_number,
    period_start,
    add_seconds,
)
from fraudlens.functions.store_keys import store_key
from fraudlens.operators.skew import lookup_side
from fraudlens.schema import EVENT_TIME

_WINDOWS_PER_BLOCK = 288
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def window_counts(
    payments: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count payments per key and tumbling window, omitting empty windows."""
    window_start = period_start(EVENT_TIME, policy.window_seconds).alias("window_start")
    window_end = add_seconds("window_start", policy.window_seconds).alias("window_end")
    return (
        payments.groupBy(policy.key, window_start)
        .agg(count("*").alias("payments"))
        .select(policy.key, "window_start", window_end, "payments")
    )


def tick_index(time_col: str, policy: CounterPolicy = DEFAULT_POLICY) -> Column:
    """Return the index of the refresh interval containing ``time_col``, aliased as ``tick``."""
    return period_number(time_col, policy.refresh_seconds).alias("tick")


def tick_start(policy: CounterPolicy = DEFAULT_POLICY, offset: int = 0) -> Column:
    """Return the start timestamp of tick ``tick + offset``."""
    return timestamp_seconds((col("tick") + offset) * policy.refresh_seconds)


def window_index(policy: CounterPolicy = DEFAULT_POLICY) -> Column:
    """Return the index of the tumbling window containing ``tick``."""
    return floor(col("tick") / policy.window_ticks)


def count_by_tick(
    payments: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count ``payments`` per key and ``tick``."""
    return payments.groupBy(policy.key, tick_index(EVENT_TIME, policy)).agg(
        count("*").alias("payments")
    )


def apply_bounded_window(
    ticks: DataFrame,
    lookback: int,
    add_columns: Callable[[DataFrame, list[str]], DataFrame],
    policy: CounterPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply window functions that look at most ``lookback`` ticks back, or ahead if negative.

    Rows are partitioned into time blocks of whole windows, and rows near a boundary are replicated
    to the adjacent block. ``add_columns`` receives those rows and the partition columns. All its
    window functions share one shuffle, even those that partition more finely.
    """
    size = policy.window_ticks * max(_WINDOWS_PER_BLOCK, abs(lookback))
    block = floor(col("tick") / size)
    overlap_block = floor((col("tick") + lookback) / size)
    blocks = when(block == overlap_block, array(block)).otherwise(
        array(block, overlap_block)
    )
    partition_cols = [policy.key, "_block"]
    replicated = ticks.withColumn("_block", explode(blocks)).repartition(
        *partition_cols
    )
    return (
        add_columns(replicated, partition_cols)
        .filter(col("_block") == block)
        .drop("_block")
    )


def with_published_count(
    ticks: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``recent_count``, the counter value visible during each row's tick.

    A key may have several rows per tick. A row with 0 ``payments`` reads the counter
    without publishing it, and a null key always reads 0.
    """

    def add_count(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy("tick")
            .rangeBetween(_UNBOUNDED_PRECEDING, -1)
        )
        is_update = (col("payments") > 0) & isnotnull(policy.key)
        last_tick, last_count = (
            last(when(is_update, col(name)), ignorenulls=True).over(preceding)
            for name in ("tick", "_running")
        )
        live_count = when(
            col("tick") - last_tick <= policy.ttl_ticks, last_count
        ).otherwise(0)
        running_counts = df.withColumn(
            "_running", _running_window_count(partition_cols, policy)
        )
        return running_counts.withColumn("recent_count", live_count).drop("_running")

    return apply_bounded_window(
        ticks, policy.ttl_ticks + policy.window_ticks, add_count, policy
    )


def with_count_as_of(
    payments: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add each payment's point-in-time ``recent_count``, without leaking future data."""
    published_counts = with_published_count(count_by_tick(payments, policy), policy)
    nonzero_counts = published_counts.filter(col("recent_count") > 0).drop("payments")
    return (
        payments.select("*", tick_index(EVENT_TIME, policy))
        .join(lookup_side(nonzero_counts), [policy.key, "tick"], "left")
        .select(*payments.columns, zeroifnull("recent_count").alias("recent_count"))
    )


def build_counter_versions(
    ticks: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Convert tick counts to one row per published counter value, with its validity interval."""

    def add_version(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        next_published = lead(tick_start(policy, 1)).over(
            Window.partitionBy(*partition_cols).orderBy("tick")
        )
        return df.withColumns(
            {
                "recent_count": _running_window_count(partition_cols, policy),
                "valid_until": least(
                    next_published, tick_start(policy, 1 + policy.ttl_ticks)
                ),
            }
        )

    return apply_bounded_window(ticks, -policy.ttl_ticks, add_version, policy).select(
        policy.key,
        tick_start(policy, 1).alias("published_at"),
        period_start(tick_start(policy), policy.window_seconds).alias("window_start"),
        "recent_count",
        "valid_until",
    )


def to_write_log(
    versions: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Convert counter versions to the writes that an online store would have received."""
    return versions.select(
        xxhash64(policy.key, "published_at").alias("write_id"),
        col("published_at").alias("written_at"),
        *_key_and_value(policy),
        "window_start",
    )


def get_latest_entries(
    entries: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the counter entry with the highest count in each key's latest window.

    Counts increase monotonically within a window, so this is also the window's last update. An
    update to an older window never replaces the entry or resets its TTL, even if it arrives later.
    """
    order_cols = ["window_start", "recent_count"]
    value_cols = [
        name for name in entries.columns if name not in (policy.key, *order_cols)
    ]
    latest = entries.groupBy(policy.key).agg(
        F.max(struct(*order_cols, *value_cols)).alias("entry")
    )
    return latest.select(policy.key, "entry.*").select(*entries.columns)


def counter_snapshot(
    payments: DataFrame,
    policy: CounterPolicy = DEFAULT_POLICY,
    as_of: Column | None = None,
) -> DataFrame:
    """Return each key's latest entry published by ``as_of``, or over all payments if omitted."""
    if as_of is not None:
        payments = payments.filter(
            col(EVENT_TIME) < period_start(as_of, policy.refresh_seconds)
        )
    window_start = period_start(EVENT_TIME, policy.window_seconds).alias("window_start")
    windows = payments.groupBy(policy.key, window_start).agg(
        count("*").alias("recent_count"),
        period_end(F.max(EVENT_TIME), policy.refresh_seconds).alias("published_at"),
    )
    latest = get_latest_entries(windows, policy)
    return latest.withColumn(
        "expires_at", add_seconds("published_at", policy.ttl_seconds)
    )


def is_live(as_of: Column) -> Column:
    """Return whether a counter entry is unexpired at ``as_of``."""
    return as_of < col("expires_at")


def to_key_values(
    entries: DataFrame, as_of: Column, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Convert counter entries to string key-value pairs, with a ``live`` flag at ``as_of``."""
    return entries.select(
        *_key_and_value(policy),
        "window_start",
        "expires_at",
        is_live(as_of).alias("live"),
    )


def _key_and_value(policy: CounterPolicy) -> list[Column]:
    return [
        store_key(policy.key, policy).alias("store_key"),
        col("recent_count").cast("string").alias("store_value"),
    ]


def _running_window_count(partition_cols: list[str], policy: CounterPolicy) -> Column:
    window = Window.partitionBy(*partition_cols, window_index(policy)).orderBy("tick")
    return F.sum("payments").over(window.rangeBetween(_UNBOUNDED_PRECEDING, 0))
