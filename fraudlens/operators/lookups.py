"""Online counter store lookups, with diagnostics for expiry gaps, stale reads and serving skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions.clock import HOUR_SECONDS, period_number, add_seconds, utc_hour
from fraudlens.functions.payments import sum_where
from fraudlens.functions.rules import exceeds_velocity_threshold
from fraudlens.functions.store_keys import parse_store_key, parse_stored_count
from fraudlens.operators.asof import asof_join
from fraudlens.operators.counters import (
    is_live,
    count_by_tick,
    tick_index,
    with_published_count,
)
from fraudlens.operators.skew import Prepare, lookup_side, with_running_aggregates
from fraudlens.schema import AMOUNT
from fraudlens.workspace import cut_lineage


def with_live_count(
    requests: DataFrame,
    entries: DataFrame,
    lookup_time: Column,
    policy: CounterPolicy = DEFAULT_POLICY,
    prepare: Prepare = lookup_side,
) -> DataFrame:
    """Add ``recent_count`` from the current store entries, or 0 if missing or expired."""
    lookup = prepare(entries.select(policy.key, "recent_count", "expires_at"))
    count = when(is_live(lookup_time), col("recent_count")).otherwise(0)
    return requests.join(lookup, policy.key, "left").select(
        *requests.columns, count.alias("recent_count")
    )


def with_served_count(
    requests: DataFrame,
    writes: DataFrame,
    policy: CounterPolicy = DEFAULT_POLICY,
    prepare: Prepare = lookup_side,
) -> DataFrame:
    """Add ``recent_count`` as of ``received_at``, reconstructed from the store's write log.

    The count is 0 if the key was never written, or if its latest write was expired or non-numeric.
    """
    lookups = _lookup_at_request_time(
        requests, _decode_writes(writes, policy), policy, policy.ttl_seconds, prepare
    )
    return lookups.select(*requests.columns, zeroifnull("stored").alias("recent_count"))


def with_lookup_status(
    requests: DataFrame, writes: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the ``write_id`` each request read, the lookup ``status`` and ``recent_count``."""
    status = (
        when(isnull("write_id"), "missing")
        .when(_is_expired(policy), "expired")
        .when(isnull("stored"), "unreadable")
        .otherwise("live")
    )
    return _lookup_at_request_time(
        requests, _decode_writes(writes, policy), policy
    ).select(
        *requests.columns,
        "write_id",
        status.alias("status"),
        when(status == "live", col("stored")).otherwise(0).alias("recent_count"),
    )


def find_expiry_gaps(
    requests: DataFrame, writes: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per write read after expiry, with the affected request count and amount."""
    write_log = with_running_aggregates(
        _decode_writes(writes, policy),
        [policy.key],
        [desc("written_at"), desc("write_id")],
        -period_number("written_at", HOUR_SECONDS),
        {"restored_at": ("min", "written_at")},
        include_current=False,
    )
    expired_at = add_seconds("written_at", policy.ttl_seconds).alias("expired_at")
    return (
        _lookup_at_request_time(requests, cut_lineage(write_log), policy)
        .filter(_is_expired(policy))
        .groupBy("write_id", policy.key, expired_at, "restored_at")
        .agg(F.count("*").alias("requests"), F.sum(AMOUNT).alias("amount"))
    )


def find_stale_reads(
    requests: DataFrame, writes: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return requests that read an older window's count after it overwrote a newer one.

    ``newest_count`` is the value they would have read without any stale writes.
    """
    ordered_writes = with_running_aggregates(
        _decode_writes(writes, policy, "window_start"),
        [policy.key],
        ["written_at", "write_id"],
        period_number("written_at", HOUR_SECONDS),
        {"newest_window": ("max", "window_start")},
    )
    is_stale = coalesce(col("window_start") < col("newest_window"), lit(False))
    write_log = cut_lineage(
        ordered_writes.withColumn("stale", is_stale).drop(
            "window_start", "newest_window"
        )
    )
    stale_reads = (
        _lookup_at_request_time(requests, write_log, policy, policy.ttl_seconds)
        .filter("stale")
        .select(
            *requests.columns,
            col("write_id").alias("stale_write_id"),
            zeroifnull("stored").alias("served_count"),
        )
    )
    rule_differs = exceeds_velocity_threshold(
        "served_count", policy
    ) != exceeds_velocity_threshold("newest_count", policy)
    return (
        _lookup_at_request_time(
            stale_reads, write_log.filter(~col("stale")), policy, policy.ttl_seconds
        )
        .select(
            "request_id",
            col("stale_write_id").alias("write_id"),
            "served_count",
            zeroifnull("stored").alias("newest_count"),
        )
        .withColumn("rule_differs", rule_differs)
    )


def serving_skew(
    served: DataFrame, payments: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the served ``recent_count`` with a count recomputed offline, per hour and key.

    Requests with the same key, tick and served count are equivalent here, so both inputs are
    pre-aggregated by tick before the union.
    """
    request_counts = served.groupBy(
        policy.key,
        tick_index("received_at", policy),
        utc_hour("received_at").alias("hour_start"),
        col("recent_count").alias("served_count"),
    ).agg(F.count("*").alias("requests"), lit(0).alias("payments"))
    ticks = request_counts.unionByName(
        count_by_tick(payments, policy), allowMissingColumns=True
    )
    abs_error = F.abs(col("served_count").cast("double") - col("recent_count"))
    blocked_online = exceeds_velocity_threshold("served_count", policy)
    blocked_offline = exceeds_velocity_threshold("recent_count", policy)
    return (
        with_published_count(ticks, policy)
        .filter(isnotnull("requests"))
        .groupBy("hour_start", policy.key)
        .agg(
            F.sum("requests").alias("requests"),
            sum_where(abs_error > 0, "requests").alias("mismatches"),
            (F.sum(abs_error * col("requests")) / F.sum("requests")).alias(
                "mean_abs_error"
            ),
            sum_where(blocked_online & ~blocked_offline, "requests").alias(
                "extra_blocks"
            ),
            sum_where(blocked_offline & ~blocked_online, "requests").alias(
                "missed_blocks"
            ),
        )
    )


def _decode_writes(
    writes: DataFrame, policy: CounterPolicy, *extra_cols: str
) -> DataFrame:
    """Select writes to this policy's counters, parsing the key and the ``stored`` value."""
    return writes.select(
        parse_store_key(col("store_key"), policy).alias(policy.key),
        "written_at",
        "write_id",
        parse_stored_count(col("store_value")).alias("stored"),
        *extra_cols,
    ).filter(isnotnull(policy.key))


def _lookup_at_request_time(
    requests: DataFrame,
    write_log: DataFrame,
    policy: CounterPolicy,
    max_age: int | None = None,
    prepare: Prepare = lookup_side,
) -> DataFrame:
    time_cols = "received_at", "written_at"
    return asof_join(
        requests, write_log, policy.key, *time_cols, "write_id", max_age, prepare
    )


def _is_expired(policy: CounterPolicy) -> Column:
    return col("received_at") >= add_seconds("written_at", policy.ttl_seconds)
