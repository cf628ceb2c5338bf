"""Backtests of the velocity rule and its settings on historical traffic.

Payments with the same key and tick see the same counter value, so these reports use per-tick
aggregates instead of joining the counter back to individual payments.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions.clock import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    period_end,
    period_number,
    utc_date,
)
from fraudlens.functions.payments import is_scorable, label_counts, sum_where
from fraudlens.functions.rules import prediction, exceeds_velocity_threshold
from fraudlens.operators.counters import (
    apply_bounded_window,
    count_by_tick,
    tick_index,
    tick_start,
    window_index,
    with_published_count,
)
from fraudlens.operators.decisions import decide
from fraudlens.operators.skew import lookup_side, with_running_aggregates
from fraudlens.schema import AMOUNT, EVENT_TIME, KEY_TYPE
from fraudlens.workspace import cut_lineage

SWEEP_SCOPES = (KEY_TYPE, "account_id")
SWEEP_THRESHOLDS = (1, 2, 5, 10, 20, 50, 100, 1000, 10000)
SWEEP_DELAYS = (0, 60, 300, 900, 3600)


def daily_decisions(
    scored: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate payment counts, amounts and label counts by day, action and reason.

    Unscorable payments still increment the counter but get no decision.
    """
    ticks = scored.groupBy(
        policy.key,
        tick_index(EVENT_TIME, policy),
        utc_date(EVENT_TIME).alias("event_date"),
        when(is_scorable(), prediction()).alias("score"),
    ).agg(count("*").alias("payments"), F.sum(AMOUNT).alias("amount"), *label_counts())
    decisions = decide(
        with_published_count(ticks, policy).filter(isnotnull("score")), policy
    )
    return decisions.groupBy("event_date", "action", "reason").agg(
        *(
            F.sum(name).alias(name)
            for name in ("payments", "amount", "frauds", "legitimate")
        )
    )


def threshold_sweep(
    payments: DataFrame,
    key_cols: Sequence[str] = SWEEP_SCOPES,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    policy: CounterPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the payments the velocity rule alone would block, per key column and threshold."""

    def build_outcome(threshold: int) -> Column:
        is_blocked = col("recent_count") > threshold
        return struct(
            lit(threshold).alias("threshold"),
            sum_where(is_blocked, "payments").alias("blocked"),
            sum_where(is_blocked, "frauds").alias("frauds_blocked"),
            sum_where(is_blocked, "legitimate").alias("legitimate_blocked"),
        )

    outcomes = array(*map(build_outcome, thresholds)).alias("outcomes")

    def sweep_by_key(key_col: str) -> DataFrame:
        ticks = payments.groupBy(key_col, tick_index(EVENT_TIME, policy)).agg(
            count("*").alias("payments"), *label_counts()
        )
        return (
            with_published_count(ticks, replace(policy, key=key_col))
            .agg(outcomes, F.sum("frauds").alias("all_frauds"))
            .select(lit(key_col).alias("scope"), inline("outcomes"), "all_frauds")
        )

    return (
        reduce(DataFrame.unionByName, map(sweep_by_key, key_cols))
        .withColumn("recall", try_divide("frauds_blocked", "all_frauds"))
        .drop("all_frauds")
    )


def compare_window_definitions(
    payments: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count how often the velocity rule fires per day and key under three window definitions.

    *Published* is the live counter, *trailing* counts strictly earlier payments within one
    window length, and *finished* is the payment's full tumbling window, which leaks future data.

    Per-tick totals give lower and upper bounds on the trailing count, which resolve nearly every
    tick under heavy traffic. Exact per-timestamp counts are computed only for the remaining ticks.
    """
    ticks = cut_lineage(_with_trailing_bounds(count_by_tick(payments, policy), policy))
    is_ambiguous = ~exceeds_velocity_threshold(
        "at_least", policy
    ) & exceeds_velocity_threshold("at_most", policy)
    columns = [policy.key, "tick", "payments", "recent_count", "finished", "trailing"]
    resolved_ticks = ticks.filter(~is_ambiguous).withColumn("trailing", col("at_least"))
    exact_counts = _compute_exact_trailing_counts(
        payments, ticks.filter(is_ambiguous), policy
    )
    fires_published, fires_trailing, fires_finished = (
        exceeds_velocity_threshold(name, policy)
        for name in ("recent_count", "trailing", "finished")
    )
    return (
        resolved_ticks.select(*columns)
        .unionByName(exact_counts.select(*columns))
        .groupBy(utc_date(tick_start(policy)).alias("event_date"), policy.key)
        .agg(
            F.sum("payments").alias("payments"),
            sum_where(fires_published, "payments").alias("fires_published"),
            sum_where(fires_trailing, "payments").alias("fires_trailing"),
            sum_where(fires_finished, "payments").alias("fires_finished"),
            sum_where(fires_published != fires_trailing, "payments").alias(
                "disagreements"
            ),
        )
    )


def _with_trailing_bounds(ticks: DataFrame, policy: CounterPolicy) -> DataFrame:
    lookback = policy.window_ticks

    def add_bounds(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        by_tick = Window.partitionBy(*partition_cols).orderBy("tick")
        total = F.sum("payments")
        return df.withColumns(
            {
                "at_least": total.over(by_tick.rangeBetween(1 - lookback, 0))
                - col("payments"),
                "at_most": total.over(by_tick.rangeBetween(-lookback, 0)) - 1,
                "finished": total.over(
                    Window.partitionBy(*partition_cols, window_index(policy))
                ),
            }
        )

    return with_published_count(
        apply_bounded_window(ticks, lookback, add_bounds, policy), policy
    )


def _compute_exact_trailing_counts(
    payments: DataFrame, ticks: DataFrame, policy: CounterPolicy
) -> DataFrame:
    """Compute the exact trailing count for each key and event timestamp within ``ticks``.

    Adds payments from the trailing window's two partial ticks to the lower bound.
    """
    boundary_ticks = array(col("tick"), col("tick") - policy.window_ticks)
    lookup = ticks.drop("payments", "at_most").withColumn(
        "source_tick", explode(boundary_ticks)
    )
    counts = (
        payments.select(
            policy.key,
            period_number(EVENT_TIME, policy.refresh_seconds).alias("source_tick"),
            unix_micros(EVENT_TIME).alias("at"),
        )
        .join(lookup_side(lookup), [policy.key, "source_tick"])
        .groupBy(*lookup.columns, "at")
        .agg(count("*").alias("payments"))
    )
    by_time = Window.partitionBy(policy.key, "tick").orderBy("at")

    def count_older_than(seconds: int) -> Column:
        frame = by_time.rangeBetween(
            Window.unboundedPreceding, -seconds * MICROS_PER_SECOND - 1
        )
        return coalesce(F.sum("payments").over(frame), lit(0))

    trailing = (
        col("at_least") + count_older_than(0) - count_older_than(policy.window_seconds)
    )
    return counts.withColumn("trailing", trailing).filter(
        col("source_tick") == col("tick")
    )


def lateness_sweep(
    payments: DataFrame,
    watermark_delays: Sequence[int] = SWEEP_DELAYS,
    policy: CounterPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the late payments that the live counter would drop under each watermark delay.

    Each tick of ``appended_at`` models a micro-batch. Spark drops a row if its window ends at or
    before the watermark: the maximum event time seen up to two batches earlier (``frontier``)
    minus the delay.
    """
    window_end = unix_seconds(period_end(EVENT_TIME, policy.window_seconds)).alias(
        "window_end"
    )
    arrivals = cut_lineage(
        payments.groupBy(tick_index("appended_at", policy), policy.key, window_end).agg(
            count("*").alias("payments"),
            unix_seconds(F.max(EVENT_TIME)).alias("newest"),
        )
    )
    watermark_updates = arrivals.select((col("tick") + 2).alias("tick"), "newest")
    timeline = arrivals.drop("newest").unionByName(
        watermark_updates, allowMissingColumns=True
    )
    max_event_times = with_running_aggregates(
        timeline.groupBy("tick").agg(F.max("newest").alias("newest")),
        [],
        ["tick"],
        period_number(tick_start(policy), DAY_SECONDS),
        {"frontier": ("max", "newest")},
    )
    is_dropped = col("window_end") + col("delay_seconds") <= col("frontier")
    return (
        arrivals.join(max_event_times.drop("newest"), "tick")
        .withColumn("delay_seconds", explode(lit(list(watermark_delays))))
        .groupBy("delay_seconds", policy.key)
        .agg(
            F.sum("payments").alias("accepted"),
            sum_where(is_dropped, "payments").alias("dropped"),
            count_distinct(when(is_dropped, col("window_end"))).alias("windows_hit"),
        )
    )
