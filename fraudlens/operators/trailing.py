"""Trailing-window features of payer activity for each payment, with microsecond precision.

Ordinary accounts need one shuffle and are scanned in time order. Only expanding window frames are
used, so the cost is linear regardless of how many payments a span contains. Hot accounts, which
are too large for one task, are detected first and split into short time blocks with identical
results. That path puts time before the account in every sort key, because Spark sorts fastest by
the first column.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from fraudlens.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    floor_to_multiple,
)
from fraudlens.functions.payments import finite_or_null
from fraudlens.operators.skew import find_hot_keys, with_running_aggregates
from fraudlens.schema import AMOUNT, EVENT_TIME
from fraudlens.workspace import cut_lineage

ACTIVITY_SPANS = {"5m": 300, "1h": HOUR_SECONDS, "24h": DAY_SECONDS}

_BLOCK_MICROS = 10 * MICROS_PER_SECOND
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def with_recent_distinct(
    payments: DataFrame,
    entity_col: str = "account_id",
    value_col: str = "pay_key",
    span_seconds: int = 300,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``distinct_keys``, the entity's count of distinct non-null values in a trailing window.

    The window includes both bounds and the current row. Rows with a null entity are dropped.
    ``hot_rows`` overrides the row count above which an entity is split across tasks.
    """
    span_micros = span_seconds * MICROS_PER_SECOND
    return _apply_with_skew_handling(
        payments,
        entity_col,
        hot_rows,
        ordinary=lambda df: _count_distinct_by_entity(
            df, entity_col, value_col, span_micros
        ),
        hot=lambda df: _count_distinct_in_blocks(
            df, entity_col, value_col, span_micros
        ),
    ).select(*payments.columns, "distinct_keys")


def with_trailing_activity(
    payments: DataFrame,
    entity_col: str = "account_id",
    spans: Mapping[str, int] = ACTIVITY_SPANS,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add trailing aggregates over each entity's strictly earlier payments.

    Adds ``payments_<name>`` for each span in seconds (lower bound inclusive), the maximum finite
    amount in the longest span as ``max_amount_<name>``, and ``micros_since_previous``. Rows
    with a null entity are dropped.
    """
    count_spans = {
        f"payments_{name}": seconds * MICROS_PER_SECOND
        for name, seconds in spans.items()
    }

    def compute_activity(df: DataFrame) -> DataFrame:
        return _with_trailing_aggregates(
            df, [entity_col], count_spans, lit(1), finite_or_null(AMOUNT), col("_at")
        )

    return _apply_with_skew_handling(
        payments,
        entity_col,
        hot_rows,
        compute_activity,
        lambda df: _compute_activity_in_blocks(df, entity_col, count_spans),
    ).select(
        *payments.columns,
        *count_spans,
        col("_peak").alias(f"max_amount_{max(spans, key=spans.get)}"),
        (col("_at") - col("_previous")).alias("micros_since_previous"),
    )


def _apply_with_skew_handling(
    payments: DataFrame,
    entity_col: str,
    hot_rows: int | None,
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``_at`` in epoch micros, then apply ``hot`` to hot keys and ``ordinary`` to the rest."""
    df = payments.filter(isnotnull(entity_col)).withColumn(
        "_at", unix_micros(EVENT_TIME)
    )
    hot_keys = find_hot_keys(df, entity_col, hot_rows)
    if hot_keys is None:
        return ordinary(df)
    return ordinary(df.join(hot_keys, entity_col, "left_anti")).unionByName(
        hot(df.join(hot_keys, entity_col, "left_semi"))
    )


def _window_older_than(age_micros: int, time_window: WindowSpec) -> WindowSpec:
    return time_window.rangeBetween(_UNBOUNDED_PRECEDING, -age_micros - 1)


def _count_distinct_by_entity(
    df: DataFrame, entity_col: str, value_col: str, span_micros: int
) -> DataFrame:
    """Count distinct values by sessionizing each value with a maximum gap of ``span_micros``.

    A value is in a row's trailing window if and only if one of its sessions has started and
    did not end before the window's start.
    """
    value_window = Window.partitionBy(entity_col, value_col).orderBy("_at")
    time_window = Window.partitionBy(entity_col).orderBy("_at")

    def flag_session_boundary(adjacent_time: Column) -> Column:
        exceeds_gap = coalesce(
            F.abs(col("_at") - adjacent_time.over(value_window)) > span_micros,
            lit(True),
        )
        return (isnotnull(value_col) & exceeds_gap).cast("int")

    sessions_started = F.sum("_begins").over(
        time_window.rangeBetween(_UNBOUNDED_PRECEDING, 0)
    )
    sessions_expired = coalesce(
        F.sum("_ends").over(_window_older_than(span_micros, time_window)), lit(0)
    )
    return (
        df.repartition(entity_col)
        .withColumns(
            {
                "_begins": flag_session_boundary(lag("_at")),
                "_ends": flag_session_boundary(lead("_at")),
            }
        )
        .select(
            *df.columns, (sessions_started - sessions_expired).alias("distinct_keys")
        )
    )


def _count_distinct_in_blocks(
    df: DataFrame, entity_col: str, value_col: str, span_micros: int
) -> DataFrame:
    """Count distinct values as a running sum of +1/-1 deltas as they enter and leave the window.

    Occurrences of a value within one period of ``span_micros`` keep it in the window
    continuously, so only the first and last are needed.
    """
    intervals = (
        df.filter(isnotnull(value_col))
        .groupBy(entity_col, value_col, floor_to_multiple(col("_at"), span_micros))
        .agg(
            F.min("_at").alias("_enters"),
            (F.max("_at") + span_micros + 1).alias("_leaves"),
        )
    )
    previous_end = lag("_leaves").over(
        Window.partitionBy(entity_col, value_col).orderBy("_enters")
    )
    deltas = (
        intervals.withColumn("_enters", greatest("_enters", previous_end))
        .selectExpr(entity_col, "stack(2, _enters, 1, _leaves, -1) AS (_at, _change)")
        .unionByName(df.select(entity_col, "_at", lit(0).alias("_change")))
        .groupBy(entity_col, "_at")
        .agg(F.sum("_change").alias("_change"))
    )
    block = floor_to_multiple(col("_at"), _BLOCK_MICROS)
    running_counts = with_running_aggregates(
        cut_lineage(deltas),
        [entity_col],
        ["_at"],
        block,
        {"distinct_keys": ("sum", "_change")},
    )
    return df.join(running_counts.drop("_change"), ["_at", entity_col], "left")


def _with_trailing_aggregates(
    df: DataFrame,
    partition_cols: list[str],
    count_spans: Mapping[str, int],
    weight: Column,
    amount: Column,
    latest_time: Column,
) -> DataFrame:
    """Add trailing sums of ``weight``, the maximum amount (``_peak``) and the ``_previous`` time.

    The sliding maximum uses van Herk's algorithm: time is split into periods as long as the
    longest span, so each window consists of a prefix of the current period and a suffix of the
    previous one. Each part is computed as a running maximum.
    """
    max_span = max(count_spans.values())
    forward_window = Window.partitionBy(*partition_cols).orderBy("_at")
    backward_window = Window.partitionBy(*partition_cols).orderBy(desc("_at"))
    period = floor_to_multiple(col("_at"), max_span)

    def sum_older_than(age_micros: int) -> Column:
        return coalesce(
            F.sum(weight).over(_window_older_than(age_micros, forward_window)), lit(0)
        )

    def max_by_rank(rank: Column) -> Column:
        return F.max(struct(rank.alias("rank"), amount.alias("amount")))

    prefix_max = col("_head")
    suffix_max = col("_tail")
    max_amount = greatest(
        when(prefix_max["rank"] == period, prefix_max["amount"]),
        when(-suffix_max["rank"] < period, suffix_max["amount"]),
    )
    return (
        df.withColumns(
            {
                **{
                    name: sum_older_than(0) - sum_older_than(span)
                    for name, span in count_spans.items()
                },
                "_previous": F.max(latest_time).over(
                    _window_older_than(0, forward_window)
                ),
                "_head": max_by_rank(period).over(
                    _window_older_than(0, forward_window)
                ),
            }
        )
        .withColumn(
            "_rest",
            max_by_rank(-period).over(
                backward_window.rangeBetween(_UNBOUNDED_PRECEDING, 0)
            ),
        )
        .withColumn(
            "_tail",
            last("_rest").over(
                backward_window.rangeBetween(_UNBOUNDED_PRECEDING, max_span)
            ),
        )
        .select(*df.columns, *count_spans, max_amount.alias("_peak"), "_previous")
    )


def _compute_activity_in_blocks(
    df: DataFrame, entity_col: str, count_spans: Mapping[str, int]
) -> DataFrame:
    """Merge row-level aggregates of each span's two boundary blocks with interior block totals."""
    block_micros = math.gcd(
        _BLOCK_MICROS, *(span // 2 for span in count_spans.values())
    )
    event_micros = col("_at")
    weight = col("_rows")
    amount = col("_amount")
    timestamp_totals = cut_lineage(
        df.groupBy(entity_col, "_at").agg(
            count("*").alias("_rows"), F.max(finite_or_null(AMOUNT)).alias("_amount")
        )
    )
    block_totals = timestamp_totals.groupBy(
        entity_col, floor_to_multiple(event_micros, block_micros).alias("_block")
    ).agg(
        F.sum(weight).alias("_rows"),
        F.max(amount).alias("_amount"),
        F.max(event_micros).alias("_latest"),
    )
    interior_totals = _with_trailing_aggregates(
        block_totals.withColumn("_at", col("_block")),
        [entity_col],
        {name: span - block_micros for name, span in count_spans.items()},
        weight,
        amount,
        col("_latest"),
    )
    totals = (
        _aggregate_boundary_blocks(
            timestamp_totals, entity_col, count_spans, block_micros
        )
        .alias("ends")
        .join(interior_totals.alias("between"), [entity_col, "_block"])
        .select(
            entity_col,
            "ends._at",
            *(
                (col(f"ends.{name}") + col(f"between.{name}")).alias(name)
                for name in count_spans
            ),
            greatest("ends._peak", "between._peak").alias("_peak"),
            greatest("ends._previous", "between._previous").alias("_previous"),
        )
    )
    return df.join(totals, ["_at", entity_col], "left")


def _aggregate_boundary_blocks(
    timestamp_totals: DataFrame,
    entity_col: str,
    count_spans: Mapping[str, int],
    block_micros: int,
) -> DataFrame:
    """For each timestamp, aggregate the partial blocks at the start and end of each span.

    Each row is replicated into the block one span ahead. Within a block, original rows
    contribute to strictly later rows, and shifted copies to rows at or before their shifted time.
    """
    shift = col("_shift")
    weight = col("_rows")
    amount = col("_amount")
    shifts = array(
        *(lit(span).cast("bigint") for span in sorted({0, *count_spans.values()}))
    )
    block_window = Window.partitionBy("_block", entity_col)
    prefix_window = _window_older_than(0, block_window.orderBy("_place"))
    suffix_window = block_window.orderBy(desc("_place")).rangeBetween(
        _UNBOUNDED_PRECEDING, 0
    )

    def aggregate_boundaries(
        aggregate: Callable[[Column], Column], value: Column, span: int
    ) -> list[Column]:
        original, shifted = (
            aggregate(when(shift == offset, value)) for offset in (0, span)
        )
        return [original.over(prefix_window), shifted.over(suffix_window)]

    def count_boundary_rows(span: int) -> Column:
        original, shifted = (
            coalesce(part, lit(0)) for part in aggregate_boundaries(F.sum, weight, span)
        )
        return original + shifted

    return (
        timestamp_totals.withColumn("_shift", explode(shifts))
        .withColumn("_place", col("_at") + shift)
        .withColumn("_block", floor_to_multiple(col("_place"), block_micros))
        .withColumns(
            {
                **{
                    name: count_boundary_rows(span)
                    for name, span in count_spans.items()
                },
                "_peak": greatest(
                    *aggregate_boundaries(F.max, amount, max(count_spans.values()))
                ),
                "_previous": F.max(when(shift == 0, col("_at"))).over(prefix_window),
            }
        )
        .filter(shift == 0)
    )
