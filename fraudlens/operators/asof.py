"""Point-in-time (as-of) joins against a changelog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from fraudlens.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    period_number,
    add_seconds,
)
from fraudlens.operators.skew import Prepare, lookup_side, with_running_aggregates

# Time bucket widths in seconds. The last is a sentinel for a single unbounded bucket.
_SHORT, _LONG, _ENDLESS = 120, 6 * HOUR_SECONDS, 0
_MAX_BUCKETS = 16


def asof_join(
    left_df: DataFrame,
    log_df: DataFrame,
    key: str,
    left_time_col: str,
    log_time_col: str,
    tie_breaker: str,
    ttl_seconds: int | None = None,
    prepare_lookup: Prepare = lookup_side,
) -> DataFrame:
    """Join each left row to the latest log entry for its key at or before its timestamp.

    Timestamp ties are resolved by the highest ``tie_breaker``. The log columns are null if no
    entry matches or if the match is at least ``ttl_seconds`` old.

    The log is converted to validity intervals, exploded into every time bucket they overlap.
    Left rows are then equi-joined on key and bucket, so they are scanned once, never sorted, and
    not shuffled if the intervals can be broadcast. Without a TTL an interval can be arbitrarily
    long, so long intervals use wider buckets and each left row probes one bucket of each width.
    """
    if ttl_seconds is None:
        widths = [_SHORT, _LONG, _ENDLESS]
        intervals = _build_intervals_without_ttl(log_df, key, log_time_col, tie_breaker)
    else:
        widths = [_SHORT]
        intervals = _build_intervals_with_ttl(
            log_df, key, log_time_col, tie_breaker, ttl_seconds
        )
    right_df = intervals.withColumnsRenamed({key: "_log_key", "_width": "_log_width"})
    join_conditions = [
        col(key) == col("_log_key"),
        col("_width") == col("_log_width"),
        _time_bucket(left_time_col) == col("_bucket"),
        col(left_time_col) >= col("_from"),
        isnull("_until") | (col(left_time_col) < col("_until")),
    ]
    width = explode(lit(widths)) if len(widths) > 1 else lit(_SHORT)
    is_unmatched = isnull("_from") & (col("_width") == widths[-1])
    return (
        left_df.withColumn("_width", width)
        .join(prepare_lookup(right_df), join_conditions, "left")
        .filter(isnotnull(log_time_col) | is_unmatched)
        .drop("_width", "_log_key", "_log_width", "_bucket", "_from", "_until")
    )


def _build_intervals_with_ttl(
    log_df: DataFrame, key: str, time_col: str, tie_breaker: str, ttl_seconds: int
) -> DataFrame:
    """Build validity intervals for entries that expire after ``ttl_seconds``.

    An entry superseded within a bucket always has its successor in that same bucket.
    """
    expires_at = add_seconds(time_col, ttl_seconds)
    buckets = sequence(
        period_number(time_col, _SHORT), period_number(expires_at, _SHORT)
    )
    next_time = lead(time_col).over(
        Window.partitionBy(key, "_bucket").orderBy(time_col, tie_breaker)
    )
    return (
        log_df.withColumns({"_width": lit(_SHORT), "_bucket": explode(buckets)})
        .withColumn(
            "_from", greatest(time_col, timestamp_seconds(col("_bucket") * _SHORT))
        )
        .withColumn("_until", least(next_time, expires_at))
        .filter(col("_until") > col("_from"))
    )


def _build_intervals_without_ttl(
    log_df: DataFrame, key: str, time_col: str, tie_breaker: str
) -> DataFrame:
    """Build validity intervals for entries that stay valid until superseded.

    Each key also gets an open-ended sentinel interval, with null log columns, starting at its
    first entry. A left row outside that interval has no match at any bucket width.
    """
    log_df = log_df.withColumn("_from", col(time_col))
    desc_order = [desc(time_col), desc(tie_breaker)]
    day = -period_number(time_col, DAY_SECONDS)
    intervals = with_running_aggregates(
        log_df, [key], desc_order, day, {"_until": ("min", time_col)}, False
    )
    sentinels = log_df.groupBy(key).agg(F.min("_from").alias("_from"))
    min_width = (unix_seconds("_until") - unix_seconds("_from")) / _MAX_BUCKETS
    width = when(min_width <= _SHORT, _SHORT).when(min_width <= _LONG, _LONG)
    return (
        intervals.filter(~col("_until").eqNullSafe(col("_from")))
        .unionByName(sentinels, allowMissingColumns=True)
        .withColumn("_width", width.otherwise(_ENDLESS))
        .withColumn(
            "_bucket", explode(sequence(_time_bucket("_from"), _time_bucket("_until")))
        )
    )


def _time_bucket(time_col: str) -> Column:
    return zeroifnull(floor(try_divide(unix_seconds(time_col), col("_width"))))
