"""Profiling, deduplication and label updates for the payment history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    unix_micros,
)

from fraudlens.functions.clock import DAY_SECONDS, MICROS_PER_SECOND, utc_date
from fraudlens.functions.payments import (
    finite_sum,
    has_valid_label,
    is_finite,
    is_trainable,
    label_counts,
    sum_where,
)
from fraudlens.operators.membership import may_be_in
from fraudlens.schema import (
    ACCOUNT_SCORE,
    AMOUNT,
    EVENT_TIME,
    HISTORY_COLUMNS,
    HOUR,
    LABEL,
)

_VERDICT_ORDER = ("reported_at", "report_id")


def event_date() -> Column:
    """Return the UTC date of a payment, aliased as ``event_date``."""
    return utc_date(EVENT_TIME).alias("event_date")


def quality_profile(history: DataFrame) -> DataFrame:
    """Count trainable rows, duplicates and failures of each data quality check per day."""
    conditions = {
        "null_hour": isnull(HOUR),
        "null_score": isnull(ACCOUNT_SCORE),
        "nonfinite_amount": ~is_finite(AMOUNT),
        "unlabelled": isnull(LABEL),
        "bad_label": isnotnull(LABEL) & ~has_valid_label(),
        "usable_rows": is_trainable(),
        "usable_frauds": is_trainable() & (col(LABEL) == 1),
    }
    distinct_rows = history.groupBy(*HISTORY_COLUMNS).agg(count("*").alias("copies"))
    return distinct_rows.groupBy(event_date()).agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *(
            sum_where(condition, "copies").alias(name)
            for name, condition in conditions.items()
        ),
    )


def daily_totals(history: DataFrame) -> DataFrame:
    """Summarise each ``event_date`` partition; ``history`` must be read directly from files."""
    is_first_in_file = (
        lit(False) if history.isEmpty() else col("_metadata.row_index") == 0
    )
    return (
        history.withColumn("starts_file", is_first_in_file)
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("txn_id").alias("distinct_txns"),
            count(LABEL).alias("labelled_rows"),
            finite_sum().alias("amount"),
            F.min(EVENT_TIME).alias("first_time"),
            F.max(EVENT_TIME).alias("last_time"),
            count_if("starts_file").alias("file_count"),
        )
    )


def deduplicate_messages(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``msg_id``.

    Uses an aggregate rather than a ranking window so duplicates are combined before the shuffle.
    """
    value_cols = [name for name in payments.columns if name not in keys]
    deduped = payments.groupBy(*keys).agg(
        min_by(struct(*value_cols), "msg_id").alias("first")
    )
    return deduped.select(*keys, "first.*").select(*payments.columns)


def find_new_payments(history: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the first message for each ``txn_id`` not already in the history on any date."""
    candidates = deduplicate_messages(payments.filter(isnotnull("txn_id")), ["txn_id"])
    existing_ids = (
        history.select("txn_id").filter(may_be_in(payments, "txn_id")).distinct()
    )
    return candidates.join(existing_ids, "txn_id", "left_anti")


def verdicts(reports: DataFrame) -> DataFrame:
    """Return each payment's latest report with a valid label. This operation is idempotent."""
    latest = F.max(struct(*_VERDICT_ORDER, LABEL)).alias("verdict")
    valid_reports = reports.filter(isnotnull("txn_id") & has_valid_label())
    return valid_reports.groupBy("txn_id").agg(latest).select("txn_id", "verdict.*")


def verdict_delays(history: DataFrame, latest_verdicts: DataFrame) -> DataFrame:
    """Count verdicts by their delay in whole days from the payment's earliest ``event_time``.

    ``frauds_known`` is the cumulative fraction of fraud verdicts received by the end of that day,
    which shows how long labels take to mature. Verdicts dated before their payment are grouped
    under day -1.
    """
    payment_times = history.groupBy("txn_id").agg(F.min(EVENT_TIME).alias("paid_at"))
    delay_micros = unix_micros("reported_at") - unix_micros("paid_at")
    elapsed_days = floor(delay_micros / (DAY_SECONDS * MICROS_PER_SECOND))
    delay_days = greatest(elapsed_days, lit(-1)).cast("int").alias("delay_days")
    cumulative = Window.orderBy("delay_days")
    overall = Window.partitionBy()
    fraction_known = try_divide(
        F.sum("frauds").over(cumulative), F.sum("frauds").over(overall)
    )
    return (
        payment_times.join(latest_verdicts, "txn_id")
        .groupBy(delay_days)
        .agg(*label_counts())
        .withColumn("frauds_known", fraction_known)
    )


def relabel(history: DataFrame, latest_verdicts: DataFrame) -> DataFrame:
    """Update labels from ``latest_verdicts``, which must have one row per ``txn_id``.

    Each row keeps its original label as ``old_label`` and records the report that set the new one.
    Previously relabelled rows are only overwritten by a newer report. Most payments have no
    verdict, and nearly all of those bypass the join and its shuffle.
    """
    if "old_label" not in history.columns:
        null_cols = {
            name: lit(None).cast(latest_verdicts.schema[name].dataType)
            for name in _VERDICT_ORDER
        }
        history = history.withColumns({"old_label": col(LABEL), **null_cols})
    fields = (*_VERDICT_ORDER, LABEL)
    updates = latest_verdicts.select("txn_id", struct(*fields).alias("offered"))
    newer_verdict = greatest(struct(*fields), col("offered"))
    may_have_verdict = may_be_in(latest_verdicts, "txn_id")
    return (
        history.filter(may_have_verdict)
        .join(updates, "txn_id", "left")
        .withColumns({name: newer_verdict[name] for name in fields})
        .select(*history.columns)
        .union(history.filter(~may_have_verdict))
    )
