"""Point-in-time reputation features for payment keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from fraudlens.functions.clock import HOUR_SECONDS, period_number
from fraudlens.functions.payments import has_valid_label
from fraudlens.operators.skew import lookup_side, with_running_aggregates
from fraudlens.schema import EVENT_TIME, LABEL
from fraudlens.workspace import staged

_COUNT_COLUMNS = ("earlier_payments", "known_frauds", "known_legitimate")


def with_key_reputation(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the key's ``earlier_payments`` and known label counts to each payment that has a key.

    Only payments and reports strictly before a row's event time are counted, deduplicated by
    ``txn_id``. Each first occurrence and each label change is a delta to the key's counts, so a
    single running sum is enough and no pairwise comparison of payments is needed.
    """
    payments = history.filter(isnotnull("pay_key"))
    key_time_cols = ["pay_key", EVENT_TIME]
    payments_with_id = payments.filter(isnotnull("txn_id"))
    deduplicated = staged(
        payments_with_id.groupBy("pay_key", "txn_id").agg(
            F.min(EVENT_TIME).alias(EVENT_TIME)
        )
    )
    label_changes = deduplicated.join(lookup_side(_verdict_changes(reports)), "txn_id")
    deltas = staged(
        label_changes.withColumn(EVENT_TIME, greatest(EVENT_TIME, "reported_at"))
        .unionByName(
            deduplicated.withColumn("earlier_payments", lit(1)),
            allowMissingColumns=True,
        )
        .unionByName(payments.select(key_time_cols), allowMissingColumns=True)
        .groupBy(key_time_cols)
        .agg(*(F.sum(name).alias(f"step_in_{name}") for name in _COUNT_COLUMNS))
    )
    aggregates = {name: ("sum", f"step_in_{name}") for name in _COUNT_COLUMNS}
    hour = period_number(EVENT_TIME, HOUR_SECONDS)
    prior_totals = with_running_aggregates(
        deltas, ["pay_key"], [EVENT_TIME], hour, aggregates, include_current=False
    )
    counts = prior_totals.select(
        *key_time_cols, *(zeroifnull(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return payments.join(lookup_side(counts), key_time_cols).select(
        *history.columns, *_COUNT_COLUMNS
    )


def _verdict_changes(reports: DataFrame) -> DataFrame:
    """Return each payment's label changes as deltas to the fraud and legitimate counts."""
    deduplicated = (
        reports.filter(isnotnull("txn_id") & has_valid_label())
        .groupBy("txn_id", "reported_at")
        .agg(max_by(LABEL, "report_id").alias(LABEL))
    )
    aggregates = {"former": ("max", struct("reported_at", LABEL))}
    hour = period_number("reported_at", HOUR_SECONDS)
    with_previous = with_running_aggregates(
        deduplicated,
        ["txn_id"],
        ["reported_at"],
        hour,
        aggregates,
        include_current=False,
    )
    new_label = col(LABEL)
    old_label = col(f"former.{LABEL}")

    def count_delta(label: int) -> Column:
        return (new_label == label).cast("int") - old_label.eqNullSafe(label).cast(
            "int"
        )

    return with_previous.filter(~new_label.eqNullSafe(old_label)).select(
        "txn_id",
        "reported_at",
        count_delta(1).alias("known_frauds"),
        count_delta(0).alias("known_legitimate"),
    )
