"""Approximate distinct counts of active accounts and keys using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from fraudlens.operators.history import event_date
from fraudlens.schema import KEY_TYPE

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCH_COLUMNS = {"accounts": "account_id", "keys": "pay_key"}


def daily_sketches(payments: DataFrame) -> DataFrame:
    """Build sketches of the distinct ``accounts`` and ``keys`` for each day and key type."""

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would treat an empty string as a missing value.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)

    return payments.groupBy(event_date(), KEY_TYPE).agg(
        count("*").alias("payments"),
        *(build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()),
    )


def estimate_active_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct accounts and keys per day and over a trailing window of ``days`` days.

    Multiple sketches for the same day, such as one per load, are merged.
    """
    is_same_day = col("age") == 0

    def build_estimates(condition: Column, window_days: int) -> list[Column]:
        return [
            hll_sketch_estimate(hll_union_agg(when(condition, col(name)), True)).alias(
                f"{name}_{window_days}d"
            )
            for name in _SKETCH_COLUMNS
        ]

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("event_date", "age").alias("event_date"), KEY_TYPE)
        .agg(
            F.sum(when(is_same_day, col("payments"))).alias("payments"),
            *build_estimates(is_same_day, 1),
            *build_estimates(lit(True), days),
        )
        .filter(isnotnull("payments"))
    )
