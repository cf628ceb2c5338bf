"""Queries on account behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.operators.reputation import with_key_reputation
from fraudlens.operators.rings import find_rings
from fraudlens.operators.sketches import estimate_active_counts, daily_sketches
from fraudlens.operators.trailing import with_recent_distinct, with_trailing_activity
from fraudlens.schema import AMOUNT, EVENT_TIME
from fraudlens.sources.batch_table import write_version
from fraudlens.sources.catalog import Catalog
from fraudlens.streaming.accounts import AccountBursts, AccountFeatures
from fraudlens.workspace import new_scratch_path

_PAYMENT_COLUMNS = ("txn_id", "account_id", EVENT_TIME)


def distinct_keys_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payment, count the distinct keys that its account used in the last five minutes."""
    payments = Catalog(spark, data_dir).history([*_PAYMENT_COLUMNS, "pay_key"])
    return with_recent_distinct(payments).drop("pay_key")


def distinct_payers_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payment, count the distinct accounts that paid its key in the last five minutes.

    A spike in distinct payers to one key indicates a mule account. Payments with a null or
    empty key are excluded.
    """
    payments = Catalog(spark, data_dir).history([*_PAYMENT_COLUMNS, "pay_key"])
    payer_counts = with_recent_distinct(
        payments.filter(col("pay_key") != ""), "pay_key", "account_id"
    )
    return payer_counts.select(
        "txn_id", "pay_key", EVENT_TIME, col("distinct_keys").alias("payers")
    )


def account_trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payer velocity features over the five minutes, hour and day before every payment."""
    payments = Catalog(spark, data_dir).history([*_PAYMENT_COLUMNS, AMOUNT])
    return with_trailing_activity(payments).drop(AMOUNT)


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts and keys, daily and over seven days, from stored sketches."""
    sketches = daily_sketches(Catalog(spark, data_dir).history())
    return estimate_active_counts(
        write_version(sketches, new_scratch_path(spark, "daily_sketches"))
    )


def key_reputation_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payment, count prior payments to its key and their labels as of its event time."""
    catalog = Catalog(spark, data_dir)
    return with_key_reputation(
        catalog.history(["txn_id", "pay_key", EVENT_TIME]), catalog.reports()
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected, directly or transitively, by fraudulent payments to shared keys."""
    return find_rings(Catalog(spark, data_dir).history())


def stream_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count, distinct keys and amount per account and window from the stream."""
    job = AccountFeatures(spark, new_scratch_path(spark, "account_features"))
    return job.run(Catalog(spark, data_dir).payment_stream(), drain=True).features()


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of more than ten payments by one account, regardless of window boundaries."""
    job = AccountBursts(spark, new_scratch_path(spark, "account_bursts"))
    return job.run(Catalog(spark, data_dir).payment_stream(), drain=True).bursts()
