"""Batch, streaming and online-serving queries for the recent-activity counter."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from fraudlens.functions.clock import HOUR_SECONDS
from fraudlens.functions.store_keys import store_key
from fraudlens.jobs.counters import WindowCountTable, backfill_versions, export_snapshot
from fraudlens.operators import counters, lookups
from fraudlens.operators.backtests import lateness_sweep
from fraudlens.operators.messages import parse_accepted_payments
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import EVENT_TIME, KEY_TYPE
from fraudlens.session import overridden
from fraudlens.sources.catalog import Catalog
from fraudlens.sources.topics import FileTopic
from fraudlens.streaming.counters import CounterPublisher, SlidingCounts
from fraudlens.workspace import new_scratch_path


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived payments per key type and five-minute window."""
    return counters.window_counts(Catalog(spark, data_dir).history())


def window_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical window counts, then upsert counts from the topic."""
    catalog = Catalog(spark, data_dir)
    table = WindowCountTable(spark, new_scratch_path(spark, "counts"))
    table.add(catalog.history(), 0)
    table.add(parse_accepted_payments(catalog.messages()), 1)
    return table.counts()


def feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every counter value that the stream would have published."""
    return backfill_versions(
        Catalog(spark, data_dir).history(), new_scratch_path(spark, "versions")
    )


def feature_snapshot_export(
    spark: SparkSession, data_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Rebuild the online counter store from the history as key-value entries with a TTL."""
    return export_snapshot(
        Catalog(spark, data_dir).history(), new_scratch_path(spark, "snapshot"), clock
    )


def feature_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the counter value as of each historical payment's event time."""
    asof_counts = counters.with_count_as_of(Catalog(spark, data_dir).history())
    return asof_counts.select("txn_id", KEY_TYPE, EVENT_TIME, "recent_count")


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online store write that each valid request read, with its lookup status."""
    lookup_results = lookups.with_lookup_status(
        *_load_requests_and_writes(spark, data_dir)
    )
    return lookup_results.select(
        "request_id", KEY_TYPE, "write_id", "status", "recent_count"
    )


def feature_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a counter had expired while requests kept arriving."""
    return lookups.find_expiry_gaps(*_load_requests_and_writes(spark, data_dir))


def stale_overwrite_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that read a stale window count and flag changed velocity rule outcomes."""
    return lookups.find_stale_reads(*_load_requests_and_writes(spark, data_dir))


def served_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts that were served online with counts recomputed from the topic."""
    served_counts = lookups.with_served_count(
        *_load_requests_and_writes(spark, data_dir)
    )
    return lookups.serving_skew(
        served_counts, parse_accepted_payments(Catalog(spark, data_dir).messages())
    )


def watermark_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late payments that the streaming counters would drop at each watermark delay."""
    return lateness_sweep(parse_accepted_payments(Catalog(spark, data_dir).messages()))


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming payments per key type and five-minute window."""
    publisher = CounterPublisher(
        spark, new_scratch_path(spark, "window_counts"), online=False
    )
    return publisher.run(
        Catalog(spark, data_dir).payment_stream(), drain=True
    ).window_counts()


def stream_late_data(
    spark: SparkSession, data_dir: str, slice_seconds: int = 6 * HOUR_SECONDS
) -> DataFrame:
    """Replay the topic one time slice per micro-batch and count payments, dropping late data."""
    scratch_dir = new_scratch_path(spark, "late_data")
    topic = FileTopic(spark, f"{scratch_dir}/topic")
    publisher = CounterPublisher(spark, scratch_dir, online=False)
    payments = parse_accepted_payments(topic.stream())
    slices = topic.replay(
        Catalog(spark, data_dir).messages(), slice_seconds, f"{scratch_dir}/slices"
    )
    # Simulate a busy stream, which has no empty micro-batches to let the watermark catch up.
    with overridden(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        for _ in slices:
            publisher.run(payments, drain=True)
    return publisher.window_counts()


def stream_feature_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one counter per key type, with a TTL, from the stream into the online table."""
    publisher = CounterPublisher(spark, new_scratch_path(spark, "counters"))
    publisher.run(Catalog(spark, data_dir).payment_stream(), drain=True)
    ttl_seconds = unix_seconds("expires_at") - unix_seconds("published_at")
    return publisher.store.entries().select(
        store_key(KEY_TYPE).alias("store_key"),
        KEY_TYPE,
        "window_start",
        "recent_count",
        ttl_seconds.cast("int").alias("ttl_seconds"),
        "published_at",
    )


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per key type in five-minute windows that slide every 30 seconds."""
    job = SlidingCounts(spark, new_scratch_path(spark, "sliding_counts"))
    return job.run(Catalog(spark, data_dir).payment_stream(), drain=True).counts()


def _load_requests_and_writes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = Catalog(spark, data_dir)
    return parse_valid_requests(catalog.requests()), catalog.counter_log().writes()
