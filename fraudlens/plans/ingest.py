"""Queries on the raw topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_validate_utf8

from fraudlens.jobs.history import replay_dead_letters
from fraudlens.operators import messages, payload_faults
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import ARCHIVE_SCHEMA, PAYMENT_FIELDS
from fraudlens.sources.catalog import Catalog
from fraudlens.sources.history import DatePartitionedArchive
from fraudlens.sources.topics import FileTopic
from fraudlens.streaming.ingest import DeadLetterFeed, IngestJob, EventDeduplicator
from fraudlens.streaming.matching import PublicationMonitor
from fraudlens.streaming.monitors import ConsumptionMonitor, HeavyHitters
from fraudlens.workspace import new_scratch_path

# Default restart and subscription timestamps for topic replays.
RESTART_AT = datetime(2025, 3, 18, 15, 2, 30, tzinfo=UTC)
SUBSCRIBE_AT = datetime(2025, 3, 17, 6, tzinfo=UTC)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a topic dump, keeping all parseable fields and flagging invalid messages."""
    parsed = _load_parsed_messages(spark, data_dir)
    return parsed.select("msg_id", "txn_id", "account_id", *PAYMENT_FIELDS, "rejected")


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the ingest job would archive from a topic dump."""
    return messages.filter_accepted(_load_parsed_messages(spark, data_dir)).select(
        *ARCHIVE_SCHEMA.names
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected messages in a dump with their partition, offset and payload text."""
    payload_text = try_validate_utf8(col("payload").cast("string")).alias(
        "payload_text"
    )
    dead_letters = messages.filter_rejected(_load_parsed_messages(spark, data_dir))
    return dead_letters.select(
        "msg_id", "topic_partition", "topic_offset", payload_text
    )


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by hour and reason, with their share of that hour's traffic."""
    return payload_faults.count_rejection_reasons(
        _load_parsed_messages(spark, data_dir)
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and archive the dead letters that were rejected only for number formatting."""
    scratch_dir = new_scratch_path(spark, "dead_letter_replay")
    archive = DatePartitionedArchive(spark, f"{scratch_dir}/history")
    dead_letters = messages.filter_rejected(_load_parsed_messages(spark, data_dir))
    replay_dead_letters(dead_letters, archive, f"{scratch_dir}/dead_letters")
    return archive.read().select("msg_id", *PAYMENT_FIELDS)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON field names and types that producers send, to detect schema drift."""
    return payload_faults.profile_payload_fields(Catalog(spark, data_dir).messages())


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job over the topic and return each message's route."""
    job = IngestJob(spark, new_scratch_path(spark, "ingest"))
    job.run(Catalog(spark, data_dir).message_stream(), drain=True)
    return job.routes_with_counts().select(
        "msg_id", "route", *PAYMENT_FIELDS, "window_count"
    )


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the ingest job mid-window, restart it, and return each message's route."""
    raw_messages = Catalog(spark, data_dir).messages()
    scratch_dir = new_scratch_path(spark, "ingest_restart")
    topic = FileTopic(spark, f"{scratch_dir}/topic")
    job = IngestJob(spark, f"{scratch_dir}/ingest")
    before_restart = col("appended_at") < restart_at
    for arrival_filter in (before_restart, ~before_restart):
        topic.publish(raw_messages.filter(arrival_filter))
        job.run(topic.stream(), drain=True)
    return job.routes_with_counts().select("msg_id", "route", "window_count")


def stream_guarded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with data quality checks that quarantine invalid amounts and future timestamps."""
    checks = messages.plausibility_checks()
    job = IngestJob(spark, new_scratch_path(spark, "guarded_ingest"), checks=checks)
    job.run(Catalog(spark, data_dir).message_stream(), drain=True)
    return job.routes().select("msg_id", "outcome", "route")


def stream_subscribe_latest(
    spark: SparkSession, data_dir: str, subscribe_at: datetime = SUBSCRIBE_AT
) -> DataFrame:
    """Subscribe at the latest offsets, skipping the backlog; report progress and lost offsets."""
    raw_messages = Catalog(spark, data_dir).messages()
    scratch_dir = new_scratch_path(spark, "subscription")
    topic = FileTopic(spark, f"{scratch_dir}/topic")
    monitor = ConsumptionMonitor(spark, scratch_dir)
    is_backlog = col("appended_at") < subscribe_at
    topic.publish(raw_messages.filter(is_backlog))
    subscription = topic.subscribe(monitor.checkpoint("bookmark"))
    topic.publish(raw_messages.filter(~is_backlog))
    return monitor.run(subscription, drain=True).progress()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages unchanged to a dead-letter topic and return their payloads as hex."""
    feed = DeadLetterFeed(spark, new_scratch_path(spark, "dead_letters"))
    feed.run(Catalog(spark, data_dir).message_stream(), drain=True)
    return feed.topic.read().select("msg_id", F.hex("payload").alias("payload_hex"))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the payment stream, dropping events that producers resend."""
    job = EventDeduplicator(spark, new_scratch_path(spark, "drop_resends"))
    job.run(Catalog(spark, data_dir).payment_stream(), drain=True)
    return job.archive.read().select("txn_id", *PAYMENT_FIELDS)


def stream_unpublished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the valid requests whose event did not reach the topic within six minutes."""
    catalog = Catalog(spark, data_dir)
    monitor = PublicationMonitor(spark, new_scratch_path(spark, "unpublished"))
    monitor.run(
        parse_valid_requests(catalog.request_stream()),
        catalog.message_stream(),
        drain=True,
    )
    return monitor.unmatched()


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stream's most frequent accounts and keys without keeping a counter per value."""
    job = HeavyHitters(spark, new_scratch_path(spark, "heavy_hitters"))
    return job.run(Catalog(spark, data_dir).payment_stream(), drain=True).report()


def _load_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_messages(Catalog(spark, data_dir).messages())
