"""Queries that validate and score requests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from fraudlens.jobs import loops
from fraudlens.jobs.scoring import (
    Scorer,
    validate_and_score,
    partition_requests_by_validity,
)
from fraudlens.ml.registry import ModelRegistry
from fraudlens.operators.decisions import to_decision_records, to_responses, decide
from fraudlens.operators.distributions import hourly_latency
from fraudlens.operators.messages import encode_events, parse_messages
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import EVENT_TIME, FEATURES, KEY_TYPE, REQUEST_SCHEMA
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.catalog import Catalog
from fraudlens.sources.topics import FileTopic, file_stream
from fraudlens.streaming.scoring import DecisionMetrics, ScoringStream
from fraudlens.workspace import new_scratch_path

#: Default timestamp at which a request replay switches to the newer model.
ROLLOUT_AT = datetime(2025, 3, 18, 2, tzinfo=UTC)

_DECISION_COLUMNS = ("alert", "action", "recent_count", "reason")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests partitioned by validity, coercing numbers and listing invalid fields."""
    validated = partition_requests_by_validity(
        Catalog(spark, data_dir).requests(), new_scratch_path(spark, "requests")
    )
    return validated.select("request_id", *FEATURES, "valid", "bad_fields")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid requests as JSON events and read them back with the ingest parser."""
    topic = FileTopic(spark, new_scratch_path(spark, "events"))
    requests = parse_valid_requests(Catalog(spark, data_dir).requests())
    topic.publish(encode_events(requests, col("received_at")))
    return parse_messages(topic.read()).selectExpr(
        "msg_id AS request_id", "string(payload) AS payload", *FEATURES, EVENT_TIME
    )


def decide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on a table of requests and return the stored decisions."""
    catalog = Catalog(spark, data_dir)
    model = ModelRegistry(spark, data_dir).load()
    scorer = Scorer(
        spark, new_scratch_path(spark, "scoring"), model, catalog.counter_log()
    )
    return scorer.score(catalog.requests(), 0).select(
        "request_id", "request.*", *_DECISION_COLUMNS
    )


def decision_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response that service clients expect for each valid request."""
    catalog = Catalog(spark, data_dir)
    model = ModelRegistry(spark, data_dir).load()
    return to_responses(
        to_decision_records(
            decide(validate_and_score(catalog.requests(), model, catalog.counter_log()))
        )
    )


def stream_decisions(
    spark: SparkSession, data_dir: str, rollout_at: datetime = ROLLOUT_AT
) -> DataFrame:
    """Score the stream with the previous model, then restart it with the current one."""
    catalog = Catalog(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream_decisions")
    source_registry = ModelRegistry(spark, data_dir)
    serving_registry = ModelRegistry(spark, f"{scratch_dir}/registry")
    request_table = BatchTable(spark, f"{scratch_dir}/requests", REQUEST_SCHEMA)
    latest_runs = source_registry.newest_runs(2)
    before_rollout = col("received_at") < rollout_at
    for run, arrival_filter in (
        (latest_runs[-1], before_rollout),
        (latest_runs[0], ~before_rollout),
    ):
        serving_registry.copy_from(source_registry, col("run_id") == run.run_id)
        request_table.write(catalog.requests().filter(arrival_filter))
        job = ScoringStream(
            spark,
            f"{scratch_dir}/scoring",
            serving_registry.load(),
            catalog.counter_log(),
        )
        job.run(file_stream(spark, request_table.path, REQUEST_SCHEMA), drain=True)
    return job.decisions().select("request_id", "model_version", *_DECISION_COLUMNS)


def stream_decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, blocked and invalid requests per five-minute window, with mean latency."""
    catalog = Catalog(spark, data_dir)
    model = ModelRegistry(spark, data_dir).load()
    job = DecisionMetrics(
        spark, new_scratch_path(spark, "decision_metrics"), model, catalog.counter_log()
    )
    return job.run(catalog.request_stream(), drain=True).metrics()


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scoring service's median and tail latency per hour."""
    return hourly_latency(Catalog(spark, data_dir).requests())


def closed_loop_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests using counts derived only from their own events."""
    requests = Catalog(spark, data_dir).requests()
    model = ModelRegistry(spark, data_dir).load()
    decisions = loops.closed_loop(
        requests, model, new_scratch_path(spark, "closed_loop")
    )
    return decisions.select("request_id", "recent_count", "alert", "reason")


def cold_start_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cold start: ingest the topic, train the first model, and score the requests."""
    catalog = Catalog(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "cold_start")
    return loops.cold_start(
        catalog.message_stream(), catalog.requests(), scratch_dir
    ).select(
        "request_id", "model_version", "archived_rows", "usable_rows", "score", "alert"
    )


def live_loop_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and scoring in real time, with a counter refresh between two request batches.

    Requests in the first half of the recorded period use counts from the topic's backlog; those
    in the second half use counts updated by the first. Most of the run time is spent waiting for
    the refresh.
    """
    catalog = Catalog(spark, data_dir)
    model = ModelRegistry(spark, data_dir).load()
    requests = catalog.requests()
    epoch_seconds = unix_seconds("received_at")
    in_first_half = (
        epoch_seconds
        < requests.agg((F.min(epoch_seconds) + F.max(epoch_seconds)) / 2).scalar()
    )
    batches = [requests.filter(in_first_half), requests.filter(~in_first_half)]
    decisions = loops.live_loop(
        catalog.message_stream(), batches, model, new_scratch_path(spark, "live_loop")
    )
    return decisions.selectExpr(
        "request_id",
        "received_at AS decided_at",
        f"request.{KEY_TYPE}",
        "model_version",
        *_DECISION_COLUMNS,
    )
