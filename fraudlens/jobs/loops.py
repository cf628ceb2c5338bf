"""End-to-end pipelines that combine ingestion, training and scoring."""

import time
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudlens.config import DEFAULT_FOREST, DEFAULT_POLICY, CounterPolicy, ForestParams
from fraudlens.errors import NoModelError
from fraudlens.functions.rules import predicts_fraud
from fraudlens.jobs.retraining import retrain
from fraudlens.ml.registry import Model, ModelRegistry
from fraudlens.operators.counters import (
    to_write_log,
    build_counter_versions,
    tick_index,
)
from fraudlens.operators.decisions import decide
from fraudlens.operators.lookups import with_served_count
from fraudlens.operators.messages import encode_events
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import REQUEST_SCHEMA
from fraudlens.sources.batch_table import BatchTable, write_version
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.sources.topics import FileTopic, file_stream
from fraudlens.streaming.counters import CounterPublisher
from fraudlens.streaming.ingest import IngestJob
from fraudlens.streaming.runtime import RunningJob
from fraudlens.streaming.scoring import ScoringStream


def cold_start(
    messages: DataFrame,
    requests: DataFrame,
    folder: str,
    params: ForestParams = DEFAULT_FOREST,
) -> DataFrame:
    """Bootstrap a new deployment: ingest a stream, train on its archive and score ``requests``.

    Scoring requires a registered model, so one is trained unless a previous run in ``folder``
    already registered one. Counters are not used: ``alert`` is the stored model's prediction.
    """
    spark = messages.sparkSession
    history = IngestJob(spark, f"{folder}/ingest").run(messages, drain=True).history()
    registry = ModelRegistry(spark, f"{folder}/registry")
    try:
        model = registry.load()
    except NoModelError:
        retrain(history, registry, params)
        model = registry.load()
    return model.apply(parse_valid_requests(requests)).withColumns(
        {
            "archived_rows": lit(history.count()).cast("bigint"),
            "usable_rows": lit(model.run.usable_rows).cast("bigint"),
            "alert": predicts_fraud(),
        }
    )


def closed_loop(
    requests: DataFrame,
    model: Model,
    folder: str,
    policy: CounterPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return decisions for recorded requests as if each had incremented the count for later ones.

    Both blocked and approved requests are counted, so counts never depend on decisions and no
    iteration is needed: all events are published and ingested first. The ingest job counts per
    tick, and each running total is then timestamped with the end of its tick.
    """
    spark = requests.sparkSession
    valid_requests = parse_valid_requests(requests)
    topic = FileTopic(spark, f"{folder}/topic")
    topic.publish(encode_events(valid_requests, col("received_at")), 0)

    tick_policy = replace(policy, window_seconds=policy.refresh_seconds)
    ingest = IngestJob(spark, f"{folder}/ingest", tick_policy).run(
        topic.stream(), drain=True
    )
    window_counts = ingest.counters.window_counts()
    tick_counts = window_counts.select(
        policy.key, tick_index("window_start", policy), "payments"
    )
    write_log = to_write_log(build_counter_versions(tick_counts, policy), policy)
    counter_writes = write_version(write_log, f"{folder}/counter_writes")
    return decide(
        model.apply(with_served_count(valid_requests, counter_writes, policy)), policy
    )


def live_loop(
    messages: DataFrame,
    waves: Iterable[DataFrame],
    model: Model,
    folder: str,
    policy: CounterPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run ingestion and scoring concurrently in wall-clock time and return the decision records.

    The ingest job reads the union of the ``messages`` stream and the events published by scoring.
    Each batch of raw requests in ``waves`` is submitted after the next counter refresh, so its
    counts include earlier batches. The last batch's events are ingested before returning.
    """
    spark = messages.sparkSession
    request_table = BatchTable(spark, f"{folder}/requests", REQUEST_SCHEMA)
    HadoopFileSystem(spark).make_folder(request_table.path)
    ingest = IngestJob(spark, f"{folder}/ingest", policy)
    store = ingest.counters.store
    scoring = ScoringStream(spark, f"{folder}/scoring", model, store, wall_clock=True)
    input_stream = messages.unionByName(scoring.scorer.events.stream())

    published_at = time.time()
    with (
        ingest.start(input_stream) as running_ingest,
        scoring.start(
            file_stream(spark, request_table.path, REQUEST_SCHEMA)
        ) as running_scoring,
    ):
        for request_batch in waves:
            _await_counter_refresh(running_ingest, published_at)
            request_table.write(request_batch)
            running_scoring.queries["decisions"].processAllAvailable()
            published_at = time.time()
    ingest.run(input_stream, drain=True)
    return scoring.decisions()


def _await_counter_refresh(running_ingest: RunningJob, since: float) -> None:
    """Wait until a counter refresh that began after ``since`` has finished."""
    counter_query = running_ingest.queries[CounterPublisher.OUTPUT]
    while not running_ingest.has_ended():
        progress = counter_query.lastProgress
        if progress and datetime.fromisoformat(progress.timestamp).timestamp() >= since:
            return
