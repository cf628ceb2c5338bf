"""Streaming request scoring and decision metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    try_divide,
    when,
)

from fraudlens.functions.clock import period_start
from fraudlens.functions.payments import finite_or_null, finite_sum
from fraudlens.functions.rules import decision_class
from fraudlens.jobs.scoring import Scorer
from fraudlens.ml.registry import Model
from fraudlens.operators.requests import get_arrival_range, validate_requests
from fraudlens.operators.skew import cached_lookups
from fraudlens.schema import DOUBLE, LONG, TIMESTAMP, build_schema
from fraudlens.sources.counter_stores import CounterSource, attach_counts_with_fallback
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.sources.topics import Topic
from fraudlens.streaming.runtime import StreamOutput, StreamJob

_DECISION_CLASSES = ("invalid", "blocked_by_rule", "blocked_by_model", "approved")
_TOTALS_SCHEMA = build_schema(
    requests=LONG,
    **dict.fromkeys(_DECISION_CLASSES, LONG),
    timed=LONG,
    latency_sum=DOUBLE,
)


class ScoringStream(StreamJob):
    """Score each raw request in a stream exactly once.

    The model is fixed for a run; restart the job to serve a newer one. Counters are reloaded
    for every micro-batch. With ``wall_clock``, ``received_at`` is replaced by the processing
    time; otherwise the recorded value is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        model: Model,
        counters: CounterSource,
        events: Topic | None = None,
        wall_clock: bool = False,
    ) -> None:
        super().__init__(spark, base_dir)
        self.scorer = Scorer(spark, base_dir, model, counters, events)
        self.wall_clock = wall_clock

    def outputs(self, requests: DataFrame) -> list[StreamOutput]:
        """Score requests as soon as they arrive."""
        if self.wall_clock:
            requests = requests.withColumn("received_at", current_timestamp())
        return [
            StreamOutput(
                "decisions", requests.writeStream.foreachBatch(self.scorer.score)
            )
        ]

    def decisions(self) -> DataFrame:
        """Return the decision records from all runs."""
        return self.scorer.decisions.read()


class DecisionMetrics(StreamJob):
    """Track invalid, blocked and approved request counts and latency per window.

    All metrics are additive, so each batch is merged into the stored totals and late requests
    are always counted.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, model: Model, counters: CounterSource
    ) -> None:
        super().__init__(spark, base_dir)
        self.model, self.counters = model, counters
        schema = build_schema(build_schema(window_start=TIMESTAMP), _TOTALS_SCHEMA)
        self._totals = KeyedTable(spark, self.path("metrics"), schema, ["window_start"])

    def outputs(self, requests: DataFrame) -> list[StreamOutput]:
        """Upsert the windows of each batch once per refresh interval."""
        writer = requests.writeStream.foreachBatch(self.add_batch)
        return [StreamOutput("metrics", writer, self.counters.policy.refresh_seconds)]

    def metrics(self) -> DataFrame:
        """Return the current totals and mean latency for each window."""
        mean_latency = try_divide("latency_sum", "timed").alias("mean_latency_ms")
        return self._totals.read().select(
            "window_start", "requests", *_DECISION_CLASSES, mean_latency
        )

    def add_batch(self, requests: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw requests into the totals; idempotent per ``batch_id``."""
        if arrival_range := get_arrival_range(requests):
            with cached_lookups() as prepare:
                validated = validate_requests(requests)
                self._add(
                    attach_counts_with_fallback(
                        self.counters, validated, arrival_range, prepare
                    ),
                    batch_id,
                )

    def _add(self, requests_with_counts: DataFrame, batch_id: int) -> None:
        policy = self.counters.policy
        scored = self.model.apply(requests_with_counts)
        outcome = when(col("valid"), decision_class(policy)).otherwise("invalid")
        batch_totals = (
            scored.withColumn("outcome", outcome)
            .groupBy(
                period_start("received_at", policy.window_seconds).alias("window_start")
            )
            .agg(
                count("*").alias("requests"),
                *(
                    count_if(col("outcome") == name).alias(name)
                    for name in _DECISION_CLASSES
                ),
                count(finite_or_null("latency_ms")).alias("timed"),
                finite_sum("latency_ms").alias("latency_sum"),
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names]
        self._totals.merge(
            batch_totals,
            batch_id,
            lambda df: df.groupBy("window_start").agg(*sum_exprs),
        )
