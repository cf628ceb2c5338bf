"""Streaming ingestion of raw messages into the dead-letter topic, history and counters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions.clock import period_start
from fraudlens.operators.history import event_date
from fraudlens.operators.messages import (
    MISSING_FIELD,
    OUTCOME_OK,
    parse_messages,
    filter_rejected,
    with_outcome,
)
from fraudlens.schema import (
    ARCHIVE_SCHEMA,
    EVENT_TIME,
    MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.sources.history import EVENT_DEDUP_KEYS, DatePartitionedArchive
from fraudlens.sources.key_value import KeyValueStore
from fraudlens.sources.topics import FileTopic, Topic
from fraudlens.streaming.counters import CounterPublisher
from fraudlens.streaming.runtime import StreamOutput, StreamJob

HISTORY_FLUSH_SECONDS = 10

_QUARANTINE_SCHEMA = build_schema(MESSAGE_SCHEMA, outcome=STRING)


class IngestJob(StreamJob):
    """Route each message to exactly one destination and count the valid payments.

    Messages missing a required field go unchanged to the ``dead_letters`` topic. Those that
    fail one of the optional ``checks`` are quarantined. All others are archived and counted;
    a message too late for its window is still archived. Each output has its own checkpoint and
    trigger interval, so a slow output does not block the others. Counts are also written to
    ``mirror``, if given. With ``by_date``, the history is partitioned by ``event_date``; this
    setting must not change after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        policy: CounterPolicy = DEFAULT_POLICY,
        checks: Mapping[str, Column] | None = None,
        dead_letters: Topic | None = None,
        flush_seconds: int = HISTORY_FLUSH_SECONDS,
        mirror: KeyValueStore | None = None,
        by_date: bool = False,
    ) -> None:
        super().__init__(spark, base_dir)
        self.policy = policy
        self.checks = checks or {}
        self.flush_seconds = flush_seconds
        self.dead_letters = dead_letters or FileTopic(spark, self.path("dead_letters"))
        self.counters = CounterPublisher(spark, base_dir, policy, mirror=mirror)
        self.by_date = by_date

    def outputs(self, messages: DataFrame) -> list[StreamOutput]:
        """Define the counter, history and dead-letter outputs, plus quarantine if checks are set."""
        parsed = parse_messages(messages)
        validated = with_outcome(parsed, self.checks)
        outcome = col("outcome")
        payments = validated.filter(outcome == OUTCOME_OK).select(*ARCHIVE_SCHEMA.names)
        partition_cols = {"event_date": event_date()} if self.by_date else {}
        outputs = [
            *self.counters.outputs(payments),
            self._parquet_output(
                "history",
                payments.withColumns(partition_cols),
                self.flush_seconds,
                partition_cols,
            ),
            StreamOutput(
                "dead_letters", self.dead_letters.writer(filter_rejected(parsed))
            ),
        ]
        if self.checks:
            quarantined = validated.filter(outcome.isin(*self.checks)).select(
                *_QUARANTINE_SCHEMA.names
            )
            outputs.append(
                self._parquet_output("quarantine", quarantined, self.flush_seconds)
            )
        return outputs

    def history(self) -> DataFrame:
        """Return the archived payments."""
        return self._read_parquet("history", ARCHIVE_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages, with the name of the failed check as ``outcome``."""
        return self._read_parquet("quarantine", _QUARANTINE_SCHEMA)

    def routes(self) -> DataFrame:
        """Return each stored message's ``route`` and ``outcome``, plus its fields if archived."""
        archived = self.history().withColumns(
            {"route": lit("history"), "outcome": lit(OUTCOME_OK)}
        )
        dead_letters = self.dead_letters.read().select(
            "msg_id",
            lit("dead_letter").alias("route"),
            lit(MISSING_FIELD).alias("outcome"),
        )
        routed = archived.unionByName(dead_letters, allowMissingColumns=True)
        if not HadoopFileSystem(self.spark).exists(self.path("quarantine")):
            return routed
        quarantined = self.quarantine().select(
            "msg_id", lit("quarantine").alias("route"), "outcome"
        )
        return routed.unionByName(quarantined, allowMissingColumns=True)

    def routes_with_counts(self) -> DataFrame:
        """Return :meth:`routes` with ``window_count`` joined onto the archived payments."""
        routes = self.routes()
        is_archived = col("route") == "history"
        return (
            routes.filter(is_archived)
            .withColumn(
                "window_start", period_start(EVENT_TIME, self.policy.window_seconds)
            )
            .join(
                self.counters.window_counts(), [self.policy.key, "window_start"], "left"
            )
            .withColumn("window_count", zeroifnull("payments"))
            .drop("window_start", "payments")
            .unionByName(routes.filter(~is_archived), allowMissingColumns=True)
        )


class DeadLetterFeed(StreamJob):
    """Run only the dead-letter output of :class:`IngestJob`, to monitor a topic."""

    def __init__(
        self, spark: SparkSession, base_dir: str, topic: Topic | None = None
    ) -> None:
        super().__init__(spark, base_dir)
        self.topic = topic or FileTopic(spark, self.path("dead_letters"))

    def outputs(self, messages: DataFrame) -> list[StreamOutput]:
        """Copy each rejected message to the dead-letter topic byte for byte."""
        return [
            StreamOutput(
                "dead_letters",
                self.topic.writer(filter_rejected(parse_messages(messages))),
            )
        ]


class EventDeduplicator(StreamJob):
    """Archive each accepted event exactly once, however often or late it is redelivered.

    Streaming ``dropDuplicates`` requires either unbounded state or a watermark that drops late
    payments. Deduplicating against the archive needs neither. Each batch scans the archive
    partitions for its dates, so the trigger interval should be minutes rather than seconds.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, flush_seconds: int = 900
    ) -> None:
        super().__init__(spark, base_dir)
        self.archive = DatePartitionedArchive(spark, self.path("history"))
        self.flush_seconds = flush_seconds

    def outputs(self, payments: DataFrame) -> list[StreamOutput]:
        """Append the events in each batch that are not already archived."""
        writer = payments.writeStream.foreachBatch(
            lambda batch_df, _: self.archive.add_new(batch_df, EVENT_DEDUP_KEYS)
        )
        return [StreamOutput("history", writer, self.flush_seconds)]
