"""Streaming joins of requests to their published events and fraud reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from fraudlens.functions.clock import DAY_SECONDS, period_number, add_seconds, utc_date
from fraudlens.functions.payments import has_valid_label
from fraudlens.operators.publication import (
    PUBLISH_DEADLINE_SECONDS,
    find_unpublished_requests,
)
from fraudlens.operators.skew import Prepare, cached_lookups
from fraudlens.schema import (
    EVENT_TIME,
    FEATURE_SCHEMA,
    FEATURES,
    INT,
    LABEL,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from fraudlens.sources.dated_table import DatePartitionedTable
from fraudlens.streaming.runtime import StreamOutput, StreamJob
from fraudlens.workspace import cached

PUBLISH_TIMEOUT_SECONDS = 30
# Every batch of the label join scans a week of requests, and training only runs nightly.
LABEL_HORIZON_SECONDS = 900

_OBSERVATION_SCHEMA = build_schema(request_id=LONG, txn_id=LONG, seen_at=TIMESTAMP)
_UNPUBLISHED_SCHEMA = build_schema(request_id=LONG, txn_id=LONG, received_at=TIMESTAMP)
_REQUEST_REPORT_SCHEMA = build_schema(
    build_schema(request_id=LONG, report_id=LONG), FEATURE_SCHEMA, is_fraude=INT
)
_ARRIVAL_SCHEMA = build_schema(
    _REQUEST_REPORT_SCHEMA, txn_id=LONG, event_time=TIMESTAMP, batch=LONG
)
_EXAMPLE_SCHEMA = build_schema(_REQUEST_REPORT_SCHEMA, reported_at=TIMESTAMP)


class PublicationMonitor(StreamJob):
    """Report valid requests whose event was not published to the topic by the deadline.

    A request is evaluated once both streams have passed its deadline by ``lateness_seconds``.
    Until then it stays in a state table covering the last few minutes. A stream-stream outer
    join would match every retried request with every redelivered event, and would never
    evaluate the requests at the end of a backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        deadline_seconds: int = PUBLISH_DEADLINE_SECONDS,
        lateness_seconds: int = 60,
    ) -> None:
        super().__init__(spark, base_dir)
        self.deadline_seconds = deadline_seconds
        self.lateness_seconds = lateness_seconds
        self._recent = self._table("recent", _OBSERVATION_SCHEMA)
        self._overdue = self._append_table("unpublished", _UNPUBLISHED_SCHEMA)

    def outputs(self, requests: DataFrame, messages: DataFrame) -> list[StreamOutput]:
        """Union both streams into observations; message rows have a null ``request_id``."""
        received = requests.selectExpr("request_id", "txn_id", "received_at AS seen_at")
        published = messages.selectExpr("txn_id", "appended_at AS seen_at")
        observations = received.unionByName(published, allowMissingColumns=True)
        writer = observations.filter(isnotnull("txn_id")).writeStream.foreachBatch(
            self._advance
        )
        return [StreamOutput("unpublished", writer, PUBLISH_TIMEOUT_SECONDS)]

    def overdue(self) -> DataFrame:
        """Return the requests known to have missed their deadline."""
        return self._overdue.read()

    def unmatched(self) -> DataFrame:
        """Return :meth:`overdue` plus pending unmatched requests; final once the streams end."""
        recent = self._recent.latest()
        return self.overdue().unionByName(self._without_message(recent, recent))

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._recent.has(batch_id):
            return
        with cached(
            batch_df.unionByName(self._recent.version_before(batch_id))
        ) as observations:
            retained, seen_seconds, is_message = (
                observations,
                unix_seconds("seen_at"),
                isnull("request_id"),
            )
            max_time_exprs = (
                F.max(when(condition, seen_seconds))
                for condition in (is_message, ~is_message)
            )
            max_times = tuple(observations.agg(*max_time_exprs).first())
            if None not in max_times:
                is_expired = (
                    seen_seconds
                    < min(max_times) - self.lateness_seconds - self.deadline_seconds
                )
                overdue = self._without_message(
                    observations.filter(is_expired), observations
                )
                self._overdue.write(overdue, batch_id)
                retained = observations.filter(~is_expired)
            self._recent.write(retained, batch_id)

    def _without_message(self, requests: DataFrame, messages: DataFrame) -> DataFrame:
        return find_unpublished_requests(
            requests.filter(isnotnull("request_id")).withColumnRenamed(
                "seen_at", "received_at"
            ),
            messages.filter(isnull("request_id")).withColumnRenamed(
                "seen_at", "appended_at"
            ),
            self.deadline_seconds,
        )


class LabelJoin(StreamJob):
    """Build training examples by joining valid requests to labelled reports as they arrive.

    A report labels the requests with the same ``txn_id`` in the preceding ``horizon_seconds``.
    Both streams are appended to one narrow table, and a pair is emitted by the batch in which
    its second row arrives. Unlike a stream-stream join, this avoids a week of requests in a state
    store, never drops late data, and lets Spark broadcast the reports or split a skewed ``txn_id``.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, horizon_seconds: int = 7 * DAY_SECONDS
    ) -> None:
        super().__init__(spark, base_dir)
        self.horizon_seconds = horizon_seconds
        self._arrivals = DatePartitionedTable(
            spark, self.path("arrivals"), _ARRIVAL_SCHEMA
        )
        self._examples = self._append_table("examples", _EXAMPLE_SCHEMA)

    def outputs(self, requests: DataFrame, reports: DataFrame) -> list[StreamOutput]:
        """Union both streams and append each request-report pair exactly once."""
        request_features = requests.selectExpr(
            "request_id", "txn_id", *FEATURES, "received_at AS event_time"
        )
        labelled_reports = reports.filter(has_valid_label()).withColumnRenamed(
            "reported_at", EVENT_TIME
        )
        arrivals = request_features.unionByName(
            labelled_reports, allowMissingColumns=True
        ).filter(isnotnull("txn_id"))
        return [
            StreamOutput(
                "examples",
                arrivals.writeStream.foreachBatch(self._match),
                LABEL_HORIZON_SECONDS,
            )
        ]

    def examples(self) -> DataFrame:
        """Return the labelled examples written so far."""
        return self._examples.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._examples.has(batch_id):
            return
        with_batch_id = batch_df.withColumn("batch", lit(batch_id).cast(LONG))
        self._arrivals.add_unseen(with_batch_id, ["request_id", "report_id"])
        request_candidates, report_candidates = (
            self._within_reach(batch_df) if batch_id else [self._arrivals.read()] * 2
        )
        requests = request_candidates.filter(isnotnull("request_id")).drop(
            "report_id", LABEL
        )
        reports = report_candidates.filter(isnotnull("report_id")).selectExpr(
            "txn_id",
            "report_id",
            LABEL,
            "event_time AS reported_at",
            "batch AS report_batch",
        )
        with cached_lookups() as prepare:
            pairs = self._pairs(
                requests.filter(col("batch") == batch_id), reports, prepare
            )
            if batch_id:
                earlier_requests = requests.filter(col("batch") < batch_id)
                new_reports = reports.filter(col("report_batch") == batch_id)
                pairs = pairs.union(self._pairs(earlier_requests, new_reports, prepare))
            self._examples.write(pairs, batch_id)

    def _pairs(
        self, requests: DataFrame, reports: DataFrame, prepare: Prepare
    ) -> DataFrame:
        """Range-join requests to reports on ``txn_id`` and horizon-sized time buckets.

        A semi join first checks each request against the earliest and latest report times in its
        own bucket and the next. Unmatched requests therefore never reach the main join, however
        many reports share their ``txn_id``.
        """
        join_keys = ["txn_id", "period"]
        deadline = add_seconds(EVENT_TIME, self.horizon_seconds)
        report_period = period_number("reported_at", self.horizon_seconds)
        bucketed_reports = prepare(
            reports.distinct().withColumn(
                "period", explode(array(report_period - 1, report_period))
            )
        )
        report_ranges = bucketed_reports.groupBy(*join_keys, report_period).agg(
            F.min("reported_at").alias("earliest"), F.max("reported_at").alias("latest")
        )
        bucketed_requests = requests.withColumn(
            "period", period_number(EVENT_TIME, self.horizon_seconds)
        )
        has_matching_report = [
            *(expr(f"asked.{key} = spans.{key}") for key in join_keys),
            (col("latest") >= col(EVENT_TIME)) & (col("earliest") <= deadline),
        ]
        return (
            bucketed_requests.alias("asked")
            .join(
                prepare(report_ranges).alias("spans"), has_matching_report, "left_semi"
            )
            .join(bucketed_reports, join_keys)
            .filter(col("reported_at").between(col(EVENT_TIME), deadline))
        )

    def _within_reach(self, batch_df: DataFrame) -> list[DataFrame]:
        """Return the stored request and report candidates recent enough to join to this batch."""
        min_event_time = F.min(EVENT_TIME)
        start_date_expr = utc_date(
            add_seconds(min_event_time, -self.horizon_seconds)
        ).cast(STRING)
        min_micros, start_date = batch_df.agg(
            unix_micros(min_event_time), start_date_expr
        ).first()
        recent = self._arrivals.read(start_date or "")
        batch_start = timestamp_micros(lit(min_micros).cast(LONG))
        lower_bounds = (add_seconds(batch_start, -self.horizon_seconds), batch_start)
        return [recent.filter(col(EVENT_TIME) >= bound) for bound in lower_bounds]
