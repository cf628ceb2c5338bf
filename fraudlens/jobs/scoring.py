"""Score requests and archived payments, apply the decision rules and write the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions.payments import is_scorable
from fraudlens.functions.rules import prediction
from fraudlens.ml.registry import Model
from fraudlens.operators.counters import with_count_as_of
from fraudlens.operators.decisions import to_decision_records, decide
from fraudlens.operators.messages import encode_events
from fraudlens.operators.requests import (
    get_arrival_range,
    validate_requests,
    invalid,
    filter_valid,
    parse_valid_requests,
)
from fraudlens.operators.skew import cached_lookups
from fraudlens.schema import (
    DOUBLE,
    FEATURE_SCHEMA,
    HEADER_SCHEMA,
    INT,
    LONG,
    REQUEST_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from fraudlens.session import overridden
from fraudlens.sources.append_table import AppendTable
from fraudlens.sources.batch_table import write_version
from fraudlens.sources.counter_stores import CounterSource, attach_counts_with_fallback
from fraudlens.sources.topics import FileTopic, Topic
from fraudlens.workspace import cached

DECISION_SCHEMA = build_schema(
    build_schema(request_id=LONG, received_at=TIMESTAMP),
    HEADER_SCHEMA,
    request=FEATURE_SCHEMA,
    model_version=INT,
    score=DOUBLE,
    alert=BooleanType(),
    action=STRING,
    recent_count=LONG,
    reason=STRING,
    fallback=BooleanType(),
)


def validate_and_score(
    requests: DataFrame, model: Model, counters: CounterSource
) -> DataFrame:
    """Parse raw requests and return the valid ones with ``recent_count`` and ``score`` added."""
    return model.apply(counters.attach(parse_valid_requests(requests)))


class Scorer:
    """Scoring pipeline: validate, look up the count, predict, decide, and publish the event.

    Decisions and invalid requests are written under ``folder``. Events are also written there
    unless an ``events`` topic is provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        counters: CounterSource,
        events: Topic | None = None,
    ) -> None:
        self.model, self.counters = model, counters
        self.decisions = AppendTable(spark, f"{folder}/decisions", DECISION_SCHEMA)
        self.invalid = AppendTable(
            spark, f"{folder}/invalid", build_schema(REQUEST_SCHEMA, bad_fields=STRING)
        )
        self.events = events or FileTopic(spark, f"{folder}/events")

    def score(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Score one batch of raw requests and return its stored decision records.

        Retries are idempotent: only missing outputs are written, so a request never gets a second
        decision, even from a newer model. ``fallback`` flags decisions made with a count of 0
        because the counter store was unreachable.
        """
        with cached(
            _validate_requests(requests)
        ) as validated, cached_lookups() as prepare_lookup:
            self.invalid.write(invalid(validated), batch_id)
            arrival_range = get_arrival_range(validated)
            with_counts = attach_counts_with_fallback(
                self.counters, filter_valid(validated), arrival_range, prepare_lookup
            )
            decisions = decide(self.model.apply(with_counts), self.counters.policy)
            records = self.decisions.write(
                to_decision_records(decisions, "fallback"), batch_id
            )
        flattened = records.select("*", "request.*")
        self.events.publish(encode_events(flattened, col("received_at")), batch_id)
        return records


def partition_requests_by_validity(requests: DataFrame, path: str) -> DataFrame:
    """Write requests to ``valid=true`` and ``valid=false`` partitions and return the stored rows.

    Invalid requests retain their body along with any features that could be parsed. Each task
    keeps both writers open, so the input is read once without caching or sorting.
    """
    validated = _validate_requests(requests)
    with overridden(
        requests.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        return write_version(validated, path, partition_by=["valid"])


def score_history(history: DataFrame, model: Model, folder: str) -> DataFrame:
    """Add ``score`` and ``prediction`` to scorable payments; write the rest to ``unscorable``."""
    write_version(history.filter(~is_scorable()), f"{folder}/unscorable")
    return _predict_payments(history, model)


def replay_decisions(
    history: DataFrame,
    model: Model,
    folder: str,
    policy: CounterPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest a model and policy on past payments, then write and return the ``decisions``.

    ``unscorable`` payments are written separately but still contribute to other payments' counts.
    """
    write_version(history.filter(~is_scorable()), f"{folder}/unscorable")
    decisions = decide(
        _predict_payments(with_count_as_of(history, policy), model), policy
    )
    return write_version(decisions, f"{folder}/decisions")


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, retaining ``body`` only for invalid rows."""
    return validate_requests(requests).withColumn(
        "body", when(~col("valid"), col("body"))
    )


def _predict_payments(payments: DataFrame, model: Model) -> DataFrame:
    return model.apply(payments.filter(is_scorable())).withColumn(
        "prediction", prediction()
    )
