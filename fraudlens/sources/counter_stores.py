"""Sources of recent counts for scoring: the counter write log and the online store."""

import logging
from dataclasses import dataclass
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.types import StructType

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.operators.counters import is_live, get_latest_entries
from fraudlens.operators.lookups import with_live_count, with_served_count
from fraudlens.operators.skew import Prepare, lookup_side
from fraudlens.schema import COUNTER_WRITE_SCHEMA, LONG, TIMESTAMP, build_schema
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

TimeRange = tuple[int, int]

# Spark errors that indicate job cancellation rather than a store failure.
_CANCELLATION_ERRORS = (
    "SPARK_JOB_CANCELLED",
    "InterruptedException",
    "ClosedByInterruptException",
)


class CounterSource(Protocol):
    """A source of counts that is re-read on every call to avoid stale data."""

    policy: CounterPolicy

    def attach(
        self,
        requests: DataFrame,
        time_range: TimeRange | None = None,
        prepare: Prepare = lookup_side,
    ) -> DataFrame:
        """Add ``recent_count`` to each request, defaulting to 0.

        ``time_range`` optionally bounds ``received_at``, in epoch seconds, to reduce the data read.
        """


def attach_counts_with_fallback(
    counters: CounterSource,
    requests: DataFrame,
    time_range: TimeRange | None,
    prepare: Prepare,
) -> DataFrame:
    """Add ``recent_count`` and ``fallback``. If the store is unreadable, log a warning and use 0.

    Payments must still be scored during an outage, in which case only the model applies.
    """
    try:
        return counters.attach(requests, time_range, prepare).withColumn(
            "fallback", lit(False)
        )
    except (OSError, Py4JJavaError, PySparkException) as error:
        if any(marker in str(error) for marker in _CANCELLATION_ERRORS):
            raise
        logger.warning(
            "the counter store is unreachable; going on with count 0: %.300s", error
        )
        return _with_zero_count(requests).withColumn("fallback", lit(True))


def entry_schema(policy: CounterPolicy) -> StructType:
    """Return the schema of a published counter entry."""
    return build_schema(
        policy.key_schema,
        window_start=TIMESTAMP,
        recent_count=LONG,
        published_at=TIMESTAMP,
        expires_at=TIMESTAMP,
    )


@dataclass(frozen=True)
class CounterLog:
    """The write log of an online store, used for point-in-time lookups."""

    spark: SparkSession
    path: str
    policy: CounterPolicy = DEFAULT_POLICY

    def writes(self) -> DataFrame:
        """Read all logged writes."""
        return self.spark.read.schema(COUNTER_WRITE_SCHEMA).parquet(self.path)

    def attach(
        self,
        requests: DataFrame,
        time_range: TimeRange | None = None,
        prepare: Prepare = lookup_side,
    ) -> DataFrame:
        """Add the count served as of ``received_at``, or 0 if the log does not exist."""
        if not HadoopFileSystem(self.spark).exists(self.path):
            logger.warning(
                "no counter log at %s; the velocity rule cannot fire", self.path
            )
            return _with_zero_count(requests)
        writes = self.writes()
        if time_range:
            bounds = (time_range[0] - self.policy.ttl_seconds, time_range[1] + 1)
            earliest, latest = (timestamp_seconds(lit(bound)) for bound in bounds)
            writes = writes.filter(col("written_at").between(earliest, latest))
        return with_served_count(requests, writes, self.policy, prepare)


class CounterStore:
    """The online feature table, with one expiring entry per key."""

    def __init__(
        self, spark: SparkSession, path: str, policy: CounterPolicy = DEFAULT_POLICY
    ) -> None:
        self.policy = policy
        self._table = KeyedTable(spark, path, entry_schema(policy), [policy.key])

    def entries(self, min_batch_id: int = 0) -> DataFrame:
        """Return the entries published in or after ``min_batch_id``, including expired ones."""
        recent_df = self._table.read(
            lambda df: df.filter(col("changed_in") >= min_batch_id)
        )
        return recent_df.drop("changed_in")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch of updated window counts. Replaying a batch is a no-op."""
        self._table.merge(
            updates, batch_id, lambda entries: get_latest_entries(entries, self.policy)
        )

    def attach(
        self,
        requests: DataFrame,
        time_range: TimeRange | None = None,
        prepare: Prepare = lookup_side,
    ) -> DataFrame:
        """Add the store's current count, unless it has expired by ``received_at``."""
        live_filter = (
            is_live(timestamp_seconds(lit(time_range[0]))) if time_range else lit(True)
        )
        entries = self._table.read(lambda df: df.filter(live_filter))
        return with_live_count(
            requests, entries, col("received_at"), self.policy, prepare
        )


def _with_zero_count(requests: DataFrame) -> DataFrame:
    return requests.withColumn("recent_count", lit(0).cast(LONG))
