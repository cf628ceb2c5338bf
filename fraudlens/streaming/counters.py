"""Streaming counts of recent payments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions.clock import add_seconds
from fraudlens.operators.counters import to_key_values
from fraudlens.schema import LONG, TIMESTAMP, build_schema
from fraudlens.sources.counter_stores import CounterStore, entry_schema
from fraudlens.sources.key_value import KeyValueStore
from fraudlens.streaming.runtime import StreamOutput, StreamJob, foreach_nonempty_batch
from fraudlens.streaming.windows import sliding_windows, tumbling_windows


class CounterPublisher(StreamJob):
    """Count accepted payments per key and window, and publish each update with an expiry time.

    Every updated count is upserted into the ``windows`` table. If ``online`` is enabled, each
    key's latest window is also written to the ``store`` used for scoring, and then replicated to
    the optional ``mirror`` for services outside Spark.
    """

    OUTPUT = "window_counts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: CounterPolicy = DEFAULT_POLICY,
        online: bool = True,
        mirror: KeyValueStore | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy
        self.online = online
        self.mirror = mirror
        self.windows = self._change_log(
            self.OUTPUT, entry_schema(policy), [policy.key, "window_start"]
        )
        self.store = CounterStore(spark, self.path("counters"), policy)

    def outputs(self, payments: DataFrame) -> list[StreamOutput]:
        """Publish updated counts, including open windows, once per refresh interval."""
        count = F.count("*").alias("recent_count")
        counts = tumbling_windows(payments, [self.policy.key], [count], self.policy)
        return [
            StreamOutput(
                self.OUTPUT,
                foreach_nonempty_batch(counts, self._publish),
                self.policy.refresh_seconds,
            )
        ]

    def window_counts(self) -> DataFrame:
        """Return ``payments`` per window, using the latest count since counts are cumulative."""
        count = col("recent_count").alias("payments")
        return self.windows.read().select(*self.windows.keys, count)

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        now = lit(datetime.now(UTC))
        timestamps = {
            "published_at": now,
            "expires_at": add_seconds(now, self.policy.ttl_seconds),
        }
        entries = updates.withColumns(timestamps)
        self.windows.upsert(entries, batch_id)
        if not self.online:
            return
        self.store.upsert(entries.filter(isnotnull(self.policy.key)), batch_id)
        if self.mirror:
            self.mirror.put(
                to_key_values(self.store.entries(batch_id), now, self.policy)
            )


class SlidingCounts(StreamJob):
    """Count accepted payments in windows that slide by one tick, so the count never resets."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: CounterPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy
        self._counts = self._change_log(
            "sliding_counts",
            build_schema(
                policy.key_schema,
                window_start=TIMESTAMP,
                window_end=TIMESTAMP,
                payments=LONG,
            ),
            [policy.key, "window_start"],
        )

    def outputs(self, payments: DataFrame) -> list[StreamOutput]:
        """Upsert updated counts once per refresh interval."""
        count = F.count("*").alias("payments")
        counts = sliding_windows(payments, [self.policy.key], [count], self.policy)
        writer = foreach_nonempty_batch(counts, self._counts.upsert)
        return [StreamOutput("sliding_counts", writer, self.policy.refresh_seconds)]

    def counts(self) -> DataFrame:
        """Return the latest count for each key and window."""
        return self._counts.read().drop("changed_in")
