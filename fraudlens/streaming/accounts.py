"""Streaming per-account features and burst detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions.payments import finite_or_null, finite_sum
from fraudlens.schema import AMOUNT, DOUBLE, EVENT_TIME, LONG, TIMESTAMP, build_schema
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.streaming.runtime import StreamOutput, StreamJob, foreach_nonempty_batch
from fraudlens.streaming.windows import with_tumbling_window, session_windows

_WINDOW_KEY_SCHEMA = build_schema(account_id=LONG, window_start=TIMESTAMP)
_FEATURE_SCHEMA = build_schema(
    _WINDOW_KEY_SCHEMA, payments=LONG, distinct_keys=LONG, amount=DOUBLE
)
_BURST_SCHEMA = build_schema(
    account_id=LONG,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    payments=LONG,
    amount=DOUBLE,
)


class AccountFeatures(StreamJob):
    """Maintain the payment count, distinct key count and total amount per account and window.

    Keys are deduplicated before counting, using one small state row per account, window and key
    rather than one set per account. This spreads a high-volume account across all partitions
    while keeping the distinct count exact.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: CounterPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy
        self._features = self._change_log(
            "account_features", _FEATURE_SCHEMA, _WINDOW_KEY_SCHEMA.names
        )

    def outputs(self, payments: DataFrame) -> list[StreamOutput]:
        """Upsert the updated windows once per refresh interval."""
        windowed_df = with_tumbling_window(
            payments.filter(isnotnull("account_id")), self.policy
        )
        group_keys = ["window", *_WINDOW_KEY_SCHEMA.names]
        distinct_pay_keys = windowed_df.select(*group_keys, "pay_key").distinct()
        totals = (
            windowed_df.select(*group_keys, AMOUNT, lit(True).alias("paid"))
            .unionByName(distinct_pay_keys, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                count("paid").alias("payments"),
                count("pay_key").alias("distinct_keys"),
                finite_sum().alias("amount"),
            )
        )
        writer = foreach_nonempty_batch(totals.drop("window"), self._features.upsert)
        return [StreamOutput("account_features", writer, self.policy.refresh_seconds)]

    def features(self) -> DataFrame:
        """Return the latest features for each account and window."""
        return self._features.read().drop("changed_in")


class AccountBursts(StreamJob):
    """Detect per-account sessions whose payment count exceeds the policy's threshold.

    A session closes after an inactivity gap longer than the policy's window.
    """

    # Merge sessions locally before the shuffle, so a high-volume account shuffles only a few rows.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self, spark: SparkSession, folder: str, policy: CounterPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy

    def outputs(self, payments: DataFrame) -> list[StreamOutput]:
        """Append each burst once its session has closed."""
        aggregations = [
            F.min(EVENT_TIME).alias("min"),
            F.max(EVENT_TIME).alias("max"),
            count("*").alias("count"),
            F.sum(finite_or_null(AMOUNT)).alias("sum"),
        ]
        payments_with_account = payments.filter(isnotnull("account_id"))
        sessions = session_windows(
            payments_with_account, ["account_id"], aggregations, self.policy
        )
        return [
            self._parquet_output(
                "bursts", self._long(sessions), self.policy.refresh_seconds
            )
        ]

    def bursts(self) -> DataFrame:
        """Return closed bursts along with those still open in the checkpointed state."""
        closed_bursts = self._read_parquet("bursts", _BURST_SCHEMA)
        checkpoint = self.checkpoint("bursts")
        if not HadoopFileSystem(self.spark).names(f"{checkpoint}/commits"):
            return closed_bursts
        state = self.spark.read.format("statestore").load(checkpoint)
        return closed_bursts.unionByName(self._long(state.select("value.*")))

    def _long(self, sessions: DataFrame) -> DataFrame:
        """Return sessions over the threshold as bursts. Input aggregates use state store names."""
        return sessions.filter(col("count") > self.policy.threshold).select(
            "account_id",
            col("min").alias("first_time"),
            col("max").alias("last_time"),
            col("count").alias("payments"),
            zeroifnull("sum").alias("amount"),
        )
