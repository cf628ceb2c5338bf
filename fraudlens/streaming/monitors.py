"""Topic monitors for consumption progress and heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from fraudlens.schema import INT, LONG, STRING, build_schema
from fraudlens.streaming.runtime import StreamOutput, StreamJob, foreach_nonempty_batch

REPORT_SECONDS = 30

_PROGRESS_SCHEMA = build_schema(
    topic_partition=INT,
    messages=LONG,
    first_offset=LONG,
    last_offset=LONG,
    payload_bytes=LONG,
)
_HEAVY_HITTER_SCHEMA = build_schema(
    kind=STRING, entity=STRING, total=LONG, messages=LONG
)

# A frequent-items sketch with n counters has an error of at most (this factor / n) * total count.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_SHARDS = 16


class ConsumptionMonitor(StreamJob):
    """Track a subscription's consumed messages and missing offsets per topic partition."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._totals = self._table("progress", _PROGRESS_SCHEMA)

    def outputs(self, messages: DataFrame) -> list[StreamOutput]:
        """Write the running totals for each topic partition."""
        totals = messages.groupBy("topic_partition").agg(
            count("*").alias("messages"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
        )
        writer = foreach_nonempty_batch(totals, self._totals.write, "complete")
        return [StreamOutput("progress", writer, REPORT_SECONDS)]

    def progress(self) -> DataFrame:
        """Return the totals, with the number of offsets missing between the first and last."""
        lost_offsets = expr("last_offset - first_offset + 1 - messages AS lost_offsets")
        return self._totals.latest().select(
            *_PROGRESS_SCHEMA.names[:-1], lost_offsets, "payload_bytes"
        )


class HeavyHitters(StreamJob):
    """Track the accounts and keys with at least ``min_share`` of all payments, in fixed memory.

    Nothing below ``min_share - tolerance`` is reported, and estimates are within ``tolerance``
    of the true count, both as fractions of all payments. The state is a few frequent-items
    sketches, and each task shuffles only its partial sketches.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        min_share: float = 0.005,
        tolerance: float = 0.001,
    ) -> None:
        super().__init__(spark, base_dir)
        self._cutoff = min_share - tolerance / 2
        self._counters = math.ceil(_SKETCH_ERROR_FACTOR / (tolerance / 2))
        self._report = self._table("heavy_hitters", _HEAVY_HITTER_SCHEMA)

    def outputs(self, payments: DataFrame) -> list[StreamOutput]:
        """Write the current heavy-hitter report."""
        sketch = expr(
            f"approx_top_k_accumulate(entity, {self._counters}) FILTER (WHERE entity IS NOT NULL)"
        )
        sketches = (
            payments.selectExpr(
                "stack(2, 'account', string(account_id), 'key', pay_key) AS (kind, entity)"
            )
            .withColumn("shard", spark_partition_id() % _SKETCH_SHARDS)
            .groupBy("kind", "shard")
            .agg(count("*").alias("total"), sketch.alias("sketch"))
        )
        writer = foreach_nonempty_batch(sketches, self._store, "complete")
        return [StreamOutput("heavy_hitters", writer, REPORT_SECONDS)]

    def report(self) -> DataFrame:
        """Return each heavy-hitter ``entity``, its estimated ``messages`` and the exact ``total``."""
        return self._report.latest()

    def _store(self, sketches: DataFrame, batch_id: int) -> None:
        combined = sketches.groupBy("kind").agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {self._counters})").alias("sketch"),
        )
        estimates = inline(expr(f"approx_top_k_estimate(sketch, {self._counters})"))
        candidates = combined.select(
            "kind", "total", estimates.alias("entity", "messages")
        )
        self._report.write(
            candidates.filter(col("messages") >= self._cutoff * col("total")), batch_id
        )
