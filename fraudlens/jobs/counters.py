"""Batch maintenance of counter tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.operators.counters import (
    to_key_values,
    counter_snapshot,
    build_counter_versions,
    count_by_tick,
    window_counts,
)
from fraudlens.schema import LONG, TIMESTAMP, build_schema
from fraudlens.sources.batch_table import write_version
from fraudlens.sources.key_value import KeyValueStore
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.workspace import cut_lineage


def backfill_versions(
    history: DataFrame, path: str, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write and return all historical counter versions. A rerun replaces the previous output."""
    return write_version(
        build_counter_versions(count_by_tick(history, policy), policy), path
    )


def export_snapshot(
    history: DataFrame,
    path: str,
    clock: datetime | None = None,
    policy: CounterPolicy = DEFAULT_POLICY,
    mirror: KeyValueStore | None = None,
) -> DataFrame:
    """Write the key-value entries that are live as of ``clock``, and return all entries.

    Payments not yet published as of ``clock`` are excluded. ``clock`` defaults to the latest
    publish time derived from the history. Live entries are also written to ``mirror``, if
    provided.
    """
    clock_col = None if clock is None else lit(clock)
    snapshot = cut_lineage(counter_snapshot(history, policy, clock_col))
    as_of = (
        snapshot.agg(F.max("published_at")).scalar() if clock_col is None else clock_col
    )
    entries = to_key_values(snapshot, as_of, policy)
    live_entries = write_version(entries.filter("live").drop("live"), path)
    if mirror:
        mirror.put(live_entries)
    return entries


class WindowCountTable:
    """Table of window counts that is updated incrementally instead of recomputed."""

    def __init__(
        self, spark: SparkSession, path: str, policy: CounterPolicy = DEFAULT_POLICY
    ) -> None:
        self.policy = policy
        self._keys = [policy.key, "window_start"]
        schema = build_schema(
            policy.key_schema, window_start=TIMESTAMP, payments=LONG, added=LONG
        )
        self._table = KeyedTable(spark, path, schema, self._keys)

    def add(self, payments: DataFrame, batch_id: int) -> None:
        """Add a batch of payments, regardless of lateness, and upsert the affected windows.

        Batch ids must increase in the order batches are added; replaying a batch is a no-op.
        """
        counts = window_counts(payments, self.policy).withColumn("new", col("payments"))
        sums = (F.sum("payments").alias("payments"), F.sum("new").alias("added"))
        self._table.merge(
            counts, batch_id, lambda df: df.groupBy(*self._keys).agg(*sums)
        )

    def counts(self) -> DataFrame:
        """Return all windows with the latest batch's ``added`` count and ``change`` type."""
        in_last_batch = col("changed_in") == lit(self._table.last_batch())
        change_type = when(col("added") == col("payments"), "inserted").otherwise(
            "updated"
        )
        return self._table.read().select(
            *self._keys,
            "payments",
            when(in_last_batch, col("added")).otherwise(0).alias("added"),
            when(in_last_batch, change_type).otherwise("kept").alias("change"),
        )
