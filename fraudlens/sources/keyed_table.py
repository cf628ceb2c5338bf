"""Upserts into plain Parquet, for deployments without a table format that supports ``MERGE``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.types import StructType

from fraudlens.errors import StorageError
from fraudlens.schema import LONG, build_schema
from fraudlens.sources.append_table import AppendTable
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.workspace import cached

Transform = Callable[[DataFrame], DataFrame]


class ChangeLog:
    """A merge-on-read table with one row per key, stored as numbered batches of updates.

    Each batch stores only its own rows, with its id in ``changed_in``, and reads return the latest
    row per key. Old batches are compacted ``levels`` deep but the table is never fully rewritten,
    which suits tables that grow for the lifetime of a job, such as those with a row per window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        levels: int = 3,
    ) -> None:
        self.keys = list(keys)
        storage_schema = build_schema(schema, changed_in=LONG)
        self.batches = AppendTable(
            spark,
            path,
            storage_schema,
            lambda df: _get_latest_records(df, keys),
            levels,
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates``, which must have one row per key. Replaying a batch is a no-op."""
        self.batches.write(_with_batch_id(updates, batch_id), batch_id)

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        """Return the latest row for each key, including ``changed_in``.

        ``prefilter`` is applied to the stored rows before deduplication. If it keeps a row, it
        must also keep all later rows for that key.
        """
        paths = self.batches.folders()
        df = self.batches.scan(paths)
        df = prefilter(df) if prefilter else df
        return _get_latest_records(df, self.keys) if len(paths) > 1 else df


class KeyedTable:
    """A :class:`ChangeLog` with periodic full compaction, for tables that are read every batch.

    After ``fold_after`` batches, a full snapshot is written to start a new ``generation=<batch>``
    directory. This bounds the number of directories a read opens regardless of how long the job
    has run, and allows earlier generations to be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 32,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.fold_after = fold_after
        self._files = HadoopFileSystem(spark)

    def last_batch(self) -> int | None:
        """Return the latest batch id."""
        return self._generation().batches.last_batch()

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        """Return the latest row for each key. See :meth:`ChangeLog.read`."""
        return self._generation().read(prefilter)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates``, which must have one row per key. Replaying a batch is a no-op."""
        if self._is_new(batch_id):
            self._write(updates, batch_id)

    def merge(self, updates: DataFrame, batch_id: int, merge_fn: Transform) -> None:
        """Apply ``merge_fn`` to ``updates`` and the existing rows for their keys, then upsert."""
        if not self._is_new(batch_id):
            return
        if self.last_batch() is None:
            self._write(merge_fn(updates), batch_id)
            return
        join_conditions = [expr(f"old.`{key}` <=> new.`{key}`") for key in self.keys]
        with cached(updates):
            updated_keys = updates.select(*self.keys).distinct().alias("new")
            existing_df = self.read(
                lambda df: df.alias("old").join(
                    updated_keys, join_conditions, "left_semi"
                )
            )
            combined_df = updates.unionByName(
                existing_df.drop("changed_in"), allowMissingColumns=True
            )
            self._write(merge_fn(combined_df), batch_id)

    def _is_new(self, batch_id: int) -> bool:
        last_batch_id = self.last_batch()
        if last_batch_id is None or batch_id > last_batch_id:
            return True
        if not self._generation(holding=batch_id).batches.has(batch_id):
            raise StorageError(
                f"batch {batch_id} cannot follow batch {last_batch_id} in {self.path}"
            )
        return False

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        generation = self._generation()
        if len(generation.batches.folders()) < self.fold_after:
            generation.upsert(updates, batch_id)
            return
        batch_df = _with_batch_id(updates.select(*self.schema.names), batch_id)
        snapshot = _get_latest_records(
            generation.batches.read().unionByName(batch_df), self.keys
        )
        self._starting_at(batch_id).batches.write(snapshot, batch_id)

    def _generation(self, holding: int | None = None) -> ChangeLog:
        """Return the latest generation with a committed first batch, up to ``holding`` if set."""
        for first_batch_id in reversed(
            self._files.partition_numbers(self.path, "generation")
        ):
            generation = self._starting_at(first_batch_id)
            if (
                holding is None or first_batch_id <= holding
            ) and generation.batches.has(first_batch_id):
                return generation
        return self._starting_at(0)

    def _starting_at(self, first_batch_id: int) -> ChangeLog:
        path = f"{self.path}/generation={first_batch_id}"
        return ChangeLog(self.spark, path, self.schema, self.keys, levels=0)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("changed_in", lit(batch_id).cast(LONG))


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_values = (
        max_by(name, "changed_in").alias(name)
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
