"""Shared runtime for streaming jobs: output paths, per-output checkpoints and query lifecycle."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fraudlens.session import is_local, overridden, scheduler_pool
from fraudlens.sources.append_table import AppendTable
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.sources.keyed_table import ChangeLog
from fraudlens.workspace import cached

_POLL_SECONDS = 0.1
_CHANGES_PER_TASK = 100_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Per-account or per-request state outgrows the executor heap, so clusters use the RocksDB state
# store with changelog checkpointing, which uploads only each batch's changes.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamOutput:
    """One streaming query of a job. With ``every_seconds=0`` it triggers as often as possible."""

    name: str
    writer: DataStreamWriter
    every_seconds: int = 0


class RunningJob:
    """A job's started queries, keyed by output name. Exiting a ``with`` block stops them."""

    def __init__(self, draining: bool) -> None:
        self.queries: dict[str, StreamingQuery] = {}
        self._draining = draining

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def has_ended(self) -> bool:
        """Wait briefly and return whether the job has terminated; raise if a query failed.

        A draining job terminates when all queries do; a continuous job as soon as any does.
        """
        terminated = [
            query.awaitTermination(_POLL_SECONDS) for query in self.queries.values()
        ]
        return all(terminated) if self._draining else any(terminated)

    def wait(self) -> None:
        """Block until the job terminates, then stop any remaining queries."""
        with self:
            while not self.has_ended():
                pass

    def stop(self) -> None:
        """Stop all queries; each resumes from its checkpoint on the next start."""
        for query in self.queries.values():
            query.stop()


class StreamJob(ABC):
    """A job that stores outputs and checkpoints under ``base_dir``; reuse it to resume."""

    #: Session settings required by the job's queries.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark, self.folder = spark, base_dir

    @abstractmethod
    def outputs(self, *streams: DataFrame) -> list[StreamOutput]:
        """Declare the job's queries over its input streams."""

    def start(
        self,
        *streams: DataFrame,
        drain: bool = False,
        state_partitions: int | None = None,
    ) -> RunningJob:
        """Start all queries. With ``drain``, they process the available backlog and terminate.

        ``state_partitions`` is fixed when a checkpoint is first created, so size it for the
        largest expected cluster. It defaults to the session's shuffle partition count.
        """
        running_job = RunningJob(drain)
        settings = {**self._defaults(), **self.settings}
        if state_partitions:
            settings[_PARTITIONS_SETTING] = str(state_partitions)
        try:
            with overridden(self.spark, settings):
                for output in self.outputs(*streams):
                    running_job.queries[output.name] = self._start(output, drain)
        except BaseException:
            running_job.stop()
            raise
        return running_job

    def run(
        self,
        *streams: DataFrame,
        drain: bool = False,
        state_partitions: int | None = None,
    ) -> Self:
        """Start all queries and block until the job terminates or a query fails."""
        self.start(*streams, drain=drain, state_partitions=state_partitions).wait()
        return self

    def path(self, name: str) -> str:
        """Return the storage path of an output."""
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of an output."""
        return self.path(f"checkpoints/{name}")

    def _defaults(self) -> dict[str, str]:
        """Return default streaming settings; values already set on the session take precedence."""
        # AQE does not coalesce state partitions, and Spark's default of 200 overloads one machine.
        local_defaults = {
            _PARTITIONS_SETTING: str(self.spark.sparkContext.defaultParallelism)
        }
        defaults = local_defaults if is_local(self.spark) else dict(CLUSTER_DEFAULTS)
        if HadoopFileSystem(self.spark).is_local(self.folder):
            defaults.update(_LOCAL_DISK_DEFAULTS)
        return {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }

    def _table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, self.path(name), schema)

    def _append_table(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def _change_log(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> ChangeLog:
        return ChangeLog(self.spark, self.path(name), schema, keys)

    def _parquet_output(
        self,
        name: str,
        df: DataFrame,
        trigger_seconds: int = 0,
        partition_by: Sequence[str] = (),
    ) -> StreamOutput:
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        return StreamOutput(name, writer.partitionBy(*partition_by), trigger_seconds)

    def _read_parquet(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def _start(self, output: StreamOutput, drain: bool) -> StreamingQuery:
        trigger_interval = f"{output.every_seconds} seconds"
        with scheduler_pool(self.spark, output.name):
            return (
                output.writer.queryName(self.path(output.name))
                .option("checkpointLocation", self.checkpoint(output.name))
                .trigger(
                    **(
                        {"availableNow": True}
                        if drain
                        else {"processingTime": trigger_interval}
                    )
                )
                .start()
            )


def foreach_nonempty_batch(
    aggregated_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "update",
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_id)`` for each non-empty micro-batch of an aggregation.

    Each batch is always fully materialized, once. This is what commits the aggregation state,
    even when ``handler`` skips a retried batch that it has already written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if row_count := batch_df.count():
                handler(
                    batch_df.coalesce(math.ceil(row_count / _CHANGES_PER_TASK)),
                    batch_id,
                )

    return aggregated_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
