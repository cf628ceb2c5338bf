"""Idempotent Parquet writes that are safe to retry after a failure."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudlens.session import records_to_dataframe
from fraudlens.sources.files import HadoopFileSystem

_COMPLETE = "_COMPLETE"


class BatchTable:
    """A Parquet table written in numbered batches, each committed atomically.

    Each write attempt uses its own directory, ``batch=<number>/attempt=<id>``, and becomes visible
    once its commit marker exists. Rewriting a committed batch is a no-op, which makes micro-batch
    retries and job reruns idempotent. Nothing is renamed, overwritten or deleted, so these
    guarantees also hold on object stores. A table supports only one writer at a time.

    Batches can be appends (:meth:`read`) or full table snapshots (:meth:`latest`).
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self.folder(batch_id) is not None

    def folder(self, batch_id: int) -> str | None:
        """Return the batch's plain Parquet directory, or ``None`` if it is not committed."""
        batch_path = f"{self.path}/batch={batch_id}"
        attempt_paths = (
            f"{batch_path}/{name}" for name in self._files.names(batch_path)
        )
        return next(
            (
                path
                for path in attempt_paths
                if self._files.exists(f"{path}/{_COMPLETE}")
            ),
            None,
        )

    def folders(self) -> list[str]:
        """Return the directories of all committed batches, oldest first."""
        return [path for path in map(self.folder, self._numbers()) if path]

    def newest_folder(self) -> str | None:
        """Return the directory of the latest committed batch."""
        return next(filter(None, map(self.folder, reversed(self._numbers()))), None)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch."""
        return next(
            (batch_id for batch_id in reversed(self._numbers()) if self.has(batch_id)),
            None,
        )

    def next_batch(self) -> int:
        """Return the ID after the latest committed batch, or 0 if there is none."""
        return 0 if (last_id := self.last_batch()) is None else last_id + 1

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the given batch (by default, the next) and return the stored batch.

        ``audit`` validates the written rows before the commit and can reject them by raising.
        """
        if batch_id is None:
            batch_id = self.next_batch()
        elif attempt_path := self.folder(batch_id):
            return self.scan([attempt_path])
        attempt_path = f"{self.path}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.partitionBy(*partition_by).parquet(
            attempt_path
        )
        written = self.scan([attempt_path])
        if audit:
            audit(written)
        self._files.touch(f"{attempt_path}/{_COMPLETE}")
        return written

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.scan(self.folders())

    def latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.scan(filter(None, [self.newest_folder()]))

    def version_before(self, batch_id: int) -> DataFrame:
        """Read the latest batch before ``batch_id``, listing the table only if IDs have a gap."""
        if path := self.folder(batch_id - 1) or self.folder(batch_id - 2):
            return self.scan([path])
        earlier_paths = (
            self.folder(n) for n in reversed(self._numbers()) if n < batch_id
        )
        return self.scan(islice(filter(None, earlier_paths), 1))

    def current_partitions(self, partition_column: str) -> DataFrame:
        """Read each partition from the latest committed batch that contains it."""
        latest_paths = {
            value: f"{path}/{partition_column}={value}"
            for path in self.folders()
            for value in self._files.partition_values(path, partition_column)
        }
        return self.scan(latest_paths.values())

    def scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not (paths := list(paths)):
            return records_to_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _numbers(self) -> list[int]:
        return self._files.partition_numbers(self.path, "batch")


def write_version(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the latest version of the table at ``path`` and return the stored rows."""
    return BatchTable(df.sparkSession, path, df.schema).write(
        df, partition_by=partition_by
    )
