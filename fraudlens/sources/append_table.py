"""Append-only tables with tiered compaction, for long-running jobs."""

from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudlens.errors import StorageError
from fraudlens.session import records_to_dataframe
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.files import HadoopFileSystem

_MARKER = "_APPEND_TABLE"
_FANOUT = 16


class AppendTable:
    """A table of batches with increasing IDs, compacted so that reads scan few directories.

    Once writes move past a range of 16 IDs, its batches are compacted into one batch of the nested
    ``_folded`` table, which is compacted in the same way, up to ``levels`` deep. A read therefore
    scans at most 16 directories per level, plus one for every 4,096 batches (about a day and a
    half of 30-second micro-batches). After compaction, the source batches are never read again
    and may be expired. The optional ``deduplicate`` function drops superseded rows during
    compaction. As in :class:`BatchTable`, rewriting a committed batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
        levels: int = 3,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._batches = BatchTable(spark, path, schema)
        self._files = HadoopFileSystem(spark)
        self._shrink = deduplicate
        self._open_range = None
        self._folds = None
        if levels:
            self._folds = AppendTable(
                spark, f"{path}/_folded", schema, deduplicate, levels - 1
            )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` holds an append table (incremental batches, not snapshots)."""
        return HadoopFileSystem(spark).exists(f"{path}/{_MARKER}")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._batches.has(batch_id)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch."""
        return self._batches.last_batch()

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write ``df`` as the given batch (by default, the next) and return the stored batch."""
        batch_id = self._batches.next_batch() if batch_id is None else batch_id
        if batch_id // _FANOUT != self._open_range and not self.has(batch_id):
            self._open(batch_id)
        return self._batches.write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.scan(self.folders())

    def folders(self) -> list[str]:
        """Return the plain Parquet directories that together hold all committed batches."""
        compacted_paths = self._folds.folders() if self._folds else []
        return [
            *compacted_paths,
            *filter(None, map(self._batches.folder, self._unfolded())),
        ]

    def scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not (paths := list(paths)):
            return records_to_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _open(self, batch_id: int) -> None:
        """Compact all earlier ID ranges and open the range that contains ``batch_id``."""
        if batch_id < self._first_unfolded():
            raise StorageError(f"batch {batch_id} comes too late for {self.path}")
        if not self.is_at(self.spark, self.path):
            self._files.touch(f"{self.path}/{_MARKER}")
        ids_to_compact = (
            n
            for n in self._unfolded()
            if self._folds and n // _FANOUT < batch_id // _FANOUT
        )
        for range_id, batch_ids in groupby(ids_to_compact, lambda n: n // _FANOUT):
            df = self.scan(filter(None, map(self._batches.folder, batch_ids)))
            df = self._shrink(df) if self._shrink else df.hint("rebalance")
            self._folds.write(df, range_id)
        self._open_range = batch_id // _FANOUT

    def _first_unfolded(self) -> int:
        last_range_id = self._folds.last_batch() if self._folds else None
        return 0 if last_range_id is None else (last_range_id + 1) * _FANOUT

    def _unfolded(self) -> list[int]:
        first_id = self._first_unfolded()
        return [
            n
            for n in self._files.partition_numbers(self.path, "batch")
            if n >= first_id
        ]
