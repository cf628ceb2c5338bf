"""Read corpus input tables and resolve tokenizer paths."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fraudlens.sources.files import HadoopFileSystem

_HOLDOUT_MODULUS = 5
# Spark's minimum input split size is 4 MB, but far less text is enough to justify a task.
_BYTES_PER_TASK = 2**19
_IDLE_BELOW_BYTES_PER_CORE = 3 * 2**20


@dataclass(frozen=True)
class Corpus:
    """Corpus tables stored as ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents, repartitioning small tables whose scan would leave cores idle."""
        docs = self._table("documents")
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = HadoopFileSystem(self.spark).size(self._path("documents"))
        if size_bytes >= num_cores * _IDLE_BELOW_BYTES_PER_CORE:
            return docs
        num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
        return (
            docs.repartition(num_partitions, "doc_id") if num_partitions > 1 else docs
        )

    def embeddings(self) -> DataFrame:
        """Read the embeddings table, which has one ``embedding`` per ``vec_id``."""
        return self._table("embeddings")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items that must be excluded from the training data."""
        return self._table("benchmark")

    def training_labels(self) -> DataFrame:
        """Read the ``quality`` and ``toxic`` labels, excluding held-out documents."""
        return self._table("labels").filter(~is_held_out())

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _HOLDOUT_MODULUS == 0


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
