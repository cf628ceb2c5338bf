"""Catalog of the input tables for a deployment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from fraudlens.operators.messages import parse_accepted_payments
from fraudlens.schema import (
    HISTORY_COLUMNS,
    MESSAGE_SCHEMA,
    REPORT_SCHEMA,
    REQUEST_SCHEMA,
)
from fraudlens.sources.counter_stores import CounterLog
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.sources.history import read_history
from fraudlens.sources.topics import file_stream

# Roughly 5,000 rows of stored JSON, enough to justify a separate task.
_JSON_BYTES_PER_TASK = 2**17


@dataclass(frozen=True)
class Catalog:
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table}.parquet"

    def history(self, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
        """Read the payment history."""
        return read_history(self.spark, self.path("payment_history"), columns)

    def messages(self) -> DataFrame:
        """Read a dump of the raw input topic."""
        path = self.path("topic_messages")
        return _repartition_for_parsing(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(path), path, "msg_id"
        )

    def requests(self) -> DataFrame:
        """Read the raw scoring requests."""
        path = self.path("api_requests")
        return _repartition_for_parsing(
            self.spark.read.schema(REQUEST_SCHEMA).parquet(path), path, "request_id"
        )

    def reports(self) -> DataFrame:
        """Read the fraud reports, which label payments after the fact."""
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.path("fraud_reports"))

    def counter_log(self) -> CounterLog:
        """Return the write log of the online counter store."""
        return CounterLog(self.spark, self.path("counter_writes"))

    def message_stream(self) -> DataFrame:
        """Read the raw input topic as a stream."""
        path = self.path("topic_messages")
        return _repartition_for_parsing(
            file_stream(self.spark, path, MESSAGE_SCHEMA), path, "msg_id"
        )

    def payment_stream(self) -> DataFrame:
        """Read accepted payments from the input topic as a stream."""
        return parse_accepted_payments(self.message_stream())

    def request_stream(self) -> DataFrame:
        """Read the scoring requests as a stream."""
        path = self.path("api_requests")
        return _repartition_for_parsing(
            file_stream(self.spark, path, REQUEST_SCHEMA), path, "request_id"
        )

    def report_stream(self) -> DataFrame:
        """Read the fraud reports as a stream."""
        return file_stream(self.spark, self.path("fraud_reports"), REPORT_SCHEMA)


def _repartition_for_parsing(df: DataFrame, path: str, id_column: str) -> DataFrame:
    """Repartition a table of JSON payloads if its scan would leave at least half the cores idle.

    Spark sizes a scan by stored bytes, but JSON compresses well and is expensive to parse. A table
    that already has enough input splits is never shuffled. Adjacent ids stay in the same
    partition, which keeps partial aggregates small.
    """
    spark = df.sparkSession
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (
        spark.read.schema(df.schema).parquet(path).select().rdd.getNumPartitions()
    )
    if 2 * num_splits > num_cores:
        return df
    num_tasks = min(
        num_cores, round(HadoopFileSystem(spark).size(path) / _JSON_BYTES_PER_TASK)
    )
    return (
        df.repartition(num_tasks, shiftright(id_column, 8))
        if num_tasks > num_splits
        else df
    )
