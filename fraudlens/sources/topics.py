"""Message topics: Kafka in production, or a directory of Parquet files with the same schema."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, shiftleft, struct, try_element_at
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fraudlens.functions.clock import period_number
from fraudlens.schema import HEADER_SCHEMA, MESSAGE_SCHEMA, STRING, build_schema
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.files import HadoopFileSystem

# A message id packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48
_BACKLOG_SCHEMA = build_schema(file_path=STRING)
# By default, Spark ignores new files with a timestamp over a week older than the latest file's.
_FILE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Topic(Protocol):
    """A source and sink for messages that conform to ``MESSAGE_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest retained."""

    def subscribe(self, bookmark_dir: str) -> DataFrame:
        """Stream messages, skipping the backlog that existed when the stream first started.

        The topic may use ``bookmark_dir`` to persist that starting position across restarts.
        """

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch of messages identified by ``batch_id``."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    if HadoopFileSystem(spark).is_file(path):
        # The file source requires a directory or a glob, so convert the file name to a glob.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).options(**_FILE_OPTIONS)
    return reader.options(**(options or {})).parquet(path)


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files. Write with either ``publish`` or ``writer``, not both.

    Jobs that publish to the same topic each need a unique ``producer`` name, because
    batch ids are scoped per producer.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    producer: str = ""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._existing_path())

    def stream(self) -> DataFrame:
        """Stream all messages."""
        return file_stream(
            self.spark, self._existing_path(), MESSAGE_SCHEMA, self.options
        )

    def subscribe(self, bookmark_dir: str) -> DataFrame:
        """Stream messages, skipping files that existed when ``bookmark_dir`` was first used.

        Files are tracked by path, since a file moved in later may have an older timestamp.
        """
        file_path = col("_metadata.file_path")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        existing_files = reader.load(self._existing_path()).select(file_path)
        backlog = BatchTable(self.spark, bookmark_dir, _BACKLOG_SCHEMA).write(
            existing_files, 0
        )
        messages = self.stream().select("*", file_path)
        return messages.join(backlog, "file_path", "left_anti").drop("file_path")

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch exactly once, even if the same ``batch_id`` is published again.

        The batch is committed to a hidden outbox before its files are moved into the topic.
        A retry moves any remaining files.
        """
        producer = f"producer=p{uuid.uuid5(uuid.NAMESPACE_URL, self.producer).hex}"
        outbox = BatchTable(
            self.spark, f"{self.path}/_outbox/{producer}", MESSAGE_SCHEMA
        )
        batch_id = outbox.next_batch() if batch_id is None else batch_id
        outbox.write(messages, batch_id)
        fs = HadoopFileSystem(self.spark)
        source = outbox.folder(batch_id)
        fs.make_folder(target := f"{self.path}/{producer}/batch={batch_id}")
        for name in sorted({*fs.names(source)} - {*fs.names(target)}):
            if name.endswith(".parquet"):
                fs.move(f"{source}/{name}", f"{target}/{name}")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages with exactly-once semantics."""
        df = messages.select(*MESSAGE_SCHEMA.names)
        return df.writeStream.format("parquet").option("path", self.path)

    def replay(
        self, messages: DataFrame, slice_seconds: int, staging_dir: str
    ) -> Iterator[int]:
        """Replay a dump in ``appended_at`` time slices, oldest first, yielding after each.

        The dump is partitioned in a single pass into ``staging_dir``, which must not exist yet.
        """
        sliced_df = messages.withColumn(
            "slice", period_number("appended_at", slice_seconds)
        )
        sliced_df.write.partitionBy("slice").parquet(staging_dir)
        fs = HadoopFileSystem(self.spark)
        for slice_id in fs.partition_numbers(staging_dir, "slice"):
            fs.move(
                f"{staging_dir}/slice={slice_id}",
                f"{self._existing_path()}/slice={slice_id}",
            )
            yield slice_id

    def _existing_path(self) -> str:
        fs = HadoopFileSystem(self.spark)
        if not fs.exists(self.path):
            fs.make_folder(self.path)
        return self.path


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    ``options`` are passed through to the connector. Writes to Kafka are at-least-once.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the Kafka source options.

        Offsets lost to retention are skipped, and each batch's offset ranges are split across
        all cores even if the topic has few or skewed partitions.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""
        reader = self.spark.read.format("kafka").options(
            **self.read_options("earliest")
        )
        return from_kafka_records(reader.load())

    def stream(self) -> DataFrame:
        """Stream from the earliest offsets."""
        return self._stream_from("earliest")

    def subscribe(self, bookmark_dir: str) -> DataFrame:
        """Stream from the latest offsets, relying on the checkpoint instead of ``bookmark_dir``."""
        return self._stream_from("latest")

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch of messages. ``batch_id`` is ignored."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""
        records = to_kafka_records(messages)
        return records.writeStream.format("kafka").options(**self.write_options())

    def _stream_from(self, starting_offsets: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(starting_offsets)
        )
        return from_kafka_records(reader.load())


def scram_options(
    user: str, password: str, protocol: str = "SASL_SSL"
) -> dict[str, str]:
    """Kafka options that log in with SCRAM-SHA-512."""
    user, password = (
        text.replace("\\", "\\\\").replace('"', '\\"') for text in (user, password)
    )
    return {
        "kafka.security.protocol": protocol,
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.scram.ScramLoginModule required "
            f'username="{user}" password="{password}";'
        ),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages."""

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda entry: entry["key"] == name)
        return try_element_at(matches, lit(-1))["value"].cast("string")

    partition = col("partition")
    return records.select(
        (shiftleft(partition.cast("bigint"), _OFFSET_BITS) + col("offset")).alias(
            "msg_id"
        ),
        partition.alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("appended_at"),
        *(
            get_header(header.name).try_cast(header.dataType).alias(header.name)
            for header in HEADER_SCHEMA
        ),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink.

    Records have no key, so a high-volume account cannot create a hot partition.
    """
    headers = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in HEADER_SCHEMA.names
    )
    return messages.select(
        col("payload").alias("value"), array(*headers).alias("headers")
    )
