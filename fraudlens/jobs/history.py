"""Maintenance jobs for the payment history. None of them modifies its source."""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import DateType, StructType

from fraudlens.errors import StorageError
from fraudlens.functions.payments import finite_sum
from fraudlens.operators.history import event_date, find_new_payments, relabel, verdicts
from fraudlens.operators.messages import filter_accepted, filter_rejected
from fraudlens.operators.payload_faults import reparse_leniently
from fraudlens.schema import (
    ARCHIVE_SCHEMA,
    EVENT_TIME,
    HISTORY_SCHEMA,
    INT,
    KEY_TYPE,
    LONG,
    REPORT_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from fraudlens.session import bulk_settings, run_concurrently
from fraudlens.sources.append_table import AppendTable
from fraudlens.sources.batch_table import BatchTable, write_version
from fraudlens.sources.history import MESSAGE_DEDUP_KEYS, DatePartitionedArchive
from fraudlens.workspace import staged

_RELABELLED_SCHEMA = build_schema(
    HISTORY_SCHEMA, old_label=INT, reported_at=TIMESTAMP, report_id=LONG
)


class CompactHistory:
    """Payment history compacted into a few large, time-sorted files per ``event_date``."""

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType = HISTORY_SCHEMA
    ) -> None:
        self._table = BatchTable(
            spark, path, build_schema(columns, event_date=DateType())
        )

    def rewrite(self, history: DataFrame) -> str:
        """Replace the date partitions present in ``history`` and return the output directory.

        Rebalancing splits large partitions and coalesces small ones to produce evenly sized files.
        The output is committed only if its row count matches the source.
        """
        expected_count = history.count()

        def validate_row_count(written_df: DataFrame) -> None:
            if (actual_count := written_df.count()) != expected_count:
                raise StorageError(
                    f"compaction wrote {actual_count} rows instead of {expected_count}"
                )

        sorted_df = (
            history.withColumn("event_date", event_date())
            .hint("rebalance", "event_date")
            .sortWithinPartitions("event_date", EVENT_TIME)
        )
        with bulk_settings(history.sparkSession):
            self._table.write(
                sorted_df, partition_by=["event_date"], audit=validate_row_count
            )
        return self._table.newest_folder()

    def read(self) -> DataFrame:
        """Read the latest version of each date partition."""
        return self._table.current_partitions("event_date")


def replay_dead_letters(
    dead_letters: DataFrame, archive: DatePartitionedArchive, rejected_path: str
) -> None:
    """Reparse dead letters leniently and archive each recovered message at most once.

    The rest are written unchanged as the latest version of the table at ``rejected_path``.
    """
    reparsed_df = staged(reparse_leniently(dead_letters))
    archive.add_new(filter_accepted(reparsed_df), MESSAGE_DEDUP_KEYS)
    write_version(filter_rejected(reparsed_df), rejected_path)


class Backfill:
    """Job that merges topic dumps into a copy of the history under ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.merged = AppendTable(
            spark, f"{output_dir}/history", HISTORY_SCHEMA, levels=0
        )
        self.unidentified = DatePartitionedArchive(
            spark, f"{output_dir}/without_txn_id"
        )

    def merge(self, history: DataFrame, payments: DataFrame) -> DataFrame:
        """Insert payments with a new ``txn_id`` and return merge statistics by date and key type.

        ``history`` is copied on the first merge only. Payments without a ``txn_id`` cannot be
        deduplicated against it and are archived separately.
        """
        spark = self.merged.spark
        with bulk_settings(spark):
            staging_tasks = (
                lambda: staged(payments.select(*ARCHIVE_SCHEMA.names)),
                lambda: self.merged.write(history, 0),
            )
            staged_df, _ = run_concurrently(spark, call, staging_tasks)
            existing_df = self.merged.read()
            insert_tasks = (
                lambda: self.merged.write(find_new_payments(existing_df, staged_df)),
                lambda: self.unidentified.add_new(
                    staged_df.filter(isnull("txn_id")), MESSAGE_DEDUP_KEYS
                ),
            )
            inserted_df, _ = run_concurrently(spark, call, insert_tasks)
        return (
            existing_df.withColumn("new", lit(False))
            .unionByName(inserted_df.withColumn("new", lit(True)))
            .groupBy(event_date(), KEY_TYPE)
            .agg(
                count_if(~col("new")).alias("rows_before"),
                count_if("new").alias("rows_inserted"),
                count("*").alias("rows_after"),
                finite_sum().alias("amount_after"),
            )
        )


class Relabelling:
    """Job that stores relabelled copies of the history and all verdicts under ``output_dir``.

    All verdicts are retained, so one that arrives before its payment is applied by a later run,
    and a late-arriving report cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.verdicts = BatchTable(spark, f"{output_dir}/verdicts", REPORT_SCHEMA)
        self.copies = BatchTable(spark, f"{output_dir}/history", _RELABELLED_SCHEMA)

    def merge(self, history: DataFrame, reports: DataFrame) -> DataFrame:
        """Merge new reports, then write and return the history with the latest verdicts applied."""
        with bulk_settings(history.sparkSession):
            latest_verdicts = self.verdicts.write(
                verdicts(self.verdicts.latest().unionByName(reports))
            )
            return self.copies.write(relabel(history, latest_verdicts))

    def waiting(self, history: DataFrame) -> DataFrame:
        """Return verdicts that have no matching payment in the history yet."""
        txn_ids = history.select("txn_id").distinct()
        return self.verdicts.latest().join(txn_ids, "txn_id", "left_anti")
