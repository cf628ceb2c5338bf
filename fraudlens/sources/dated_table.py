"""Date-partitioned Parquet tables with idempotent appends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DateType, StructType

from fraudlens.functions.clock import utc_date
from fraudlens.schema import EVENT_TIME, build_schema
from fraudlens.session import records_to_dataframe
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.workspace import cached


class DatePartitionedTable:
    """A plain Parquet table partitioned by ``event_date``, the UTC date of ``event_time``.

    Incoming rows are deduplicated against the table itself, so there is no state store or time
    limit, and an interrupted write can be completed by retrying it.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType) -> None:
        self.spark, self.path = spark, path
        self._schema = build_schema(columns, event_date=DateType())

    def read(self, start_date: str = "") -> DataFrame:
        """Read rows from the ISO-8601 ``start_date`` on, without listing earlier partitions."""
        # Years beyond 9999 are written with a plus sign, which sorts before the digits.
        return self._scan(
            [date for date in self._dates() if date >= start_date or date[0] == "+"]
        )

    def add_unseen(self, df: DataFrame, dedup_keys: Sequence[Column | str]) -> None:
        """Append rows whose ``dedup_keys`` match no existing row, using null-safe equality.

        Duplicates must share an event date, because only partitions for dates in ``df`` are read.
        """
        dated_df = df.withColumn("event_date", utc_date(EVENT_TIME))
        if not self._dates():
            self._append(dated_df)
            return
        join_key = struct(*dedup_keys).alias("_identity")
        with cached(dated_df):
            existing_df = self._scan(self._dates_among(dated_df))
            incoming_df = dated_df.select("*", join_key)
            # Semi-join to the incoming rows first, so a small batch never shuffles the table.
            matched_keys = (
                existing_df.select(join_key)
                .join(incoming_df, "_identity", "left_semi")
                .distinct()
            )
            self._append(incoming_df.join(matched_keys, "_identity", "left_anti"))

    def _append(self, df: DataFrame) -> None:
        rebalanced_df = df.select(*self._schema.names).hint("rebalance", "event_date")
        rebalanced_df.write.mode("append").partitionBy("event_date").parquet(self.path)

    def _dates(self) -> list[str]:
        return HadoopFileSystem(self.spark).partition_values(self.path, "event_date")

    def _dates_among(self, df: DataFrame) -> list[str]:
        dates = df.select(col("event_date").cast("string").alias("date")).distinct()
        return [
            row.date for row in dates.filter(col("date").isin(self._dates())).collect()
        ]

    def _scan(self, dates: list[str]) -> DataFrame:
        if not dates:
            return records_to_dataframe(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/event_date={date}" for date in dates))
