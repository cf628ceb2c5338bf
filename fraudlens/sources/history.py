"""Read and append to a payment history stored as Parquet."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fraudlens.errors import StorageError
from fraudlens.operators.history import deduplicate_messages
from fraudlens.schema import (
    ARCHIVE_SCHEMA,
    HEADER_SCHEMA,
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    PAYMENT_FIELDS,
)
from fraudlens.sources.append_table import AppendTable
from fraudlens.sources.dated_table import DatePartitionedTable

#: Payments are duplicates if they came from the same message.
MESSAGE_DEDUP_KEYS = ("msg_id",)
#: Payments are duplicates if they match on a non-null ``txn_id`` and all payment fields.
EVENT_DEDUP_KEYS = ("txn_id", *PAYMENT_FIELDS, "if(txn_id IS NULL, msg_id, NULL)")


def read_history(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = HISTORY_COLUMNS,
    others: bool = False,
) -> DataFrame:
    """Read ``columns`` from the full payment history, raising ``StorageError`` on failure.

    An archive with only the payment fields is accepted; missing header columns are filled with
    nulls. If ``others`` is set, any remaining columns are included after ``columns``.
    """
    try:
        is_append_table = AppendTable.is_at(spark, path)
        paths = (
            AppendTable(spark, path, HISTORY_SCHEMA).folders()
            if is_append_table
            else [path]
        )
        history = spark.read.parquet(*paths)
    except (PySparkException, Py4JJavaError) as error:
        raise StorageError(f"cannot read the payment history at {path}") from error
    if "attempt" in history.columns:
        raise StorageError(
            f"{path} holds several writes of a table; name the folder of one"
        )
    missing_columns = [name for name in columns if name not in history.columns]
    if missing_required := [
        name for name in missing_columns if name not in HEADER_SCHEMA.names
    ]:
        raise StorageError(
            f"the payment history at {path} lacks {', '.join(missing_required)}"
        )
    null_columns = {
        name: lit(None).cast(HEADER_SCHEMA[name].dataType).alias(name)
        for name in missing_columns
    }
    extra_columns = [name for name in history.columns if others and name not in columns]
    return history.select(
        *(null_columns.get(name, name) for name in columns), *extra_columns
    )


class DatePartitionedArchive(DatePartitionedTable):
    """A deduplicated payment history partitioned by ``event_date``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ARCHIVE_SCHEMA)

    def add_new(self, payments: DataFrame, dedup_keys: Sequence[str]) -> None:
        """Deduplicate payments, keeping the first occurrence, and append those not yet archived.

        Payments are duplicates if they match on the SQL expressions in ``dedup_keys``.
        """
        columns = ARCHIVE_SCHEMA.names
        key_columns = {
            expr if expr in columns else f"_key_{index}": F.expr(expr)
            for index, expr in enumerate(dedup_keys)
        }
        deduplicated_df = deduplicate_messages(
            payments.select(*columns).withColumns(key_columns), list(key_columns)
        )
        self.add_unseen(deduplicated_df.select(*columns), list(key_columns.values()))
