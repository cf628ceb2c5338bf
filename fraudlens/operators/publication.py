"""Reconcile scored requests against the messages published to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from fraudlens.functions.clock import period_number, add_seconds

PUBLISH_DEADLINE_SECONDS = 360


def find_unpublished_requests(
    requests: DataFrame,
    messages: DataFrame,
    deadline_seconds: int = PUBLISH_DEADLINE_SECONDS,
) -> DataFrame:
    """Return requests with no matching ``txn_id`` message between receipt and the deadline.

    Messages are aggregated to the first and last timestamp per ``deadline_seconds`` period.
    The resulting ranges match the same requests as the individual messages, so each request
    is compared with at most two rows even if its ``txn_id`` is heavily duplicated.
    """
    period = period_number("appended_at", deadline_seconds).alias("period")
    ranges = messages.groupBy(col("txn_id").alias("sent_id"), period).agg(
        add_seconds(F.min("appended_at"), -deadline_seconds).alias("covers_from"),
        F.max("appended_at").alias("covers_to"),
    )
    exploded_ranges = ranges.withColumn(
        "period", explode(array(col("period") - 1, "period"))
    )
    join_conditions = [
        col("txn_id") == col("sent_id"),
        period_number("received_at", deadline_seconds) == col("period"),
        col("received_at").between(col("covers_from"), col("covers_to")),
    ]
    return requests.join(exploded_ranges, join_conditions, "left_anti")
