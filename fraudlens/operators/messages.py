"""Payment messages: parsing, routing and encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from fraudlens.functions.clock import add_seconds
from fraudlens.functions.json_values import TIMESTAMP_LTZ, INTEGER, NUMBER
from fraudlens.functions.payments import all_not_null, is_finite
from fraudlens.operators.json_fields import with_json_fields
from fraudlens.schema import (
    ACCOUNT_SCORE,
    AMOUNT,
    EVENT_TIME,
    FEATURES,
    HEADERS,
    HOUR,
    KEY_TYPE,
    LABEL,
    PAYMENT_FIELDS,
    REQUIRED_FIELDS,
)

PAYLOAD_READINGS = {
    AMOUNT: NUMBER,
    HOUR: INTEGER,
    ACCOUNT_SCORE: INTEGER,
    KEY_TYPE: INTEGER,
    LABEL: INTEGER,
    EVENT_TIME: TIMESTAMP_LTZ,
}

OUTCOME_OK = "ok"
MISSING_FIELD = "missing_field"

_EVENT_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def parse_messages(
    messages: DataFrame, json_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the six payment fields from each ``payload`` and add the ``rejected`` flag.

    Supports batch and streaming input, preserves all other columns, and never fails on a
    malformed payload.
    """
    return flag_invalid(
        with_json_fields(messages, "payload", PAYLOAD_READINGS, json_names)
    )


def flag_invalid(
    payments: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Add a ``rejected`` flag that is true if any required field is null."""
    return payments.withColumn("rejected", ~all_not_null(required))


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the payments accepted for archiving and counting, without their raw payload."""
    return parsed.filter(~col("rejected")).drop("rejected", "payload")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages in their original form."""
    return parsed.filter("rejected").drop("rejected", *PAYMENT_FIELDS)


def parse_accepted_payments(messages: DataFrame) -> DataFrame:
    """Parse raw messages and keep the accepted payments."""
    return filter_accepted(parse_messages(messages))


def plausibility_checks(max_future_seconds: int = 60) -> dict[str, Column]:
    """Return named conditions that flag complete but implausible payments.

    The most important catches event times ahead of the broker's clock. Counting such an event
    would advance the watermark and close windows prematurely.
    """
    return {
        "bad_amount": ~is_finite(AMOUNT) | (col(AMOUNT) <= 0),
        "future_time": col(EVENT_TIME) > add_seconds("appended_at", max_future_seconds),
    }


def with_outcome(parsed: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Add ``outcome``: ``missing_field`` if rejected, else the first failed check, else ``ok``."""
    outcome = when(col("rejected"), MISSING_FIELD)
    for name, failure_condition in checks.items():
        outcome = outcome.when(failure_condition, name)
    return parsed.withColumn("outcome", outcome.otherwise(OUTCOME_OK))


def encode_events(
    requests: DataFrame, event_time: Column, json_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Serialize valid requests as topic messages timestamped with ``event_time``.

    Each event contains the features and the timestamp, but no decision or label. Pass
    ``current_timestamp()`` for live traffic and the arrival time for a replay.
    """
    fields = {**{name: col(name) for name in FEATURES}, EVENT_TIME: event_time}
    event = struct(
        *(
            value.alias((json_names or {}).get(name, name))
            for name, value in fields.items()
        )
    )
    return requests.select(
        col("request_id").alias("msg_id"),
        lit(None).cast("int").alias("topic_partition"),
        lit(None).cast("bigint").alias("topic_offset"),
        event_time.alias("appended_at"),
        *HEADERS,
        to_json(event, _EVENT_JSON_OPTIONS).cast("binary").alias("payload"),
    )
