"""Payload data quality diagnostics and dead-letter recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    octet_length,
    when,
)

from fraudlens.functions.clock import utc_hour
from fraudlens.functions.json_values import (
    ANY_NUMBER,
    PLAIN_TIMESTAMP,
    PLAIN_NUMBER,
    field_types_sql,
)
from fraudlens.functions.payments import all_null, null_column_names
from fraudlens.operators.json_fields import flat_object_pattern, with_json_fields
from fraudlens.operators.messages import PAYLOAD_READINGS, flag_invalid
from fraudlens.operators.requests import REQUEST_READINGS
from fraudlens.schema import AMOUNT, EVENT_TIME, PAYMENT_FIELDS, REQUIRED_FIELDS

_LENIENT_READINGS = {**PAYLOAD_READINGS, **REQUEST_READINGS, AMOUNT: ANY_NUMBER}
_EXPECTED_TYPES = {**dict.fromkeys(PAYMENT_FIELDS, "number"), EVENT_TIME: "string"}
_EXPECTED_VALUES = {"number": PLAIN_NUMBER, "string": PLAIN_TIMESTAMP}


def count_rejection_reasons(parsed: DataFrame) -> DataFrame:
    """Count rejected messages per hour and reason, with their share of that hour's traffic."""
    reason = (
        when(~col("rejected"), None)
        .when(isnull("payload") | (octet_length("payload") == 0), "empty")
        .when(all_null(PAYMENT_FIELDS), "unreadable")
        .otherwise(null_column_names(REQUIRED_FIELDS))
    )
    share = col("messages") / F.sum("messages").over(Window.partitionBy("hour_start"))
    return (
        parsed.groupBy(
            utc_hour("appended_at").alias("hour_start"), reason.alias("reason")
        )
        .agg(count("*").alias("messages"), F.min("msg_id").alias("first_msg_id"))
        .select(
            "hour_start", "reason", "messages", share.alias("share"), "first_msg_id"
        )
        .filter(isnotnull("reason"))
    )


def reparse_leniently(dead_letters: DataFrame) -> DataFrame:
    """Reparse dead letters, allowing the feature formats that the scoring service accepts."""
    return flag_invalid(with_json_fields(dead_letters, "payload", _LENIENT_READINGS))


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count top-level payload fields by name and JSON type, including those not in the schema.

    Most payloads contain only known fields with the expected types. These use a substring
    search for the field names instead of a full parse.
    """
    known_fields_sql = ", ".join(
        f"if(contains(text, '{name}'), struct('{name}' AS field, '{json_type}' AS json_type), NULL)"
        for name, json_type in _EXPECTED_TYPES.items()
    )
    field_patterns = (
        (name, _EXPECTED_VALUES[json_type])
        for name, json_type in _EXPECTED_TYPES.items()
    )
    matches_schema = col("text").rlike(flat_object_pattern(field_patterns))
    fields = when(matches_schema, expr(f"array({known_fields_sql})")).otherwise(
        expr(field_types_sql("text"))
    )
    return (
        messages.select("appended_at", col("payload").cast("string").alias("text"))
        .select("appended_at", fields.alias("members"))
        .select("appended_at", inline_outer("members"))
        .filter(isnotnull("field"))
        .groupBy("field", "json_type")
        .agg(
            col("field").isin(*PAYMENT_FIELDS).alias("in_schema"),
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
