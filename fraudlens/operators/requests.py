"""Validation of scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from fraudlens.functions.json_values import COERCED_INTEGER, COERCED_NUMBER
from fraudlens.functions.payments import all_not_null, null_column_names
from fraudlens.operators.json_fields import with_json_fields
from fraudlens.schema import ACCOUNT_SCORE, AMOUNT, FEATURES, HOUR, KEY_TYPE

REQUEST_READINGS = {
    AMOUNT: COERCED_NUMBER,
    HOUR: COERCED_INTEGER,
    ACCOUNT_SCORE: COERCED_INTEGER,
    KEY_TYPE: COERCED_INTEGER,
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse the four features from each ``body`` and add ``valid`` and ``bad_fields``.

    Parsing is more lenient than for topic messages: numbers may be quoted, and an integer
    may be written as ``14.0``. There are no range checks.
    """
    parsed = with_json_fields(requests, "body", REQUEST_READINGS)
    return parsed.withColumns(
        {"valid": all_not_null(FEATURES), "bad_fields": null_column_names(FEATURES)}
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid requests, with parsed features in place of the raw body."""
    return validated.filter("valid").drop("valid", "bad_fields", "body")


def invalid(validated: DataFrame) -> DataFrame:
    """Return the invalid requests, with their raw body and the names of the invalid fields."""
    return validated.filter(~col("valid")).drop("valid")


def parse_valid_requests(requests: DataFrame) -> DataFrame:
    """Parse raw requests and keep the valid ones."""
    return filter_valid(validate_requests(requests))


def get_arrival_range(requests: DataFrame) -> tuple[int, int] | None:
    """Return the min and max ``received_at`` in epoch seconds, or ``None`` for empty input."""
    epoch_seconds = unix_seconds("received_at")
    first, last = requests.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    return None if first is None else (first, last)
