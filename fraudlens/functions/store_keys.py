"""Formatting and parsing of counter entries in a key-value store."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_extract, when

from fraudlens.config import DEFAULT_POLICY, CounterPolicy

# Counter lookup key used by online clients; %s is the value of the key column.
STORE_KEY_FORMAT = "feature_store:{column}:%s:qtd_5min"

_INTEGER_TEXT = r"\A *[+-]?\d+ *\z"


def store_key(value: Column | str, policy: CounterPolicy = DEFAULT_POLICY) -> Column:
    """Build the counter's store key from a value of the policy's key column."""
    return format_string(STORE_KEY_FORMAT.format(column=policy.key), value)


def parse_store_key(key: Column, policy: CounterPolicy = DEFAULT_POLICY) -> Column:
    """Invert :func:`store_key`, returning null for unrelated or non-canonical keys."""
    pattern = "(?s)" + STORE_KEY_FORMAT.format(column=policy.key) % "(.*)"
    value = regexp_extract(key, pattern, 1).try_cast(policy.key_schema[0].dataType)
    return when(store_key(value, policy) == key, value)


def parse_stored_count(text: Column) -> Column:
    """Parse a stored count, returning null unless it is a valid 64-bit integer string."""
    return when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
