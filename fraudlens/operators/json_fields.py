"""Parse a JSON string column into typed columns."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, regexp_replace, split

from fraudlens.functions.json_values import PLAIN_VALUE, JsonConverter, parse_fields_sql


def with_json_fields(
    df: DataFrame,
    source_col: str,
    converters: Mapping[str, JsonConverter],
    json_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add one column per entry in ``converters``, parsed from the JSON object in ``source_col``.

    A missing or invalid value yields null for that column. If the input is not a single
    well-formed object, all added columns are null. ``json_names`` maps column names to JSON
    field names where they differ.

    Nearly all inputs are flat objects with simple literal values. These take a regex fast path,
    and everything else falls back to the much slower strict parser. The columns are emitted
    through a generator to block predicate pushdown, so each input is parsed once regardless of
    how the columns are used downstream.
    """
    fields = {
        (json_names or {}).get(name, name): converter
        for name, converter in converters.items()
    }
    if len(fields) < len(converters) or not all(
        re.fullmatch(r"[\w-]+", name) for name in fields
    ):
        raise ValueError(
            f"JSON names must be distinct and plain words, not {list(fields)}"
        )
    text_sql = f"string(`{source_col}`)"
    fast_path_sql = ", ".join(
        f"{converter.convert_plain(f'_plain[{index}]')} AS `{name}`"
        for index, (name, converter) in enumerate(fields.items(), 1)
    )
    parsed = expr(
        f"if(_plain[0] != '', struct({fast_path_sql}), {parse_fields_sql(text_sql, fields)})"
    )
    passthrough_cols = [name for name in df.columns if name not in converters]
    return (
        df.withColumn("_plain", _extract_flat_values(expr(text_sql), fields))
        .select(*passthrough_cols, parsed.alias("_fields"))
        .select(*passthrough_cols, inline(array("_fields")).alias(*converters))
    )


def flat_object_pattern(field_patterns: Iterable[tuple[str, str]]) -> str:
    """Build a regex that matches a flat JSON object from ``(name, value)`` patterns.

    Fields may repeat and appear in any order. The first group captures the opening brace.
    """
    alternatives = "|".join(f'{name}": ?+(?:{value})' for name, value in field_patterns)
    return rf'\A(\{{)(?:"(?:{alternatives})(?:, ?+(?=")|(?=\}})))++\}}\z'


def _extract_flat_values(text: Column, fields: Mapping[str, JsonConverter]) -> Column:
    """Extract an array of the opening brace followed by the last value of each field.

    Missing fields are empty strings. The brace is also empty if the fast path does not match.
    """
    known_fields = [
        (name, f"({converter.plain})") for name, converter in fields.items()
    ]
    unknown_field = (rf'(?!(?:{"|".join(fields)})")\w++', PLAIN_VALUE)
    replacement = "\t".join(f"${group}" for group in range(1, len(fields) + 2))
    pattern = rf"(?s){flat_object_pattern([*known_fields, unknown_field])}|\A.*"
    return split(regexp_replace(text, pattern, replacement), "\t")
