"""Strict JSON object parsing with Spark SQL expressions.

A typed ``from_json`` is too permissive for untrusted payments: it ignores trailing text, parses
the string ``"NaN"`` as a number, and keeps the first value of a duplicate key if the second has
the wrong type. Members are therefore extracted as *tokens* first and converted afterwards.

A token is the text of a value, with one leading space if that value is a string. This is done by
inserting a space after every double quote before parsing: after an opening quote it becomes part
of the string, and after a closing quote it is insignificant whitespace.

These functions take and return SQL strings, so the whole parser is sent to the JVM in one call.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

_JSON_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"
# Unquoted infinity literals that are invalid but that the parser accepts.
_NONSTANDARD_INFINITY_PATTERN = (
    r'(?s)\A(?:"(?:[^"\\]++|\\.)*+"|(?!INF|\+I)[^"])*+(?:INF|\+I)'
)

# The parser returns bare NaN and infinity literals wrapped in quotes.
_NUMBER_TOKEN = r'\A"?(?:-?\d|NaN|-?Infinity)'
_INTEGER_TOKEN = r"\A-?\d{1,18}\z"
_DECIMAL_TOKEN = r"\A(?:-?\d| +[+-]?\d+(?:\.\d+)? *\z)"
_WHOLE_NUMBER_TOKEN = r"\A(?:-?\d| +[+-]?\d+(?:\.0+)? *\z)"

_DATE = r"\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIME_TOKEN = rf"\A {_DATE}[T ]\d\d:\d\d{_SECONDS}(?:{_ZONE})\z"
# Less common ISO-8601 forms: omitted components, a decimal comma, or basic format (no separators).
_FRACTION = r"(?:[.,]\d+)?"
_LOCAL_TIME = (
    rf"{_DATE}(?:\z|[T ]\d\d:\d\d(?::\d\d{_FRACTION})?)|\d{{8}}T\d{{6}}{_FRACTION}"
)
_SHORT_TIME_TOKEN = rf"\A ({_LOCAL_TIME})({_ZONE})?\z"
_ISO_BASIC_FORMAT = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"

# From year 1 to shortly before microseconds overflow, leaving headroom for window arithmetic.
_EPOCH_SECONDS_RANGE = "-62135596800 AND 9000000000000"


def _number_sql(token: str) -> str:
    unquoted = f"""btrim({token}, '"')"""
    return f"if({token} RLIKE r'{_NUMBER_TOKEN}', try_cast({unquoted} AS DOUBLE), NULL)"


def _integer_sql(token: str, sql_type: str = "INT") -> str:
    return (
        f"if({token} RLIKE r'{_INTEGER_TOKEN}', try_cast({token} AS {sql_type}), NULL)"
    )


def _timestamp_sql(token: str) -> str:
    local_ts, zone = (
        f"regexp_extract({token}, r'{_SHORT_TIME_TOKEN}', {group})" for group in (1, 2)
    )
    local_ts = f"regexp_replace(replace({local_ts}, ',', '.'), r'{_ISO_BASIC_FORMAT}', '$1-$2-$3T$4:$5:')"
    normalized = (
        f"string(try_cast({local_ts} AS TIMESTAMP_NTZ)) || if({zone} = '', 'Z', {zone})"
    )
    seconds = _integer_sql(token, "BIGINT")
    return f"""CASE
        WHEN {token} RLIKE r'{_FULL_TIME_TOKEN}' THEN try_cast({token} AS TIMESTAMP_LTZ)
        WHEN {token} RLIKE r'{_SHORT_TIME_TOKEN}' THEN try_cast({normalized} AS TIMESTAMP_LTZ)
        WHEN {seconds} BETWEEN {_EPOCH_SECONDS_RANGE} THEN timestamp_seconds({seconds})
    END"""


def _coerced_number_sql(token: str) -> str:
    value = f"try_cast({token} AS DOUBLE)"
    return f"if({token} RLIKE r'{_DECIMAL_TOKEN}' AND abs({value}) < double('inf'), {value}, NULL)"


def _coerced_integer_sql(token: str) -> str:
    value = f"try_cast({token} AS DOUBLE)"
    is_integral = f"{token} RLIKE r'{_WHOLE_NUMBER_TOKEN}' AND {value} = rint({value})"
    return f"if({is_integral}, try_cast({value} AS INT), NULL)"


def _any_number_sql(token: str) -> str:
    return f"coalesce({_number_sql(token)}, {_coerced_number_sql(token)})"


@dataclass(frozen=True)
class JsonConverter:
    """Converter from a JSON value to a column of ``sql_type``.

    ``convert`` accepts any token and yields null for invalid values. The ``plain`` regex matches
    the common formats, for which :meth:`convert_plain` gives the same result.
    """

    sql_type: str
    convert: Callable[[str], str]
    plain: str
    takes_strings: bool = False

    def convert_plain(self, value: str) -> str:
        """Build SQL to convert JSON text that matches ``plain``; empty text yields null."""
        text = f"""replace({value}, '"')""" if self.takes_strings else value
        # First-character codes that map to NULL: empty text, null, and strings unless accepted.
        null_codes = [0, ord("n")] if self.takes_strings else [0, ord("n"), ord('"')]
        return f"if(ascii({value}) IN {tuple(null_codes)}, NULL, try_cast({text} AS {self.sql_type}))"


_PLAIN_INTEGER = r"-?+(?:[1-9]\d{0,8}+|0)"
_PLAIN_STRING = r'"[\w .,:/+-]*+"'
PLAIN_NUMBER = r"-?+(?:[1-9]\d{0,17}+|0)(?:\.\d++)?+"
PLAIN_TIMESTAMP = rf'"{_DATE}T\d\d:\d\d{_SECONDS}(?:{_ZONE})"'
PLAIN_VALUE = f"{PLAIN_NUMBER}|{_PLAIN_STRING}|null|true|false"


def _unquoted_pattern(number_pattern: str) -> str:
    return f"{number_pattern}|{_PLAIN_STRING}|null"


def _optionally_quoted_pattern(number_pattern: str) -> str:
    return f'{number_pattern}|" *+{number_pattern} *+"|null'


#: A JSON number, or bare NaN, Infinity or -Infinity.
NUMBER = JsonConverter("DOUBLE", _number_sql, _unquoted_pattern(PLAIN_NUMBER))
#: A 32-bit integer literal.
INTEGER = JsonConverter("INT", _integer_sql, _unquoted_pattern(_PLAIN_INTEGER))
#: An ISO-8601 string (UTC if it has no offset), or integer epoch seconds.
TIMESTAMP_LTZ = JsonConverter(
    "TIMESTAMP_LTZ", _timestamp_sql, f"{PLAIN_TIMESTAMP}|null", takes_strings=True
)
#: A finite JSON number, or a string containing a plain decimal number.
COERCED_NUMBER = JsonConverter(
    "DOUBLE",
    _coerced_number_sql,
    _optionally_quoted_pattern(PLAIN_NUMBER),
    takes_strings=True,
)
#: A coerced number that is integral and fits in 32 bits.
COERCED_INTEGER = JsonConverter(
    "INT",
    _coerced_integer_sql,
    _optionally_quoted_pattern(_PLAIN_INTEGER),
    takes_strings=True,
)
#: A number or a coerced number.
ANY_NUMBER = JsonConverter(
    "DOUBLE",
    _any_number_sql,
    _optionally_quoted_pattern(PLAIN_NUMBER),
    takes_strings=True,
)


def parse_fields_sql(text: str, converters: Mapping[str, JsonConverter]) -> str:
    """Build SQL to parse the given top-level JSON fields of ``text`` into a typed struct."""
    token_schema = ", ".join(f"` {name}`: STRING" for name in converters)
    fields = ", ".join(
        f"{converter.convert(f'members.` {name}`')} AS `{name}`"
        for name, converter in converters.items()
    )
    return _with_members_sql(
        text, f"STRUCT<{token_schema}, `end`: STRING>", f"struct({fields})"
    )


def field_types_sql(text: str) -> str:
    """Build SQL for an array of ``(field, json_type)``, using each top-level key's last value."""
    deduped_entries = """if(
        size(array_distinct(map_keys(members))) = size(members),
        map_entries(members),
        filter(map_entries(members), (member, place) ->
            array_position(reverse(map_keys(members)), member.key) = size(members) - place))"""
    field_types = f"""transform({deduped_entries}, member -> struct(
        replace(substr(member.key, 2), '" ', '"') AS field,
        CASE WHEN member.value IS NULL THEN 'null'
             WHEN startswith(member.value, ' ') THEN 'string'
             WHEN startswith(member.value, '{{') THEN 'object'
             WHEN startswith(member.value, '[') THEN 'array'
             WHEN member.value IN ('true', 'false') THEN 'boolean'
             ELSE 'number' END AS json_type))"""
    return _with_members_sql(text, "MAP<STRING, STRING>", field_types)


def _with_members_sql(text: str, tokens_type: str, body: str) -> str:
    """Evaluate ``body`` with ``members`` bound to the JSON object's tokens, or null if invalid.

    The text is parsed as the first element of an array whose second element is a sentinel. The
    sentinel's key has no leading space, so input cannot forge it: finding it in second position
    proves that the text was exactly one value. Text not enclosed in braces skips the parser,
    because a failed parse is far more expensive than a successful one.
    """
    is_parseable = f"""is_valid_utf8({text}) AND {text} RLIKE r'{_JSON_OBJECT_PATTERN}'
        AND NOT (contains({text}, 'I') AND {text} RLIKE r'{_NONSTANDARD_INFINITY_PATTERN}')"""
    wrapped = f"""concat('{{"list":[', replace({text}, '"', '" '), ',{{"end":1}}]}}')"""
    document = f"""from_json(
        if({is_parseable}, {wrapped}, NULL),
        'list ARRAY<{tokens_type}>, fault STRING',
        map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'fault'))"""
    is_valid = "document.fault IS NULL AND get(document.list, 1)['end'] IS NOT NULL"
    members = _let_sql(
        "document", document, f"if({is_valid}, get(document.list, 0), NULL)"
    )
    return _let_sql("members", members, body)


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
