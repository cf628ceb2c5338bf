"""Tests for strict JSON parsing. All payloads, including the malformed ones, are synthetic."""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, unix_seconds

from fraudlens.operators.messages import parse_accepted_payments, parse_messages
from fraudlens.operators.payload_faults import profile_payload_fields, reparse_leniently
from fraudlens.operators.requests import validate_requests
from fraudlens.schema import FEATURES, MESSAGE_SCHEMA, PAYMENT_FIELDS, REQUEST_SCHEMA
from fraudlens.session import overridden, records_to_dataframe
from tests.support import ORIGIN, message, payload, rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

NUMBERS = """0 -0 7 -7 14.0 14.5 1e2 1.5E-3 1e400 2147483647 2147483648 -2147483648 -2147483649
    123456789012345678901234567890 0.1234567890123456789012 NaN Infinity -Infinity""".split()
TEXTS = [" 5 ", "+5", "-5.00", "5.5", "5.", ".5", "5,5", "1e2", "5\n", "", "NaN", "007"]
TEXTS += ['a"}', "INF"]
TIMES = [
    "2025-03-17T10:00:00Z",
    "2025-03-17T10:00:00.123456789Z",
    "2025-03-17T10:00:00.5-03:00",
    "2025-03-17T10:00:00+0530",
    "2025-03-17T10:00:00",
    "2025-03-17 10:00:00",
    "2025-03-17T10:00+02",
    "2025-03-17",
    "20250317T101500Z",
    "20250317T101500.25-0300",
    "2025-03-17T10:15:00,5Z",
    "1969-12-31T23:59:59.999999Z",
    "2025-02-30T10:00:00Z",
    "17/03/2025 10h00",
    "1742205600",
    "2025",
    "now",
]
OTHER_VALUES = ["null", "true", "[1]", '{"valor_pix": 1}']
ILLEGAL_VALUES = ["+1", "01", "1.", "+INF", "+Infinity", "nan", "'x'", '"\\q"', '"\t"']
NON_OBJECTS = [None, b"", b"  ", b"null", b"5", b'"x"', b"[]", b"a=1&b=2", b"\x8f\xff"]


def random_payloads(count):
    """Yield NON_OBJECTS, then `count` payloads fuzzed with edge-case values and corruption."""
    rng = random.Random(1)
    values = NUMBERS + OTHER_VALUES + [json.dumps(text) for text in TEXTS + TIMES]
    defaults = dict(
        zip(PAYMENT_FIELDS, ["12.5", "14", "90", "1", "0", json.dumps(TIMES[0])])
    )
    mutations = [
        lambda text: text[: rng.randrange(len(text))],
        lambda text: text
        + rng.choice([b"}", b" x", b"{}", b",{}", b"]}", b',{"end":1}]}']),
        lambda text: b"[" + text + b"]",
        lambda text: text[:-1] + b",}",
        lambda text: text[:-1] + b',"note":"\xff"}',
        lambda text: b" \n" + text.replace(b'":', b'" :\t') + b"\r\n",
    ]
    yield from NON_OBJECTS
    for _ in range(count):
        fields = [
            (name, rng.choice(values) if rng.random() < 0.2 else value)
            for name, value in list(defaults.items())[: rng.choice([4, 6])]
            if rng.random() < 0.95
        ]
        if rng.random() < 0.3:
            name = rng.choice(
                [*PAYMENT_FIELDS, "Tipo_Chave", "end", " tipo_chave", 'a"b', "é"]
            )
            fields.insert(rng.randrange(7), (name, rng.choice(values + ILLEGAL_VALUES)))
        if rng.random() < 0.2:
            rng.shuffle(fields)
        padding = rng.choice(["", " "])
        body = f",{padding}".join(
            f"{json.dumps(name)}:{padding}{value}" for name, value in fields
        )
        text = f"{{{body}}}".encode()
        yield rng.choice(mutations)(text) if rng.random() < 0.15 else text


def parse_json_object(content):
    try:
        document = json.loads(content.decode())
    except (AttributeError, ValueError):
        return {}
    return document if isinstance(document, dict) else {}


def number(value):
    return float(value) if type(value) in (int, float) else None


def integer(value):
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def instant(value):
    if type(value) is int and abs(value) < 10**11:
        return EPOCH + timedelta(seconds=value)
    try:
        parsed = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def coerced_number(value):
    if isinstance(value, str) and re.fullmatch(r" *[+-]?\d+(\.\d+)? *", value):
        value = float(value)
    return number(value) if number(value) is not None and math.isfinite(value) else None


def coerced_integer(value):
    value = coerced_number(value)
    return integer(int(value)) if value is not None and value.is_integer() else None


def assert_parsed_fields(df, id_col, contents, parsers):
    actual = rows(df, id_col, *parsers)
    assert len(actual) == len(contents)
    for (_, *values), content in zip(actual, contents):
        fields = parse_json_object(content)
        for value, (name, parse) in zip(values, parsers.items()):
            expected = parse(fields.get(name))
            assert value == expected or (value != value and expected != expected), (
                name,
                content,
            )


@pytest.fixture(scope="module")
def contents():
    return list(random_payloads(12_000))


@pytest.fixture(scope="module")
def messages(spark, contents):
    return records_to_dataframe(
        spark, map(message, range(len(contents)), contents), MESSAGE_SCHEMA
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_payload_parsing_matches_stdlib_json(spark, messages, contents, zone):
    parsers = dict(
        zip(PAYMENT_FIELDS, [number, integer, integer, integer, integer, instant])
    )
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert_parsed_fields(parse_messages(messages), "msg_id", contents, parsers)


def test_request_bodies_are_coerced(spark, contents):
    bodies = [
        content for content in contents if content is None or b"\xff" not in content
    ]
    requests = [
        {"request_id": n, "body": body and body.decode()}
        for n, body in enumerate(bodies)
    ]
    validated = validate_requests(records_to_dataframe(spark, requests, REQUEST_SCHEMA))
    parsers = dict(zip(FEATURES, [coerced_number, *[coerced_integer] * 3]))
    assert_parsed_fields(validated, "request_id", bodies, parsers)


def test_lenient_parsing_coerces_only_features(messages, contents):
    def parse_amount(value):
        return coerced_number(value) if isinstance(value, str) else number(value)

    parsers = dict(
        zip(PAYMENT_FIELDS, [parse_amount, *[coerced_integer] * 3, integer, instant])
    )
    assert_parsed_fields(reparse_leniently(messages), "msg_id", contents, parsers)


def test_field_profile_counts_duplicate_keys_once_using_last_value(messages, contents):
    json_types = {int: "number", float: "number", str: "string", bool: "boolean"}
    json_types |= {type(None): "null", dict: "object", list: "array"}
    expected = Counter(
        (name, json_types[type(value)], name in PAYMENT_FIELDS)
        for content in contents
        for name, value in parse_json_object(content).items()
    )
    actual = rows(
        profile_payload_fields(messages), "field", "json_type", "in_schema", "messages"
    )
    assert actual == sorted((*key, count) for key, count in expected.items())


def test_epoch_seconds_are_parsed_only_within_timestamp_range(spark):
    event_times = [1_704_067_200_000, 10**17, -(10**17)]
    records = [
        message(n, payload(0, event_time=value)) for n, value in enumerate(event_times)
    ]
    parsed = parse_messages(records_to_dataframe(spark, records, MESSAGE_SCHEMA))
    seconds = rows(parsed, "msg_id", unix_seconds("event_time"))
    assert seconds == [(0, 1_704_067_200_000), (1, None), (2, None)]


def test_json_field_names_can_differ_from_column_names(spark):
    content = b'{"amount": 5, "kind": 2, "event_time": "2025-03-17T00:00:00Z"}'
    messages_df = records_to_dataframe(
        spark, [message(1, content), message(2, b" " + content)], MESSAGE_SCHEMA
    )
    parsed = parse_messages(messages_df, {"valor_pix": "amount", "tipo_chave": "kind"})
    assert (
        rows(parsed, "valor_pix", "tipo_chave", "event_time") == [(5.0, 2, ORIGIN)] * 2
    )
    with pytest.raises(ValueError, match="plain words"):
        parse_messages(messages_df, {"valor_pix": "a`b"})


def test_filter_does_not_reparse_payload(spark):
    messages_df = spark.range(1).select(
        col("id").cast("string").cast("binary").alias("payload")
    )
    plan = (
        parse_accepted_payments(messages_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json(") == 1
