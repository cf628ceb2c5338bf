"""Tests for message routing and encoding. The malformed payloads are synthetic."""

from pyspark.sql.functions import col

from fraudlens.operators.messages import (
    filter_accepted,
    encode_events,
    flag_invalid,
    parse_messages,
    plausibility_checks,
    filter_rejected,
    with_outcome,
)
from fraudlens.operators.payload_faults import count_rejection_reasons
from fraudlens.operators.requests import validate_requests, parse_valid_requests
from fraudlens.schema import FEATURES, MESSAGE_SCHEMA, REQUEST_SCHEMA
from fraudlens.session import overridden, records_to_dataframe
from tests.support import at, message, payload, request, rows


def parse_payloads(spark, *payloads):
    messages = [message(msg_id, content) for msg_id, content in enumerate(payloads)]
    return parse_messages(records_to_dataframe(spark, messages, MESSAGE_SCHEMA))


def test_payment_without_amount_or_key_type_is_rejected(spark):
    ts = "2026-05-12T10:00:00Z"
    payments = [
        (100.0, 14, 90, 1, ts),
        (None, 14, 90, 1, ts),
        (100.0, 14, 90, None, ts),
    ]
    flagged = flag_invalid(spark.createDataFrame(payments, [*FEATURES, "event_time"]))
    assert (filter_accepted(flagged).count(), filter_rejected(flagged).count()) == (
        1,
        2,
    )


def test_edge_case_amounts_and_missing_optional_fields_are_accepted(spark):
    payloads = [
        payload(0, valor_pix=amount) for amount in (-1, 0, float("nan"), float("inf"))
    ]
    payloads.append(payload(0, hora_transacao=None, score_conta_origem="high"))
    assert filter_accepted(parse_payloads(spark, *payloads)).count() == 5


def test_first_failing_check_determines_outcome(spark):
    cases = {
        payload(3600, valor_pix=0, tipo_chave=None): "missing_field",
        payload(3600, valor_pix=0): "bad_amount",
        payload(0, valor_pix=float("nan")): "bad_amount",
        payload(60.000001): "future_time",
        payload(60): "ok",
        payload(-(10**9)): "ok",
    }
    validated = with_outcome(parse_payloads(spark, *cases), plausibility_checks())
    assert rows(validated, "msg_id", "outcome") == list(enumerate(cases.values()))


def test_rejection_reasons_include_share_of_all_messages(spark):
    payloads = [
        None,
        b"",
        b" ",
        b'{"is_fraude": 1}',
        payload(0, tipo_chave="1"),
        *[payload(0)] * 5,
    ]
    reasons = count_rejection_reasons(parse_payloads(spark, *payloads))
    assert rows(reasons, "reason", "messages", "share", "first_msg_id") == [
        ("empty", 2, 0.2, 0),
        ("tipo_chave", 1, 0.1, 4),
        ("unreadable", 1, 0.1, 2),
        ("valor_pix,tipo_chave,event_time", 1, 0.1, 3),
    ]


def test_invalid_requests_list_bad_fields_in_column_order(spark):
    records = [
        request(1, features={"hora_transacao": "14", "tipo_chave": 1.0}),
        request(2, features={"tipo_chave": 1.5, "valor_pix": float("inf")}),
        request(3, body=None),
    ]
    validated = validate_requests(records_to_dataframe(spark, records, REQUEST_SCHEMA))
    assert rows(validated, "request_id", "valid", "bad_fields") == [
        (1, True, ""),
        (2, False, "valor_pix,tipo_chave"),
        (3, False, ",".join(FEATURES)),
    ]


def test_event_encoding_round_trips(spark):
    amounts = [0.1, -0.0, 1e-7, 1e22, 99999999.99, 5e-324]
    records = [
        request(n, n + 0.000001, {"valor_pix": a, "note": "x"})
        for n, a in enumerate(amounts)
    ]
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        requests = parse_valid_requests(
            records_to_dataframe(spark, records, REQUEST_SCHEMA)
        )
        events = encode_events(requests, col("received_at"))
        decoded = rows(
            parse_messages(events), "msg_id", "valor_pix", "event_time", "payload"
        )
    assert [row[1:3] for row in decoded] == [
        (a, at(n + 1e-6)) for n, a in enumerate(amounts)
    ]
    assert decoded[0][3] == (
        b'{"valor_pix":0.1,"hora_transacao":14,"score_conta_origem":90,"tipo_chave":1,'
        b'"event_time":"2025-03-17T00:00:00.000001Z"}'
    )
