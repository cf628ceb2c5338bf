"""Tests for trailing-window account activity, with and without hot-key splitting."""

import math
import random

import pytest

from fraudlens.operators.trailing import with_recent_distinct, with_trailing_activity
from fraudlens.schema import HISTORY_SCHEMA
from fraudlens.session import records_to_dataframe
from tests.support import ORIGIN, payment, rows

parametrize_hot_rows = pytest.mark.parametrize(
    "hot_rows", [None, 200, 0], ids=["ordinary", "mixed", "split"]
)


@pytest.fixture(scope="module")
def payments():
    """Generate payments with ties, near-epoch times and gaps at or 1 microsecond over a window length."""
    rng = random.Random(5)
    return [
        payment(
            rng.choice([0, 0, 0, 86_400, 172_800, -int(ORIGIN.timestamp())])
            + rng.choice([0, 0, 3_600, -43_200])
            + 25 * rng.randrange(-16, 16)
            + rng.choice([0, 0, 1e-6, 3]),
            txn_id=txn_id,
            account_id=rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 40), None]),
            pay_key=rng.choice(
                ["a", "A", "a ", "á", "", None, f"k{rng.randrange(30)}"]
            ),
            valor_pix=rng.choice([math.nan, math.inf, *[rng.uniform(-99, 99)] * 6]),
        )
        for txn_id in range(900)
    ]


def with_payment_ages(payments):
    """Yield each payment with (relative age in seconds, payment) pairs for its whole account.

    Payments with a null account ID are skipped.
    """
    for current in payments:
        if current["account_id"] is not None:
            account_payments = [
                other
                for other in payments
                if other["account_id"] == current["account_id"]
            ]
            yield current, [
                ((current["event_time"] - p["event_time"]).total_seconds(), p)
                for p in account_payments
            ]


@parametrize_hot_rows
def test_recent_distinct_keys_match_brute_force(spark, payments, hot_rows):
    result_df = with_recent_distinct(
        records_to_dataframe(spark, payments, HISTORY_SCHEMA), hot_rows=hot_rows
    )
    assert rows(result_df, "txn_id", "distinct_keys") == [
        (
            current["txn_id"],
            len(
                {other["pay_key"] for age, other in payment_ages if 0 <= age <= 300}
                - {None}
            ),
        )
        for current, payment_ages in with_payment_ages(payments)
    ]


@parametrize_hot_rows
def test_trailing_activity_matches_brute_force(spark, payments, hot_rows):
    expected = []
    for current, payment_ages in with_payment_ages(payments):
        counts = [
            sum(0 < age <= lookback for age, _ in payment_ages)
            for lookback in (300, 3_600, 86_400)
        ]
        amounts = [
            other["valor_pix"] for age, other in payment_ages if 0 < age <= 86_400
        ]
        gaps = [
            current["event_time"] - other["event_time"]
            for age, other in payment_ages
            if age > 0
        ]
        min_gap_micros = min(gaps) // min(gaps).resolution if gaps else None
        max_amount = max(filter(math.isfinite, amounts), default=None)
        expected.append((current["txn_id"], *counts, max_amount, min_gap_micros))
    result_df = with_trailing_activity(
        records_to_dataframe(spark, payments, HISTORY_SCHEMA), hot_rows=hot_rows
    )
    assert rows(result_df.drop(*HISTORY_SCHEMA.names[1:])) == expected
