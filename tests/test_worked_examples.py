"""Test report boundary cases against hand-computed results on small tables.

The only registered model scores 0.9 for amounts above 1,000 and 0.1 otherwise.
"""

from datetime import date

import pytest

from fraudlens.plans import accounts, backtests, counters, evaluation, history
from tests.support import (
    at,
    counter_write,
    message,
    payload,
    payment,
    report,
    request,
    rows,
    stump_nodes,
    write_tables,
)

EVE = date(2025, 3, 16)
TODAY = date(2025, 3, 17)
DAY = 86_400
LARGE = {"valor_pix": 2000.0}
FRAUD = {"is_fraude": 1}
APPROVED = "APROVADO"
BLOCKED = "BLOQUEADO (FRAUDE)"
BY_MODEL = "Modelo base"
BY_RULE = "Alta frequência recente"

#: Ten payments in the first micro-batch, then payments with recent counts of 10, 11, and so on.
BURST_PAYMENTS = [
    *[payment(0, txn_id=0)] * 9,
    payment(0, hora_transacao=None),
    payment(30, txn_id=1, **LARGE, **FRAUD),
    payment(60, txn_id=2),
    payment(449.999999, txn_id=3, **FRAUD),
    payment(810, txn_id=4, is_fraude=None),
]
#: One true positive, one false positive, one false negative and two true negatives.
LABELED_PAYMENTS = [
    payment(0, **LARGE, **FRAUD),
    payment(0, valor_pix=3000.0),
    payment(0, valor_pix=1000.0, **FRAUD),
    payment(0),
    payment(-0.000001),
    payment(0, is_fraude=2, **LARGE),
]


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a query against the given tables and the test model."""
    nodes = [
        {"run_id": 1, **node} for node in stump_nodes(spark, 1000).toArrow().to_pylist()
    ]
    runs = [
        {"run_id": 1, "model_name": "fraud_prod", "model_version": 1, "pr_auc": 0.3}
    ]
    write_tables(folder, model_runs=runs, forest_nodes=nodes)
    return lambda query, **tables: query(spark, write_tables(folder, **tables))


def test_replay_blocks_counts_above_ten_until_counter_expires(run):
    replay_df = run(backtests.decision_replay, payment_history=BURST_PAYMENTS)
    assert rows(replay_df, "txn_id", "recent_count", "action", "reason") == [
        *[(0, 0, APPROVED, BY_MODEL)] * 9,
        (1, 10, BLOCKED, BY_MODEL),
        (2, 11, BLOCKED, BY_RULE),
        (3, 12, BLOCKED, BY_RULE),
        (4, 0, APPROVED, BY_MODEL),
    ]


def test_decision_summary_aggregates_replayed_decisions(run):
    assert rows(run(backtests.decision_summary, payment_history=BURST_PAYMENTS)) == [
        (TODAY, APPROVED, BY_MODEL, 10, 1000.0, 0, 9),
        (TODAY, BLOCKED, BY_RULE, 2, 200.0, 1, 1),
        (TODAY, BLOCKED, BY_MODEL, 1, 2000.0, 1, 0),
    ]


def test_count_equal_to_velocity_threshold_is_not_blocked(run):
    sweep_rows = rows(
        run(backtests.velocity_threshold_sweep, payment_history=BURST_PAYMENTS)
    )
    outcomes = {row[:2]: row[2:] for row in sweep_rows}
    assert outcomes["tipo_chave", 5] == (3, 2, 1, 1.0)
    assert outcomes["tipo_chave", 10] == (2, 1, 1, 0.5)
    assert outcomes["tipo_chave", 20] == outcomes["account_id", 1] == (0, 0, 0, 0.0)


def test_window_closes_two_micro_batches_after_watermark_delay_elapses(run):
    arrivals = [(0, 360), (59, 10), (60, 299), (60, 300)]
    messages = [
        message(time, payload(time), appended_at=at(now)) for now, time in arrivals
    ]
    assert rows(run(counters.watermark_loss_sweep, topic_messages=messages)) == [
        *((delay, 1, 4, 1, 1) for delay in (0, 60)),
        *((delay, 1, 4, 0, 0) for delay in (300, 900, 3600)),
    ]


def test_served_count_audit_distinguishes_extra_and_missed_blocks(run):
    audit_df = run(
        counters.served_count_audit,
        topic_messages=[message(n, payload(0)) for n in range(11)],
        counter_writes=[counter_write(1, 0, "11"), counter_write(2, 40, "10")],
        api_requests=[request(1, 29), request(2, 30), request(3, 40), request(4, 3600)],
    )
    assert rows(audit_df) == [
        (at(0), 1, 3, 2, 4.0, 1, 1),
        (at(3600), 1, 1, 0, 0.0, 0, 0),
    ]


def test_decision_outcomes_use_latest_label(run):
    reports = [
        report(1, 1, 0, 5),
        report(2, 1, 1, 5),
        report(3, 2, 0, 5),
        report(4, 2, 7, 9),
    ]
    outcomes_df = run(
        backtests.decision_outcomes,
        api_requests=[
            request(1, -1, txn_id=1),
            request(2, 0, LARGE, txn_id=2),
            request(3, 10, LARGE, txn_id=2),
            request(4, 10),
        ],
        counter_writes=[counter_write(1, 10, "11")],
        fraud_reports=reports,
    )
    assert rows(outcomes_df) == [
        (EVE, "approved", "fraud", 1, 100.0),
        (TODAY, "blocked_by_model", "legitimate", 1, 2000.0),
        (TODAY, "blocked_by_rule", "legitimate", 1, 2000.0),
        (TODAY, "blocked_by_rule", "unknown", 1, 100.0),
    ]


def test_review_queue_breaks_ties_by_amount_then_request_id(run):
    requests = [request(n) for n in range(100)]
    requests += [
        request(100, 0, {"valor_pix": 1000}),
        request(101, 0, LARGE),
        request(102, -1),
    ]
    queue_df = run(backtests.review_queue, api_requests=requests, counter_writes=[])
    assert rows(queue_df, "request_date", "place", "request_id") == [
        (EVE, 1, 102),
        (TODAY, 1, 100),
        *((TODAY, n + 2, n) for n in range(99)),
    ]


def test_quality_profile_counts_every_violation_per_row(run):
    bad = payment(0, valor_pix=float("nan"), hora_transacao=None, is_fraude=None)
    payments = [
        bad,
        bad,
        payment(0, score_conta_origem=None, is_fraude=-1),
        payment(-1, **FRAUD),
    ]
    assert rows(run(history.history_quality_profile, payment_history=payments)) == [
        (EVE, 1, 0, 0, 0, 0, 0, 0, 1, 1),
        (TODAY, 3, 1, 2, 1, 2, 2, 1, 0, 0),
    ]


def test_daily_pr_auc_is_zero_without_fraud(run):
    assert rows(
        run(evaluation.daily_model_quality, payment_history=LABELED_PAYMENTS)
    ) == [
        (EVE, 1, 0, 0, 0, 1, 0.0),
        (TODAY, 1, 1, 1, 1, 1, 0.5),
    ]


def test_pr_auc_by_version_uses_only_valid_rows(run):
    metrics = run(
        evaluation.pr_auc_by_version, payment_history=LABELED_PAYMENTS
    ).first()
    # Recall reaches 1/2 at precision 1/2, and 1 at precision 2/5.
    assert metrics[-4:] == pytest.approx((0.3, 5, 2, 1 / 4 + (1 / 2 + 2 / 5) / 4))


def test_score_equal_to_cutoff_is_not_blocked(run):
    sweep_df = run(evaluation.cutoff_cost_sweep, payment_history=LABELED_PAYMENTS)
    metrics_by_cutoff = {row[0]: row[1:] for row in rows(sweep_df)}
    assert metrics_by_cutoff[0.05] == (5, 3000.0, 0.0, 3200.0, 2, 0, 3)
    assert (
        metrics_by_cutoff[0.1]
        == metrics_by_cutoff[0.85]
        == (2, 2000.0, 1000.0, 3000.0, 1, 1, 1)
    )
    assert metrics_by_cutoff[0.9] == (0, 0.0, 3000.0, 0.0, 0, 2, 0)


def test_label_maturity_buckets_delays_by_day_without_upper_bound(run):
    delays = [-40 * DAY, 0, DAY - 0.000001, 90 * DAY]
    fraud_reports = [report(n, n, 1, time) for n, time in enumerate(delays)]
    maturity_df = run(
        history.label_maturity,
        payment_history=[
            payment(time, txn_id=n) for n in range(5) for time in (0, 5 * DAY)
        ],
        fraud_reports=[*fraud_reports, report(4, 4, 0, DAY)],
    )
    assert rows(maturity_df) == [
        (-1, 1, 0, 0.25),
        (0, 2, 0, 0.75),
        (1, 0, 1, 0.75),
        (90, 1, 0, 1.0),
    ]


def test_key_reputation_uses_only_strictly_earlier_events(run):
    txns = [(0, 1), (0, 2), (10, 1), (20, None), (DAY, 3), (DAY + 1, None)]
    payments = [payment(time, txn_id=txn_id, pay_key="") for time, txn_id in txns]
    reports = [report(1, 1, 1, 10)] * 2 + [report(2, 1, 0, DAY), report(3, 1, 5, 15)]
    reports += [report(4, 3, 0, -5), report(5, 3, 1, -5)]
    reputation_df = run(
        accounts.key_reputation_asof,
        payment_history=[
            *payments,
            payment(30, txn_id=1, pay_key=" "),
            payment(5, txn_id=9),
        ],
        fraud_reports=reports,
    )
    assert rows(reputation_df.drop("txn_id")) == [
        *[("", at(0), 0, 0, 0)] * 2,
        ("", at(10), 2, 0, 0),
        ("", at(20), 2, 1, 0),
        ("", at(DAY), 2, 1, 0),
        ("", at(DAY + 1), 3, 1, 1),
        (" ", at(30), 0, 0, 0),
    ]
