"""Tests for request scoring: batch, streaming, and in a feedback loop with ingestion."""

import json
import math
from functools import partial
from pathlib import Path

import pytest

from fraudlens.config import CounterPolicy, ForestParams
from fraudlens.jobs import loops
from fraudlens.jobs.scoring import (
    Scorer,
    validate_and_score,
    replay_decisions,
    score_history,
    partition_requests_by_validity,
)
from fraudlens.ml.examples import usable
from fraudlens.operators.decisions import to_responses, find_flipped_retries
from fraudlens.operators.messages import parse_accepted_payments
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.plans import scoring, scoring_sql
from fraudlens.schema import COUNTER_WRITE_SCHEMA, HISTORY_SCHEMA, REQUEST_SCHEMA
from fraudlens.session import records_to_dataframe
from fraudlens.sources.catalog import Catalog
from fraudlens.sources.counter_stores import CounterLog, CounterStore, entry_schema
from fraudlens.streaming.ingest import IngestJob
from fraudlens.streaming.scoring import DecisionMetrics, ScoringStream
from tests.support import (
    FEATURE_VALUES,
    FileStreamSource,
    assert_same_rows,
    at,
    counter_write,
    payload,
    payment,
    request,
    rows,
    run_sql,
    stump_model,
)

LARGE_AMOUNT = {"valor_pix": 5000}


@pytest.fixture
def log(spark, folder):
    return CounterLog(spark, f"{folder}/counter_writes")


def append(log, *writes):
    records_to_dataframe(log.spark, writes, COUNTER_WRITE_SCHEMA).write.mode(
        "append"
    ).parquet(log.path)


def make_requests_df(spark, *records):
    return records_to_dataframe(spark, records, REQUEST_SCHEMA)


def test_valid_and_invalid_requests_are_written_to_separate_partitions(spark, folder):
    partition_requests_by_validity(
        make_requests_df(spark, request(1), request(2, body='{"valor_pix": "7"}')),
        folder,
    )
    valid_df, invalid_df = (
        spark.read.parquet(f"{folder}/*/*/valid={flag}") for flag in ("true", "false")
    )
    assert rows(valid_df, "request_id", "valor_pix", "body") == [(1, 100.0, None)]
    assert rows(invalid_df, "request_id", "valor_pix", "body") == [
        (2, 7.0, '{"valor_pix": "7"}')
    ]


def test_high_recent_count_overrides_model_approval(spark, folder, log):
    append(log, counter_write(1, 0, "15"))
    decisions = Scorer(spark, folder, stump_model(spark), log).score(
        make_requests_df(spark, request(1)), 0
    )
    assert json.loads(to_responses(decisions).first().response) == {
        "transacao_processada": FEATURE_VALUES,
        "alerta_fraude": True,
        "acao_recomendada": "BLOQUEADO (FRAUDE)",
        "feature_redis": 15,
        "motivo": "Alta frequência recente",
    }


def test_velocity_rule_fires_above_ten_and_sets_reason(spark, folder, log):
    append(log, counter_write(1, 0, "10"), counter_write(2, 1, "11"))
    requests = (
        request(1, 0),
        request(2, 0, LARGE_AMOUNT),
        request(3, 1),
        request(4, 1, LARGE_AMOUNT),
    )
    decisions = Scorer(spark, folder, stump_model(spark), log).score(
        make_requests_df(spark, *requests), 0
    )
    assert rows(decisions, "request_id", "alert", "action", "reason") == [
        (1, False, "APROVADO", "Modelo base"),
        (2, True, "BLOQUEADO (FRAUDE)", "Modelo base"),
        (3, True, "BLOQUEADO (FRAUDE)", "Alta frequência recente"),
        (4, True, "BLOQUEADO (FRAUDE)", "Alta frequência recente"),
    ]


def test_blocked_payment_is_approved_on_retry_after_count_drops(spark, log):
    append(log, counter_write(1, 10, "11"), counter_write(2, 20, "1"))
    attempts = [
        (1, 10),
        (1, 15),
        (1, 20),
        (2, 5),
        (2, 10),
        (3, 10),
        (3, 11),
        (None, 10),
        (None, 20),
    ]
    requests = make_requests_df(
        spark,
        *(request(n, second, txn_id=txn) for n, (txn, second) in enumerate(attempts)),
    )
    assert rows(
        find_flipped_retries(validate_and_score(requests, stump_model(spark), log))
    ) == [
        (1, 2, 1, at(10), at(20), True),
        (2, 1, 1, at(10), at(5), False),
    ]


def test_batch_scoring_is_idempotent_even_without_counter_table(spark, folder, log):
    requests = make_requests_df(
        spark, request(1), request(2, 0, LARGE_AMOUNT), request(3, body="amount=1")
    )
    for model in (stump_model(spark), stump_model(spark, limit=0, version=2)):
        scorer = Scorer(spark, folder, model, log)
        scorer.score(requests, 0)
    actual = rows(
        scorer.decisions.read(), "request_id", "model_version", "recent_count", "alert"
    )
    assert actual == [(1, 1, 0, False), (2, 1, 0, True)]
    assert rows(scorer.invalid.read(), "request_id", "body") == [(3, "amount=1")]
    events = parse_accepted_payments(scorer.events.read())
    assert rows(events, "valor_pix", "is_fraude") == [(100.0, None), (5000.0, None)]


def test_running_stream_picks_up_new_counter_writes(spark, folder, log):
    source = FileStreamSource(spark, f"{folder}/calls", REQUEST_SCHEMA)
    job = ScoringStream(spark, folder, stump_model(spark), log)
    with job.start(source.stream()) as running_job:
        for n, count in enumerate(["3", "30"]):
            append(log, counter_write(n, n, count))
            source.add(request(n, 359.5))
            running_job.queries["decisions"].processAllAvailable()
    assert rows(job.decisions(), "request_id", "recent_count") == [(0, 3), (1, 30)]


def test_scoring_falls_back_during_counter_store_outage(spark, folder, log, caplog):
    append(log, counter_write(1, 0, "15"))
    original_files = {
        path: path.read_bytes() for path in Path(log.path).glob("*.parquet")
    }
    source = FileStreamSource(spark, f"{folder}/calls", REQUEST_SCHEMA)
    job = ScoringStream(spark, folder, stump_model(spark), log)
    for request_id, readable in enumerate([True, False, True]):
        # Simulate an outage by corrupting the store's files, then restoring them.
        for path, content in original_files.items():
            path.write_bytes(content if readable else bytes(len(content)))
        source.add(request(request_id))
        job.run(source.stream(), drain=True)
    actual = rows(job.decisions(), "request_id", "fallback", "recent_count", "alert")
    assert actual == [(0, False, 15, True), (1, True, 0, False), (2, False, 15, True)]
    assert job.scorer.events.read().count() == 3
    assert caplog.text.count("the counter store is unreachable") == 1


def test_batch_scoring_does_not_checkpoint_or_leak_cached_rdds(
    spark, folder, log, monkeypatch
):
    append(log, counter_write(1, 0, "15"))
    requests = make_requests_df(spark, request(1))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    monkeypatch.setattr(
        type(requests), "checkpoint", lambda *_: pytest.fail("wrote a checkpoint")
    )
    decisions = Scorer(spark, folder, stump_model(spark), log).score(requests, 0)
    assert (
        rows(decisions, "recent_count") == [(15,)]
        and set(get_cached_rdds()) <= cached_before
    )


@pytest.mark.parametrize("job", [score_history, replay_decisions])
def test_unscorable_payments_are_quarantined(spark, folder, job):
    cases = [
        {},
        {"valor_pix": math.nan},
        {"valor_pix": math.inf},
        {"hora_transacao": None},
    ]
    payments = [
        payment(0, txn_id=txn_id, **overrides) for txn_id, overrides in enumerate(cases)
    ]
    scored = job(
        records_to_dataframe(spark, payments, HISTORY_SCHEMA),
        stump_model(spark),
        folder,
    )
    assert rows(scored, "txn_id") == [(0,)]
    assert rows(spark.read.parquet(f"{folder}/unscorable"), "txn_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_metrics_include_late_requests_and_count_retried_batch_once(spark, folder, log):
    append(log, counter_write(1, 300, "11"))
    job = DecisionMetrics(spark, folder, stump_model(spark), log)
    job.add_batch(
        make_requests_df(spark, request(1, latency_ms=1.0), request(2, 300)), 0
    )
    for _ in range(2):
        job.add_batch(
            make_requests_df(
                spark, request(3, 1, LARGE_AMOUNT, latency_ms=5.0), request(4, body="")
            ),
            1,
        )
    assert rows(job.metrics()) == [
        (at(0), 3, 1, 0, 1, 1, 3.0),
        (at(300), 1, 0, 1, 0, 0, None),
    ]


@pytest.mark.parametrize(
    "arrivals", [None, (int(at(359).timestamp()), int(at(400).timestamp()))]
)
def test_store_serves_each_entry_until_it_expires(spark, folder, arrivals):
    def make_entries_df(count, second, *accounts):
        timestamps = {
            "window_start": at(0),
            "published_at": at(second),
            "expires_at": at(second + 360),
        }
        records = [
            {"account_id": account, "recent_count": count, **timestamps}
            for account in accounts
        ]
        return records_to_dataframe(spark, records, entry_schema(store.policy))

    store = CounterStore(spark, folder, CounterPolicy(key="account_id"))
    store.upsert(make_entries_df(5, -30, 1, 2), 0)
    store.upsert(make_entries_df(7, 0, 1), 1)
    lookups = [(1, 359), (1, 360), (2, 359), (3, 359), (None, 400)]
    requests = [
        request(n, second, account_id=account)
        for n, (account, second) in enumerate(lookups)
    ]
    enriched = store.attach(
        parse_valid_requests(make_requests_df(spark, *requests)), arrivals
    )
    assert [count for _, count in rows(enriched, "request_id", "recent_count")] == [
        7,
        0,
        0,
        0,
        0,
    ]


def test_published_sample_events_match_source_requests(spark, data_dir):
    events = scoring.publish_events(spark, data_dir)
    assert_same_rows(
        events.drop("payload"), run_sql(scoring_sql.EVENT_FIELDS, data_dir)
    )


def test_closed_loop_counts_include_requests_from_earlier_ticks(spark, folder):
    requests = [
        request(n, second) for n, second in enumerate([*range(11), 30, 305, 330, 720])
    ]
    decisions = loops.closed_loop(
        make_requests_df(spark, *requests, request(99, body="{}")),
        stump_model(spark),
        folder,
    )
    actual = [row[1:] for row in rows(decisions, "request_id", "recent_count", "alert")]
    assert actual == [(0, False)] * 11 + [
        (11, True),
        (12, True),
        (1, False),
        (0, False),
    ]
    ingest = IngestJob(spark, f"{folder}/ingest")
    assert (ingest.history().count(), ingest.dead_letters.read().count()) == (15, 0)


def test_live_loop_count_from_one_batch_blocks_next_batch(spark, feed, folder):
    feed.send(payload(0), payload(1))
    batches = [
        make_requests_df(spark, *map(request, range(11))),
        make_requests_df(spark, request(11)),
    ]
    policy = CounterPolicy(refresh_seconds=2)
    decisions = loops.live_loop(
        feed.stream(), batches, stump_model(spark), folder, policy
    )
    actual = [row[1:] for row in rows(decisions, "request_id", "recent_count", "alert")]
    assert actual == [(2, False)] * 11 + [(11, True)]
    assert IngestJob(spark, f"{folder}/ingest").history().count() == 14


def test_cold_start_trains_on_newly_archived_payments(spark, feed, folder):
    labelled = [
        payload(n, valor_pix=n * 50, is_fraude=int(n >= 60)) for n in range(100)
    ]
    feed.send(*labelled, payload(0), b"")
    requests = make_requests_df(spark, request(1), request(2, 0, LARGE_AMOUNT))
    scored = loops.cold_start(feed.stream(), requests, folder, ForestParams(1, 2))
    actual = rows(
        scored, "request_id", "model_version", "archived_rows", "usable_rows", "alert"
    )
    assert actual == [(1, 1, 101, 100, False), (2, 1, 101, 100, True)]


def test_sample_responses_match_reference_sql_decisions(spark, small_data_dir):
    responses = dict(rows(scoring.decision_records(spark, small_data_dir)))
    assert {request_id: json.loads(body) for request_id, body in responses.items()} == {
        row["request_id"]: {
            "transacao_processada": {name: row[name] for name in FEATURE_VALUES},
            "alerta_fraude": row["alert"],
            "acao_recomendada": row["action"],
            "feature_redis": row["recent_count"],
            "motivo": row["reason"],
        }
        for row in run_sql(scoring_sql.REQUEST_DECISIONS, small_data_dir).to_pylist()
    }


def test_cold_start_produces_plausible_scores_for_all_valid_sample_requests(
    spark, data_dir
):
    archive = parse_accepted_payments(Catalog(spark, data_dir).messages())
    labels = usable(archive).toPandas().is_fraude
    decisions = scoring.cold_start_to_decisions(spark, data_dir).toPandas()
    assert (
        len(decisions)
        == parse_valid_requests(Catalog(spark, data_dir).requests()).count()
    )
    training_metadata = zip(
        decisions.model_version, decisions.archived_rows, decisions.usable_rows
    )
    assert set(training_metadata) == {(1, archive.count(), len(labels))}
    assert labels.mean() / 2 <= decisions.score.mean() <= labels.mean() * 2
    assert decisions.alert.any() and decisions.alert.equals(decisions.score > 0.5)


def test_live_loop_scores_each_valid_sample_request_once_across_two_batches(
    spark, small_data_dir, monkeypatch
):
    fast_live_loop = partial(loops.live_loop, policy=CounterPolicy(refresh_seconds=2))
    monkeypatch.setattr(loops, "live_loop", fast_live_loop)
    decisions = scoring.live_loop_decisions(spark, small_data_dir)
    requests = parse_valid_requests(Catalog(spark, small_data_dir).requests())
    assert rows(decisions, "request_id") == rows(requests, "request_id")
    assert len(set(rows(decisions, "decided_at"))) >= 2 and max(
        rows(decisions, "recent_count")
    ) > (0,)
