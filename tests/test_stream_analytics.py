"""Tests for streaming jobs whose state must persist across micro-batches and restarts."""

import math
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from fraudlens.operators.messages import parse_accepted_payments
from fraudlens.operators.publication import find_unpublished_requests
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import (
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    REPORT_SCHEMA,
    REQUEST_SCHEMA,
)
from fraudlens.session import overridden, records_to_dataframe
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.topics import file_stream
from fraudlens.streaming.accounts import AccountBursts, AccountFeatures
from fraudlens.streaming.matching import LabelJoin, PublicationMonitor
from fraudlens.streaming.monitors import HeavyHitters
from fraudlens.streaming.runtime import CLUSTER_DEFAULTS
from tests.support import (
    FEATURE_VALUES,
    FileStreamSource,
    at,
    message,
    payload,
    payment,
    report,
    request,
    rows,
)


@pytest.fixture(params=[{}, CLUSTER_DEFAULTS], ids=["heap", "rocksdb"])
def either_state_store(spark, request):
    with overridden(spark, request.param):
        yield


@pytest.mark.usefixtures("either_state_store")
def test_account_features_count_distinct_keys_across_batches(spark, folder):
    source = FileStreamSource(spark, f"{folder}/payments", HISTORY_SCHEMA)
    batches = [
        [(0, "a", 1.0), (1, "a", 2.0), (2, None, math.nan)],
        [(3, "a", 4.0), (4, "", 8.0), (900, "a", math.inf)],
        [(5, "late", 16.0), (901, "A", 32.0)],
        [(902, "a", 64.0)],
    ]
    for batch in batches:
        records = [
            payment(time, account_id=1, pay_key=k, valor_pix=v) for time, k, v in batch
        ]
        source.add(*records, payment(0))
        job = AccountFeatures(spark, folder).run(source.stream(), drain=True)
    assert rows(job.features()) == [(1, at(0), 5, 2, 15.0), (1, at(900), 3, 2, 96.0)]
    output_df = spark.read.parquet(job.path("account_features"))
    assert rows(output_df, "window_start", "payments") == [
        *((at(0), count) for count in (3, 5)),
        *((at(900), count) for count in (1, 2, 3)),
    ]


@pytest.mark.usefixtures("either_state_store")
def test_burst_spans_batches_and_gaps_of_exactly_five_minutes(spark, feed, folder):
    def run_job():
        return AccountBursts(spark, folder).run(
            parse_accepted_payments(feed.stream()), drain=True
        )

    feed.send(*(payload(300 * step) for step in range(10)), account_id=1)
    assert rows(run_job().bursts()) == []
    feed.send(payload(3000, valor_pix=math.nan), payload(3300.000001), account_id=1)
    feed.send(*[payload(9000)] * 11, account_id=2)
    feed.send(*[payload(9000)] * 11)
    assert rows(run_job().bursts()) == [
        (1, at(0), at(3000), 11, 1000.0),
        (2, at(9000), at(9000), 11, 1100.0),
    ]


def test_heavy_hitters_stay_within_error_bounds_across_batches(spark, folder):
    rng, exact_counts = random.Random(1), Counter()
    source = FileStreamSource(spark, f"{folder}/payments", HISTORY_SCHEMA)
    for hot_account_counts in (
        {1: 10_000, 2: 150, 3: 239},
        {2: 150, 4: 300, None: 5000},
    ):
        accounts = list(Counter(hot_account_counts).elements())
        accounts += [rng.randrange(10, 10**6) for _ in range(30_000 - len(accounts))]
        rng.shuffle(accounts)
        exact_counts.update(map(str, accounts))
        source.add(
            *(
                {"account_id": account, "pay_key": "" if account == 4 else None}
                for account in accounts
            )
        )
        job = HeavyHitters(spark, folder).run(source.stream(), drain=True)
    results = rows(job.report())
    assert [row[:2] for row in results] == [
        *(("account", account) for account in "124"),
        ("key", ""),
    ]
    for _, entity, total, estimate in results:
        assert total == 60_000 and abs(estimate - exact_counts[entity or "4"]) <= 60


def test_unpublished_requests_match_brute_force(spark):
    rng = random.Random(2)
    request_events, message_events = (
        [(rng.randrange(25), 60 * rng.randrange(-40, 40)) for _ in range(size)]
        for size in (800, 250)
    )
    requests = [
        request(n, second, txn_id=txn) for n, (txn, second) in enumerate(request_events)
    ]
    messages = [
        message(0, None, txn_id=txn, appended_at=at(second))
        for txn, second in message_events
    ]
    unpublished_df = find_unpublished_requests(
        records_to_dataframe(spark, requests, REQUEST_SCHEMA),
        records_to_dataframe(spark, messages, MESSAGE_SCHEMA),
    )
    assert rows(unpublished_df, "request_id") == [
        (n,)
        for n, (txn, received_at) in enumerate(request_events)
        if not any(
            msg_txn == txn and 0 <= appended_at - received_at <= 360
            for msg_txn, appended_at in message_events
        )
    ]


def test_request_is_overdue_only_after_both_streams_pass_its_deadline(
    spark, feed, folder
):
    source = FileStreamSource(spark, f"{folder}/calls", REQUEST_SCHEMA)
    monitor = PublicationMonitor(spark, folder)

    def run_job():
        monitor.run(parse_valid_requests(source.stream()), feed.stream(), drain=True)
        return rows(monitor.overdue(), "request_id"), rows(
            monitor.unmatched(), "request_id"
        )

    source.add(
        request(1, 0, txn_id=1), request(2, 0, txn_id=2), request(3, 1000, txn_id=3)
    )
    assert run_job() == ([], [(1,), (2,), (3,)])
    feed.send(None, txn_id=1, appended_at=at(360))
    assert run_job() == ([], [(2,), (3,)])
    feed.send(None, txn_id=2, appended_at=at(1000))
    assert run_job() == ([(2,)], [(2,), (3,)])


def test_label_join_emits_each_match_once_regardless_of_arrival_order(spark, folder):
    request_source = FileStreamSource(spark, f"{folder}/calls", REQUEST_SCHEMA)
    report_source = FileStreamSource(spark, f"{folder}/reports", REPORT_SCHEMA)
    week_seconds = 7 * 86_400

    def run_job():
        job = LabelJoin(spark, folder)
        job.run(
            parse_valid_requests(request_source.stream()),
            report_source.stream(),
            drain=True,
        )
        return rows(job.examples(), "request_id", "report_id", "is_fraude")

    request_source.add(request(1, 0, txn_id=1), request(4, 0))
    report_source.add(
        report(10, 1, 1, 0), report(11, 2, 1, 50), report(12, None, 1, 50)
    )
    assert run_job() == [(1, 10, 1)]
    request_source.add(request(2, 10, txn_id=2), request(3, 51, txn_id=2))
    report_source.add(report(10, 1, 1, 0), report(13, 1, 2, 9))
    report_source.add(
        report(14, 1, 0, week_seconds), report(15, 1, 0, week_seconds + 1e-6)
    )
    assert run_job() == [(1, 10, 1), (1, 14, 0), (2, 11, 1)]


def test_label_join_avoids_cross_product_for_hot_key_with_out_of_range_reports(
    spark, folder
):
    # Comparing all 90 billion pairs would take about 15 minutes.
    constant_columns = {
        "txn_id": lit(1).cast("long"),
        **{k: lit(v) for k, v in FEATURE_VALUES.items()},
    }
    hot_key_df = spark.range(300_000).withColumns(constant_columns)
    out_of_range_expr = (
        f"timestamp_seconds(if(id % 2 = 0, 99, {7 * 86_400 + 101})) AS reported_at"
    )
    tables = {
        "calls": hot_key_df.selectExpr(
            "*", "id AS request_id", "timestamp_seconds(100) AS received_at"
        ),
        "reports": hot_key_df.selectExpr(
            "txn_id", "id AS report_id", "1 AS is_fraude", out_of_range_expr
        ),
    }
    streams = []
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
        streams.append(file_stream(spark, f"{folder}/{name}", df.schema))
    job = LabelJoin(spark, folder)
    with job.start(*streams, drain=True) as running_job:
        assert running_job.queries["examples"].awaitTermination(120)
    assert job.examples().isEmpty()


def test_label_join_matches_brute_force_with_out_of_order_input_and_retries(
    spark, folder, monkeypatch
):
    def fail_write(*_):
        raise OSError("storage went away")

    def generate_events(count):
        txns = (rng.choice([1, 1, n % 9]) for n in range(count))
        return [(n, txn, 43_200 * rng.randrange(60)) for n, txn in enumerate(txns)]

    def run_job():
        return LabelJoin(spark, folder).run(
            parse_valid_requests(request_source.stream()),
            report_source.stream(),
            drain=True,
        )

    rng = random.Random(3)
    request_events = generate_events(60)
    report_events = generate_events(45)
    request_source = FileStreamSource(spark, f"{folder}/calls", REQUEST_SCHEMA)
    report_source = FileStreamSource(spark, f"{folder}/reports", REPORT_SCHEMA)
    for start_day, end_day in ((10, 22), (0, 12), (20, 30)):
        time_range = range(start_day * 86_400, end_day * 86_400)
        request_source.add(
            *(
                request(n, time, txn_id=txn)
                for n, txn, time in request_events
                if time in time_range
            )
        )
        report_source.add(
            *(
                report(n, txn, n % 2, time)
                for n, txn, time in report_events * 2
                if time in time_range
            )
        )
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "write", fail_write)
            with pytest.raises(StreamingQueryException, match="storage went away"):
                run_job()
        job = run_job()
    assert rows(job.examples(), "request_id", "report_id") == [
        (request_id, report_id)
        for request_id, request_txn, received_at in request_events
        for report_id, report_txn, reported_at in report_events
        if request_txn == report_txn and 0 <= reported_at - received_at <= 7 * 86_400
    ]
