"""Tests for ingestion and live counters across restarts. Malformed payloads are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnull

from fraudlens.operators.messages import parse_accepted_payments, plausibility_checks
from fraudlens.plans import counters, counters_sql
from fraudlens.session import overridden
from fraudlens.streaming.counters import CounterPublisher, SlidingCounts
from fraudlens.streaming.ingest import IngestJob, EventDeduplicator
from fraudlens.streaming.monitors import ConsumptionMonitor
from tests.support import ORIGIN, assert_same_rows, at, payload, rows, run_sql


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_restart_resumes_open_windows_without_reopening_closed_windows(
    spark, feed, folder
):
    def run_job():
        return IngestJob(spark, folder).run(feed.stream(), drain=True)

    feed.send(payload(10), payload(360), b"\xff{", None)
    run_job()
    feed.send(payload(20), payload(301), payload(-1))
    job = run_job()
    assert rows(job.routes_with_counts(), "msg_id", "route", "window_count") == [
        (0, "history", 1),
        (1, "history", 2),
        (2, "dead_letter", None),
        (3, "dead_letter", None),
        (4, "history", 1),
        (5, "history", 2),
        (6, "history", 0),
    ]
    assert rows(job.dead_letters.read(), "payload") == [(b"\xff{",), (None,)]
    files_before = list_parquet_files(folder)
    run_job()
    assert list_parquet_files(folder) == files_before


def test_quarantined_future_timestamp_does_not_close_current_window(
    spark, feed, folder
):
    job = IngestJob(spark, folder, checks=plausibility_checks())
    for payloads in (
        [payload(0), payload(10_800), payload(1, valor_pix=0)],
        [payload(2)],
    ):
        feed.send(*payloads)
        job.run(feed.stream(), drain=True)
    assert rows(job.counters.window_counts()) == [(1, at(0), 2)]
    assert rows(job.quarantine(), "outcome", "payload") == [
        ("bad_amount", payload(1, valor_pix=0)),
        ("future_time", payload(10_800)),
    ]


def test_sink_failure_stops_job_and_retry_does_not_double_count(
    spark, feed, folder, monkeypatch
):
    def fail_upsert(*_):
        raise OSError("storage went away")

    feed.send(payload(0), payload(1))
    failing_job = IngestJob(spark, folder)
    monkeypatch.setattr(failing_job.counters.store, "upsert", fail_upsert)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        failing_job.run(feed.stream())
    assert not spark.streams.active

    feed.send(payload(2))
    job = IngestJob(spark, folder).run(feed.stream(), drain=True)
    assert rows(job.history(), "msg_id") == [(0,), (1,), (2,)]
    assert rows(job.counters.store.entries(), "recent_count") == [(3,)]


def test_late_rows_count_until_window_closes_without_overwriting_newer_window(
    spark, feed, folder
):
    publisher = CounterPublisher(spark, folder)
    recent_counts = []
    expiry_times = set()
    with overridden(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        for seconds in ([10, 20], [355], [30], [420], [40], [50], [310]):
            feed.send(*map(payload, seconds))
            publisher.run(parse_accepted_payments(feed.stream()), drain=True)
            entry = publisher.store.entries().first()
            recent_counts.append(entry.recent_count)
            expiry_times.add(entry.expires_at)
    assert rows(publisher.window_counts()) == [(1, at(0), 4), (1, at(300), 3)]
    assert recent_counts == [2, 1, 1, 2, 2, 2, 3]
    assert len(expiry_times) == 4


def test_online_table_holds_latest_windows_for_sample_data(spark, data_dir):
    entries_df = counters.stream_feature_publish(spark, data_dir)
    expected = run_sql(counters_sql.LATEST_WINDOW_ENTRIES, data_dir)
    assert_same_rows(entries_df.drop("published_at"), expected)
    assert entries_df.filter(isnull("published_at")).isEmpty()


def test_sliding_windows_count_events_at_and_before_unix_epoch(spark, feed, folder):
    epoch = -int(ORIGIN.timestamp())
    seconds = [epoch - 86_400, epoch - 1, epoch, epoch + 29, 0]
    feed.send(*map(payload, seconds))
    job = SlidingCounts(spark, folder).run(
        parse_accepted_payments(feed.stream()), drain=True
    )
    window_starts = {
        second // 30 * 30 - offset for second in seconds for offset in range(0, 300, 30)
    }
    assert rows(job.counts(), "window_start", "payments") == [
        (at(start), sum(start <= second < start + 300 for second in seconds))
        for start in sorted(window_starts)
    ]


def test_deduplicates_across_restarts_regardless_of_payload_formatting(
    spark, feed, folder
):
    nan_payload = payload(0, valor_pix=float("nan"), hora_transacao=None)
    for payloads in (
        [payload(0), nan_payload, nan_payload],
        [b" " + payload(0, valor_pix=100), nan_payload, payload(1)],
    ):
        feed.send(*payloads, txn_id=7)
        feed.send(payload(0))
        job = EventDeduplicator(spark, folder).run(
            parse_accepted_payments(feed.stream()), drain=True
        )
    assert rows(job.archive.read(), "msg_id") == [(0,), (1,), (3,), (6,), (7,)]


def test_subscription_skips_backlog_only_on_first_start(spark, feed, folder):
    def run_job():
        monitor = ConsumptionMonitor(spark, folder)
        return monitor.run(
            feed.topic.subscribe(monitor.checkpoint("bookmark")), drain=True
        )

    feed.send(b"old")
    assert rows(run_job().progress()) == []
    feed.send(b"ab", None)
    run_job()
    feed.send(b"c", topic_offset=9)
    assert rows(run_job().progress()) == [(0, 3, 1, 9, 6, 3)]


def test_subscription_reads_late_file_with_mtime_older_than_backlog(
    spark, feed, folder
):
    monitor = ConsumptionMonitor(spark, folder)
    feed.send(b"old")
    backlog_files = list_parquet_files(feed.topic.path)
    subscription = feed.topic.subscribe(monitor.checkpoint("bookmark"))
    feed.send(b"ab", b"c")
    for late_file in list_parquet_files(feed.topic.path) - backlog_files:
        os.utime(late_file, (0, 86_400))
    assert rows(monitor.run(subscription, drain=True).progress()) == [
        (0, 2, 1, 2, 0, 3)
    ]


def test_ingest_supports_date_partitioning_and_custom_state_partition_count(
    spark, feed, folder
):
    feed.send(payload(-1), payload(0))
    job = IngestJob(spark, folder, by_date=True).run(
        feed.stream(), drain=True, state_partitions=3
    )
    date_partitions = sorted(
        path.name for path in Path(folder, "history").glob("event_date=*")
    )
    assert date_partitions == ["event_date=2025-03-16", "event_date=2025-03-17"]
    assert rows(job.history(), "msg_id") == [(0,), (1,)]
    assert len([*Path(job.checkpoint("window_counts"), "state/0").glob("[0-9]*")]) == 3
