"""Tests for the history table maintenance jobs."""

from datetime import date

from fraudlens.jobs.history import (
    Backfill,
    CompactHistory,
    Relabelling,
    replay_dead_letters,
)
from fraudlens.ml.registry import ModelRegistry
from fraudlens.operators.history import daily_totals, relabel, verdicts
from fraudlens.operators.messages import parse_accepted_payments
from fraudlens.plans import history as history_plans
from fraudlens.plans import history_sql, training
from fraudlens.schema import HISTORY_SCHEMA, MESSAGE_SCHEMA, REPORT_SCHEMA
from fraudlens.session import records_to_dataframe
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.catalog import Catalog
from fraudlens.sources.history import EVENT_DEDUP_KEYS, DatePartitionedArchive
from tests.support import (
    assert_same_rows,
    message,
    payload,
    payment,
    report,
    rows,
    run_sql,
)


def test_compaction_preserves_all_rows_and_values(spark, small_data_dir, folder):
    history = Catalog(spark, small_data_dir).history()
    compaction = CompactHistory(spark, folder)
    output_path = compaction.rewrite(history)
    assert_same_rows(compaction.read().drop("event_date"), history)
    assert spark.read.parquet(output_path).count() == history.count()


def test_compaction_report_matches_reference_sql(spark, data_dir):
    summary = history_plans.history_compaction(spark, data_dir)
    assert_same_rows(
        summary.drop("file_count"), run_sql(history_sql.DAILY_TOTALS, data_dir)
    )
    assert set(rows(summary, "file_count")) == {(1,)}


def test_compaction_overwrites_only_date_partitions_in_input(spark, folder):
    compaction = CompactHistory(spark, folder)
    for payments in (
        [payment(0, txn_id=1), payment(-1, txn_id=2)],
        [payment(5, txn_id=3)],
    ):
        compaction.rewrite(records_to_dataframe(spark, payments, HISTORY_SCHEMA))
    actual = rows(compaction.read(), "txn_id", "event_date")
    assert actual == [(2, date(2025, 3, 16)), (3, date(2025, 3, 17))]


def test_compacting_empty_history_produces_empty_report(spark, folder):
    compaction = CompactHistory(spark, folder)
    compaction.rewrite(records_to_dataframe(spark, [], HISTORY_SCHEMA))
    assert rows(daily_totals(compaction.read())) == []


def test_backfill_inserts_each_new_payment_once(spark, folder):
    history = records_to_dataframe(
        spark, [payment(-86_400, txn_id=1)] * 2, HISTORY_SCHEMA
    )
    messages = [
        message(1, payload(0), txn_id=1),
        message(3, payload(0, valor_pix=30), txn_id=2),
        message(2, payload(0, valor_pix=20), txn_id=2),
        message(4, payload(0)),
    ]
    payments = parse_accepted_payments(
        records_to_dataframe(spark, messages, MESSAGE_SCHEMA)
    )
    backfill = Backfill(spark, folder)
    assert rows(backfill.merge(history, payments)) == [
        (date(2025, 3, 16), 1, 2, 0, 2, 200.0),
        (date(2025, 3, 17), 1, 0, 1, 1, 20.0),
    ]
    rerun_summary = Backfill(spark, folder).merge(history, payments)
    assert rows(rerun_summary, "rows_inserted", "rows_after") == [(0, 1), (0, 2)]
    assert rows(backfill.unidentified.read(), "msg_id") == [(4,)]


def test_dead_letter_replay_is_idempotent(spark, folder):
    # These malformed payloads are synthetic.
    payloads = [payload(0, valor_pix=" 1.5 ")] * 2 + [
        payload(0, valor_pix="1,5"),
        b"\xff",
        None,
    ]
    dead_letters = records_to_dataframe(
        spark, map(message, range(5), payloads), MESSAGE_SCHEMA
    )
    archive = DatePartitionedArchive(spark, f"{folder}/history")
    for _ in range(2):
        replay_dead_letters(dead_letters, archive, f"{folder}/rest")
    assert rows(archive.read(), "msg_id", "valor_pix") == [(0, 1.5), (1, 1.5)]
    unrecovered = BatchTable(spark, f"{folder}/rest", MESSAGE_SCHEMA).latest()
    assert rows(unrecovered) == rows(dead_letters.filter("msg_id >= 2"))


def test_archive_deduplicates_events_with_extreme_dates(spark, folder):
    timestamps = [1_704_067_200_000, -62_135_596_800, 0]
    messages = [
        message(n, payload(0, event_time=ts), txn_id=1)
        for n, ts in enumerate(timestamps)
    ]
    archive = DatePartitionedArchive(spark, folder)
    for _ in range(2):
        archive.add_new(
            parse_accepted_payments(
                records_to_dataframe(spark, messages, MESSAGE_SCHEMA)
            ),
            EVENT_DEDUP_KEYS,
        )
    assert rows(archive.read(), "msg_id") == [(0,), (1,), (2,)]


def test_relabelling_defers_unmatched_verdicts_and_ignores_stale_reports(spark, folder):
    def make_reports_df(*records):
        return records_to_dataframe(spark, records, REPORT_SCHEMA)

    job = Relabelling(spark, folder)
    columns = ("txn_id", "old_label", "is_fraude", "report_id")
    initial_history = records_to_dataframe(
        spark, [payment(0, txn_id=1), payment(0)], HISTORY_SCHEMA
    )
    initial_reports = make_reports_df(
        report(11, 1, 1, 50),
        report(10, 1, 0, 50),
        report(12, 1, 2, 60),
        report(13, 2, 1, 0),
    )
    assert rows(job.merge(initial_history, initial_reports), *columns) == [
        (1, 0, 1, 11),
        (None, 0, 0, None),
    ]
    assert rows(job.waiting(initial_history), "txn_id") == [(2,)]

    updated_history = initial_history.union(
        records_to_dataframe(
            spark, [payment(9, txn_id=2, is_fraude=None)], HISTORY_SCHEMA
        )
    )
    late_reports = make_reports_df(report(99, 1, 0, 40), report(98, None, 1, 0))
    merged = job.merge(updated_history, late_reports)
    assert rows(merged, *columns) == [
        (1, 0, 1, 11),
        (2, None, 1, 13),
        (None, 0, 0, None),
    ]
    assert rows(relabel(merged, verdicts(late_reports))) == rows(merged)


def test_nightly_maintenance_retrains_on_updated_sample_history(spark, data_dir):
    result = training.upkeep_to_retrain(spark, data_dir)
    expected_sql = history_sql.MAINTAINED_HISTORY
    assert_same_rows(result.select(result.columns[:4]), run_sql(expected_sql, data_dir))
    assert result.filter(
        "abs(train_rows - 0.7 * usable_rows) > 3 * sqrt(usable_rows)"
    ).isEmpty()
    ((version, pr_auc),) = set(rows(result, "model_version", "pr_auc"))
    assert (
        version == ModelRegistry(spark, data_dir).latest_version() + 1 and pr_auc >= 0.5
    )
