"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

from fraudlens.operators.counters import with_count_as_of
from fraudlens.operators.skew import lookup_side
from fraudlens.plans import backtests, counters, training
from fraudlens.session import overridden
from fraudlens.sources.catalog import Catalog
from tests.support import assert_same_rows, physical_plan


def count_operators(df, pattern):
    return len(re.findall(rf"^\(\d+\) {pattern}\b", physical_plan(df), re.MULTILINE))


def test_window_counts_read_two_columns_and_shuffle_once(spark, small_data_dir):
    counts = counters.window_counts(spark, small_data_dir)
    assert "ReadSchema: struct<tipo_chave:int,event_time:timestamp>" in physical_plan(
        counts
    )
    assert count_operators(counts, "Exchange") == 1


def test_training_filter_is_pushed_down_to_scan(spark, small_data_dir):
    plan = physical_plan(training.training_set(spark, small_data_dir))
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert (
        "In(is_fraude, [0,1])" in pushed_filters
        and "IsNotNull(hora_transacao)" in pushed_filters
    )


def test_decision_summary_uses_one_scan_and_no_joins(spark, small_data_dir):
    summary = backtests.decision_summary(spark, small_data_dir)
    assert (
        count_operators(summary, "Scan parquet"),
        count_operators(summary, r"\w+Join"),
    ) == (1, 0)
    assert count_operators(summary, "Exchange") == 3


def test_review_queue_applies_partial_limit_before_shuffle(spark, small_data_dir):
    plan = physical_plan(backtests.review_queue(spark, small_data_dir))
    assert "row_number(), 100, Partial" in plan


def test_lookup_table_over_broadcast_limit_uses_shuffle_join(
    spark, small_data_dir, monkeypatch
):
    history = Catalog(spark, small_data_dir).history()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        broadcast = with_count_as_of(history)
        monkeypatch.setattr(f"{lookup_side.__module__}.BROADCAST_LIMIT_BYTES", 100)
        shuffled = with_count_as_of(history)
        assert [
            count_operators(df, "BroadcastExchange") for df in (broadcast, shuffled)
        ] == [1, 0]
        assert_same_rows(shuffled, broadcast)


def test_json_messages_are_repartitioned_only_with_too_few_input_splits(
    spark, data_dir
):
    catalog = Catalog(spark, data_dir)
    assert count_operators(catalog.messages(), "Exchange") == 1
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert count_operators(catalog.messages(), "Exchange") == 0
