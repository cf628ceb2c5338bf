"""Tests that maintenance optimizations for large history tables cut cost without changing results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fraudlens.jobs.history import Backfill, CompactHistory, Relabelling
from fraudlens.ml import examples
from fraudlens.operators.history import find_new_payments, relabel
from fraudlens.operators.membership import may_be_in
from fraudlens.schema import ARCHIVE_SCHEMA, HISTORY_SCHEMA, REPORT_SCHEMA
from fraudlens.session import bulk_settings, overridden, records_to_dataframe
from fraudlens.workspace import staged
from tests.support import payment, physical_plan, report, rows

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


def run_without_broadcasts(df):
    """Collect with automatic broadcast joins disabled; return the rows and shuffled row count."""
    with overridden(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = df.collect()
    stage_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", physical_plan(df)
    )
    return results, sum(map(float, stage_row_counts))


def test_relabel_avoids_shuffling_payments_without_reports(spark):
    history_df = spark.range(20_000).selectExpr(
        "nullif(id, 1) AS txn_id", "0 AS is_fraude"
    )
    reports_df = records_to_dataframe(
        spark, [report(n, n, 1, 0) for n in range(0, 20_000, 50)], REPORT_SCHEMA
    )
    results, shuffled_count = run_without_broadcasts(relabel(history_df, reports_df))
    assert len(results) == len({row.txn_id for row in results}) == 20_000
    assert {row.txn_id for row in results if row.is_fraude} == set(range(0, 20_000, 50))
    assert 800 <= shuffled_count < 2500


def test_backfill_shuffles_few_ids_absent_from_archive(spark):
    history_df = spark.range(20_000).selectExpr("id AS txn_id")
    archive_df = spark.range(19_800, 20_200).selectExpr("id AS txn_id", "id AS msg_id")
    results, shuffled_count = run_without_broadcasts(
        find_new_payments(history_df, archive_df)
    )
    assert sorted(row.txn_id for row in results) == list(range(20_000, 20_200))
    assert 200 <= shuffled_count < 2500


def test_random_split_aggregates_rows_once(spark, monkeypatch):
    plans = []

    def spy_staged(df):
        plans.append(physical_plan(df))
        return staged(df)

    monkeypatch.setattr(examples, "staged", spy_staged)
    assert (
        examples.split_at_random(spark.range(1000).selectExpr("id % 900 AS a")).count()
        == 1000
    )
    assert "".join(plans).count("[count(1)]") == 1


def test_random_split_is_independent_of_duplicates_per_task(spark, monkeypatch):
    df = spark.range(1000).selectExpr("nullif(int(sqrt(2 * id)), 30) AS a")
    expected = rows(examples.split_at_random(df))
    monkeypatch.setattr(examples, "_COPIES_PER_TASK", 10)
    assert rows(examples.split_at_random(df)) == expected


@pytest.mark.parametrize("max_words", [1, 16, 1000])
def test_membership_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(f"{may_be_in.__module__}.MAX_WORDS", max_words)
    known_ids_df = spark.range(-500, 500).selectExpr("nullif(id, 7) AS id")
    int_ids_df = known_ids_df.selectExpr("int(id) AS id")
    assert rows(int_ids_df.filter(~may_be_in(known_ids_df, "id"))) == [(None,)]
    assert int_ids_df.filter(may_be_in(known_ids_df.limit(0), "id")).isEmpty()


def test_default_session_writes_int64_timestamps_and_preserves_config(spark, folder):
    session = spark.newSession()
    session.conf.unset(TIMESTAMP_TYPE_KEY)
    original_conf = session.conf.getAll
    records = [{**payment(1, txn_id=2), "msg_id": 1}, {**payment(2), "msg_id": 2}]
    backfill = Backfill(session, f"{folder}/backfilled")
    backfill.merge(
        records_to_dataframe(session, [payment(0, txn_id=1)], HISTORY_SCHEMA),
        records_to_dataframe(session, records, ARCHIVE_SCHEMA),
    )
    reports_df = records_to_dataframe(session, [report(1, 2, 1, 9)], REPORT_SCHEMA)
    labelled_df = Relabelling(session, f"{folder}/relabelled").merge(
        backfill.merged.read(), reports_df
    )
    compact_history = CompactHistory(session, f"{folder}/compact")
    compact_history.rewrite(labelled_df)
    assert rows(compact_history.read(), "txn_id", "is_fraude") == [(1, 0), (2, 1)]
    schemas = (
        pq.read_metadata(path).schema for path in Path(folder).rglob("*.parquet")
    )
    timestamp_columns = [
        column for schema in schemas for column in schema if column.name == "event_time"
    ]
    assert {column.physical_type for column in timestamp_columns} == {"INT64"}
    assert session.conf.getAll == original_conf


def test_bulk_settings_do_not_override_explicit_session_config(spark):
    with overridden(spark, {TIMESTAMP_TYPE_KEY: "INT96"}):
        with bulk_settings(spark):
            assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "INT96"
        assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "INT96"


def test_bulk_writes_dictionary_encode_only_low_cardinality_columns(spark, folder):
    records = [payment(0, txn_id=1, account_id=2, pay_key="k")] * 500
    CompactHistory(spark, folder).rewrite(
        records_to_dataframe(spark, records, HISTORY_SCHEMA)
    )
    (path,) = Path(folder).rglob("*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    dictionary_columns = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert dictionary_columns == {
        "hora_transacao",
        "score_conta_origem",
        "tipo_chave",
        "is_fraude",
    }
