"""Tests for the CLI commands run by a scheduler."""

from datetime import timedelta

import pytest

from fraudlens.cli import main
from fraudlens.ml.registry import ModelRegistry
from fraudlens.operators.messages import (
    parse_accepted_payments,
    parse_messages,
    filter_rejected,
)
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.plans import history_sql, ingest_sql
from fraudlens.sources.catalog import Catalog
from tests.support import assert_same_rows, rows, run_sql


def test_cli_runs_pipeline_end_to_end(spark, small_data_dir, folder, capsys):
    catalog = Catalog(spark, small_data_dir)
    history_path = f"{folder}/ingest/history"
    registry_args = ["--registry", f"{folder}/registry"]
    ingest_args = [
        "ingest",
        "--topic",
        catalog.path("topic_messages"),
        "--out",
        f"{folder}/ingest",
    ]
    retrain_args = [
        "retrain",
        "--history",
        history_path,
        *registry_args,
        "--trees",
        "3",
        "--depth",
        "3",
    ]
    score_args = [
        "score",
        "--requests",
        catalog.path("api_requests"),
        *registry_args,
        "--drain",
    ]
    score_args += [
        "--counter-store",
        f"{folder}/ingest/counters",
        "--out",
        f"{folder}/scoring",
    ]

    assert main(retrain_args) == main(score_args) == 1
    errors = capsys.readouterr().err
    assert (
        "cannot read the payment history" in errors
        and "no version of fraud_prod" in errors
    )

    assert main([*ingest_args, "--from-start", "--drain"]) == 0
    assert (
        main(retrain_args)
        == main([*retrain_args, "--reports", catalog.path("fraud_reports")])
        == 0
    )
    relabelled_run, baseline_run = ModelRegistry(spark, registry_args[1]).newest_runs(2)
    assert relabelled_run.usable_rows > baseline_run.usable_rows

    assert main(score_args) == 0
    decisions_df = spark.read.parquet(f"{folder}/scoring/decisions").where(
        "model_version = 2"
    )
    assert decisions_df.count() == parse_valid_requests(catalog.requests()).count()

    assert (
        main(["compact", "--history", history_path, "--out", f"{folder}/compact"]) == 0
    )
    compacted_df = spark.read.parquet(capsys.readouterr().out.splitlines()[-1])
    assert rows(compacted_df, "msg_id") == rows(
        parse_accepted_payments(catalog.messages()), "msg_id"
    )


def test_maintenance_command_output_matches_reference_sql(
    spark, small_data_dir, folder, capsys
):
    catalog = Catalog(spark, small_data_dir)
    history_args = ["--history", catalog.path("payment_history")]
    dump_path = catalog.path("topic_messages")

    def run_and_read(command, *args, table=""):
        assert main([command, *args, "--out", f"{folder}/{command}"]) == 0
        return spark.read.parquet(f"{folder}/{command}/{table}")

    merged_df = run_and_read(
        "backfill", *history_args, "--dump", dump_path, table="history"
    )
    backfill_stats = run_sql(history_sql.BACKFILL_EFFECT, small_data_dir)
    assert merged_df.count() == sum(backfill_stats["rows_after"].to_pylist())

    run_and_read(
        "relabel",
        *history_args,
        "--reports",
        catalog.path("fraud_reports"),
        table="history",
    )
    relabelled_df = spark.read.parquet(capsys.readouterr().out.splitlines()[-1])
    expected = run_sql(history_sql.RELABELLED_HISTORY, small_data_dir)
    assert_same_rows(relabelled_df.select(*expected.column_names), expected)

    filter_rejected(parse_messages(catalog.messages())).write.parquet(f"{folder}/dead")
    recovered_df = run_and_read(
        "recover", "--dead-letters", f"{folder}/dead", table="history"
    )
    expected = run_sql(ingest_sql.RECOVERED_PAYMENTS, small_data_dir)
    assert_same_rows(recovered_df.select(*expected.column_names), expected)

    max_event_time = max(rows(catalog.history(), "event_time"))[0]
    as_of = (max_event_time + timedelta(seconds=30)).isoformat()
    assert not run_and_read(
        "restore-counters", *history_args, "--clock", as_of
    ).isEmpty()


def test_maintenance_commands_can_be_chained(spark, small_data_dir, folder, capsys):
    catalog = Catalog(spark, small_data_dir)
    history_path = catalog.path("payment_history")
    for command, *args in (
        ["backfill", "--dump", catalog.path("topic_messages")],
        ["relabel", "--reports", catalog.path("fraud_reports")],
        ["compact"],
    ):
        assert (
            main(
                [
                    command,
                    "--history",
                    history_path,
                    *args,
                    "--out",
                    f"{folder}/{command}",
                ]
            )
            == 0
        )
        history_path = capsys.readouterr().out.splitlines()[-1]
    assert (
        main(
            ["retrain", "--history", history_path, "--registry", folder, "--trees", "1"]
        )
        == 0
    )
    expected = run_sql(history_sql.MAINTAINED_HISTORY, small_data_dir).to_pandas()
    assert spark.read.parquet(history_path).count() == expected.row_count.sum()
    assert (
        ModelRegistry(spark, folder).load().run.usable_rows
        == expected.usable_rows.sum()
    )


def test_maintenance_rerun_adds_model_version_without_duplicates(
    spark, small_data_dir, folder
):
    table_path = Catalog(spark, small_data_dir).path
    args = [
        "upkeep",
        "--history",
        table_path("payment_history"),
        "--dump",
        table_path("topic_messages"),
    ]
    args += [
        "--reports",
        table_path("fraud_reports"),
        "--registry",
        folder,
        "--out",
        folder,
    ]
    for _ in range(2):
        assert (
            main([*args, "--trees", "1", "--depth", "2", "--max-fit-rows", "500"]) == 0
        )
    usable_count = (
        run_sql(history_sql.MAINTAINED_HISTORY, small_data_dir)
        .to_pandas()
        .usable_rows.sum()
    )
    runs_df = ModelRegistry(spark, folder).runs()
    assert rows(runs_df, "model_version", "usable_rows") == [
        (1, usable_count),
        (2, usable_count),
    ]


def test_cli_lists_queries_and_writes_results(spark, small_data_dir, folder, capsys):
    assert main(["list"]) == 0
    assert "\nwindow_counts: Count archived payments" in capsys.readouterr().out
    assert (
        main(
            ["query", "window_counts", "--data", small_data_dir, "--out", f"{folder}/w"]
        )
        == 0
    )
    total = spark.read.parquet(f"{folder}/w").groupBy().sum("payments").first()[0]
    assert total == Catalog(spark, small_data_dir).history().count()


def test_query_accepts_only_listed_timestamp_parameters(
    spark, small_data_dir, folder, capsys
):
    main(["list"])
    assert "\nfeature_snapshot_export [clock]: " in capsys.readouterr().out
    args = [
        "query",
        "feature_snapshot_export",
        "--data",
        small_data_dir,
        "--out",
        f"{folder}/s",
    ]
    with pytest.raises(SystemExit):
        main([*args, "--moment", "test_from=1900-01-01"])
    assert main([*args, "--moment", "clock=1900-01-01"]) == 0
    assert spark.read.parquet(f"{folder}/s").isEmpty()
