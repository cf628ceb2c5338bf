"""Tests for model training, registration and comparison."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from fraudlens.config import ForestParams
from fraudlens.errors import NoModelError, NoTrainingDataError
from fraudlens.jobs.retraining import (
    retrain,
    retrain_sequentially,
    retrain_unless_worse,
)
from fraudlens.ml import experiments
from fraudlens.ml.examples import TEST, TRAIN, filter_split, split_examples, usable
from fraudlens.ml.metrics import pr_auc
from fraudlens.ml.registry import ModelRegistry, create_run_record
from fraudlens.ml.training import fit_forest, fit_logistic
from fraudlens.plans import training
from fraudlens.schema import FEATURES, HISTORY_SCHEMA
from fraudlens.session import records_to_dataframe
from fraudlens.sources.catalog import Catalog
from fraudlens.workspace import cut_lineage
from tests.support import at, with_read_counter, payment, rows, stump_nodes

SMALL_FOREST_PARAMS = ForestParams(num_trees=4, max_depth=3)
EDGE_CASE_PAYMENTS = [
    payment(0, valor_pix=math.nan),
    payment(0, valor_pix=math.inf),
    payment(0, hora_transacao=None),
    payment(0, is_fraude=2),
    payment(0, is_fraude=None),
]


@pytest.fixture(scope="module")
def payments():
    """Generate one payment per second; large amounts from low-score payers are mostly fraud."""
    rng, records = random.Random(8), []
    for second in range(1500):
        amount = rng.uniform(-10, 1000)
        account_score = rng.randrange(100)
        is_fraud = (amount > 600 and account_score < 50) != (rng.random() < 0.02)
        fields = {
            "valor_pix": amount,
            "score_conta_origem": account_score,
            "is_fraude": int(is_fraud),
        }
        records.append(payment(second, hora_transacao=rng.randrange(24), **fields))
    return records


@pytest.fixture(scope="module")
def history(spark, payments):
    return records_to_dataframe(spark, payments + EDGE_CASE_PAYMENTS, HISTORY_SCHEMA)


def max_score_diff(scored_df):
    return scored_df.agg(F.max(F.abs(col("score") - col("other")))).first()[0]


def test_stored_forest_scores_match_weighted_mllib_model(history):
    weighted_df = usable(history).withColumn("share", col("is_fraude") * 2.5 + 0.3)
    model = fit_forest(weighted_df, SMALL_FOREST_PARAMS, weight="share")
    assert (
        max_score_diff(model.forest.apply(model.apply_pipeline(weighted_df, "other")))
        < 1e-12
    )


def test_forest_exceeding_lookup_limit_scores_each_occupied_cell_once(
    history, monkeypatch
):
    model = fit_forest(usable(history), SMALL_FOREST_PARAMS)
    original_transform = PipelineModel.transform
    row_counts = []
    expected_df = model.apply_pipeline(usable(history), "other")

    def spy_transform(pipeline, df):
        row_counts.append(df.count())
        return original_transform(pipeline, df)

    monkeypatch.setattr(PipelineModel, "transform", spy_transform)
    monkeypatch.setattr("fraudlens.ml.training.MAX_CELLS", 0)
    scored_df = model.apply(expected_df)
    assert scored_df.columns == [*expected_df.columns, "score"]
    assert (scored_df.filter("score = other").count(), scored_df.count()) == (
        1500,
        1500,
    )
    assert 0 < sum(row_counts) <= model.forest.cells < 1500


def test_fit_is_independent_of_input_partitioning(history):
    examples_df = usable(history)
    forest_a, forest_b = (
        fit_forest(df, SMALL_FOREST_PARAMS).forest
        for df in (examples_df, examples_df.repartition(5))
    )
    assert max_score_diff(forest_a.apply(forest_b.apply(examples_df, "other"))) == 0


@pytest.mark.parametrize("bound, fitted_rows", [(300, 300), (5000, 1500)])
def test_fit_downsamples_to_max_fit_rows(history, bound, fitted_rows):
    # The root node counts the tree's bootstrap sample, which is about the size of the training set.
    model = fit_forest(
        usable(history), replace(SMALL_FOREST_PARAMS, num_trees=1, max_fit_rows=bound)
    )
    root = model.nodes.filter("node_no = 0").first()
    assert root.n_legit + root.n_fraud == pytest.approx(
        fitted_rows, abs=3 * fitted_rows**0.5
    )


def test_large_fit_uses_all_rows_in_balanced_partitions_for_any_input_layout(
    spark, monkeypatch
):
    original_fit = RandomForestClassifier.fit
    fit_calls = []

    def spy_fit(classifier, df):
        partition_sizes = dict(rows(df.groupBy(spark_partition_id()).count())).values()
        is_balanced = max(partition_sizes) < 1.1 * min(partition_sizes)
        fit_calls.append(
            (
                len(partition_sizes),
                sum(partition_sizes),
                is_balanced,
                classifier.getCacheNodeIds(),
            )
        )
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    skewed_df = spark.range(450_000).selectExpr("if(id < 150000, 0, id) AS id")
    examples_df = skewed_df.selectExpr(
        "id / 100 AS valor_pix",
        "int(id % 24) AS hora_transacao",
        "int(id % 101) AS score_conta_origem",
        "int(id % 5) AS tipo_chave",
        "int(id > 400000 AND id % 101 < 50) AS is_fraude",
    )
    nodes_a, nodes_b = (
        fit_forest(df, SMALL_FOREST_PARAMS).nodes
        for df in (examples_df, examples_df.repartition(5))
    )
    assert fit_calls == [(24, 450_000, True, False)] * 2
    assert rows(nodes_a) == rows(nodes_b)


def test_retrain_reads_history_once_and_evaluates_on_full_test_split(
    spark, history, folder
):
    instrumented_df, read_counter = with_read_counter(history)
    run = retrain(
        instrumented_df,
        ModelRegistry(spark, folder),
        replace(SMALL_FOREST_PARAMS, max_fit_rows=200),
    ).first()
    assert read_counter.value == history.count()
    assert (
        run.train_rows
        == filter_split(split_examples(history), TRAIN).count()
        == 1500 - run.test_rows
    )


def test_each_retrain_adds_version_and_keeps_earlier_versions_loadable(
    spark, history, folder
):
    registry = ModelRegistry(spark, folder)
    snapshots = [history.filter(col("event_time") < at(1000)), history]
    results = rows(retrain_sequentially(snapshots, registry, SMALL_FOREST_PARAMS))
    assert [row[:4] for row in results] == [(1, 1000, False, 0), (2, 1500, True, 0)]
    assert min(auc for *_, auc in results) > 0.7
    first_run = registry.load(version=1).run
    assert first_run.train_rows + first_run.test_rows == 1000
    assembler, forest = PipelineModel.load(
        registry.pipeline_path(first_run.run_id)
    ).stages
    assert (tuple(assembler.getInputCols()), forest.getNumTrees) == (FEATURES, 4)


def test_clearly_worse_model_is_logged_but_not_promoted(spark, history, folder):
    registry = ModelRegistry(spark, folder)
    stump_params = ForestParams(num_trees=1, max_depth=1)
    first_run, worse_run, equal_run = (
        retrain_unless_worse(history, registry, params).first()
        for params in (SMALL_FOREST_PARAMS, stump_params, SMALL_FOREST_PARAMS)
    )
    assert (first_run.serving_version, first_run.promoted, first_run.model_version) == (
        None,
        True,
        1,
    )
    assert (worse_run.serving_version, worse_run.promoted, worse_run.model_version) == (
        1,
        False,
        None,
    )
    assert (equal_run.serving_version, equal_run.promoted, equal_run.model_version) == (
        1,
        True,
        2,
    )
    assert (
        worse_run.pr_auc
        < 0.7
        < worse_run.serving_pr_auc
        == pytest.approx(first_run.pr_auc)
    )
    assert rows(registry.runs(), "model_version", "num_trees") == [
        (1, 4),
        (2, 4),
        (None, 1),
    ]


def test_partially_saved_model_is_never_served(spark, folder, monkeypatch):
    def fail_log(*_):
        raise OSError("storage went away")

    registry = ModelRegistry(spark, folder)
    with pytest.raises(NoModelError, match="no version"):
        registry.load()
    registry.register(
        create_run_record(SMALL_FOREST_PARAMS, "test"), stump_nodes(spark, 1)
    )
    registry.register(
        create_run_record(SMALL_FOREST_PARAMS, "test", "other_name"),
        stump_nodes(spark, 2),
    )
    registry.log(create_run_record(SMALL_FOREST_PARAMS, "unregistered"))
    monkeypatch.setattr(registry, "log", fail_log)
    with pytest.raises(OSError):
        registry.register(
            create_run_record(SMALL_FOREST_PARAMS, "test"), stump_nodes(spark, 3)
        )
    serving_model = registry.load()
    assert (serving_model.version, *serving_model.forest.edges["valor_pix"]) == (1, 1.0)
    with pytest.raises(NoModelError, match="version 2"):
        registry.load(version=2)


def test_retrain_raises_without_usable_rows(spark, folder):
    registry = ModelRegistry(spark, folder)
    with pytest.raises(NoTrainingDataError, match="no usable payment"):
        retrain(
            records_to_dataframe(spark, EDGE_CASE_PAYMENTS, HISTORY_SCHEMA), registry
        )
    assert registry.runs().isEmpty()


def test_grid_search_logs_all_candidates_and_selects_highest_pr_auc(
    spark, history, folder
):
    registry = ModelRegistry(spark, folder)
    results = experiments.grid_search(
        history, registry, (2, 6), (1, 5), folds=2
    ).collect()
    assert all(row.min_pr_auc <= row.mean_pr_auc <= row.max_pr_auc for row in results)
    assert [row for row in results if row.best] == [
        max(results, key=lambda row: row.mean_pr_auc)
    ]
    assert [(row.max_depth, row.usable_rows) for row in results if row.best] == [
        (5, 1500)
    ]
    logged_runs = rows(
        registry.runs(), "num_trees", "max_depth", "pr_auc", "model_version"
    )
    assert logged_runs == [
        (row.num_trees, row.max_depth, row.mean_pr_auc, None) for row in results
    ]


def test_grid_search_materializes_each_fold_once(spark, history, folder, monkeypatch):
    materialized_folds = []

    def spy_cut_lineage(df):
        materialized_folds.append(materialized_df := cut_lineage(df))
        return materialized_df

    monkeypatch.setattr("fraudlens.ml.training.cut_lineage", spy_cut_lineage)
    experiments.grid_search(
        history, ModelRegistry(spark, folder), (1, 2), (1,), folds=2
    )
    assert (
        len(materialized_folds) == 2
        and sum(df.count() for df in materialized_folds) == 1500
    )


def test_backtest_does_not_leak_future_labels(history):
    label = col("is_fraude")
    flipped_label = when(col("event_time") >= at(500), 1 - label).otherwise(label)
    cutoffs = [at(0), at(500), at(1500)]
    result_df = experiments.run_walk_forward_backtest(
        history.withColumn("is_fraude", flipped_label),
        cutoffs,
        params=SMALL_FOREST_PARAMS,
    )
    first_fold, middle_fold, last_fold = rows(
        result_df, "train_rows", "test_rows", "test_frauds", "pr_auc"
    )
    assert (first_fold[0], first_fold[3], last_fold[1], last_fold[3]) == (
        0,
        None,
        0,
        None,
    )
    assert middle_fold[:2] == (500, 1000)
    assert middle_fold[3] < middle_fold[2] / middle_fold[1]


def test_velocity_forest_detects_fraud_from_distinct_key_count_alone(spark):
    records = [payment(5), *EDGE_CASE_PAYMENTS]
    for account in range(200):
        for step in range(4):
            key = step if account % 5 == 0 else 0
            fields = {
                "account_id": account,
                "pay_key": str(key),
                "is_fraude": int(key > 0),
            }
            records.append(payment(account * 10 + step, **fields))
    history_df = records_to_dataframe(spark, records, HISTORY_SCHEMA)
    scored_df = experiments.compare_with_velocity(
        history_df, at(1500), SMALL_FOREST_PARAMS
    )
    assert rows(scored_df.filter(col("event_time") == at(5)), "distinct_keys") == [(0,)]
    base_pr_auc, velocity_pr_auc = (
        pr_auc(filter_split(scored_df, TEST).withColumnRenamed(score_col, "score"))
        for score_col in ("base_score", "velocity_score")
    )
    assert (base_pr_auc, velocity_pr_auc) == pytest.approx((0.15, 1.0))


def test_logistic_coefficients_match_newtons_method(history, payments):
    features = np.array([[row[name] for name in FEATURES] for row in payments])
    features[:, 0] = np.log1p(np.maximum(features[:, 0], 0))
    stddev = features.std(axis=0, ddof=1)
    scaled_features = (features - features.mean(axis=0)) / np.where(
        stddev > 0, stddev, 1
    )
    design_matrix = np.column_stack([scaled_features, np.ones(len(payments))])
    labels = np.array([row["is_fraude"] for row in payments])
    weights = np.zeros(5)
    l2_penalty = np.diag([0.01] * 4 + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - labels) / len(labels) + l2_penalty @ weights
        )
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(
            labels
        ) + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)
    expected = dict(zip([*FEATURES, "intercept"], weights))
    assert fit_logistic(usable(history)) == pytest.approx(expected, abs=1e-6)
    assert fit_logistic(usable(history).filter("is_fraude = 0")) == {}


def test_nightly_retrain_registers_next_version_and_meets_min_pr_auc(spark, data_dir):
    run = training.nightly_retrain(spark, data_dir).first()
    assert run[:4] == (
        "fraud_prod",
        ModelRegistry(spark, data_dir).load().version + 1,
        50,
        10,
    )
    assert (
        run.usable_rows
        == training.training_row_count(spark, data_dir).first().usable_rows
    )
    assert abs(run.train_rows - 0.7 * run.usable_rows) <= 3 * math.sqrt(run.usable_rows)
    assert run.pr_auc >= 0.5


def test_forest_scores_all_usable_rows_and_meets_min_test_pr_auc(spark, data_dir):
    scored_df = training.train_forest(spark, data_dir)
    assert (
        scored_df.count()
        == training.training_row_count(spark, data_dir).first().usable_rows
    )
    assert scored_df.filter(
        "prediction != int(score > 0.5) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert pr_auc(filter_split(scored_df, TEST)) >= 0.5


@pytest.mark.parametrize("tables, recall", [("data_dir", 0.5), ("large_data_dir", 0.7)])
def test_class_weighted_forest_meets_min_recall_and_precision(
    spark, request, tables, recall
):
    test_df = filter_split(
        training.train_balanced_forest(spark, request.getfixturevalue(tables)), TEST
    )
    true_positives, predicted_positives, actual_positives = test_df.selectExpr(
        "sum(prediction * is_fraude)", "sum(prediction)", "sum(is_fraude)"
    ).first()
    assert (
        true_positives / actual_positives >= recall
        and true_positives / predicted_positives >= 0.2
    )


def test_grid_search_fits_every_candidate_on_every_fold(spark, data_dir, monkeypatch):
    fit_calls, logged_runs = [], []

    def spy_fit(df, params):
        fit_calls.append((params.num_trees, params.max_depth))
        return fit_forest(df, params)

    monkeypatch.setattr(experiments, "fit_forest", spy_fit)
    monkeypatch.setattr(ModelRegistry, "log", lambda _, *runs: logged_runs.extend(runs))
    results = training.forest_grid_search(spark, data_dir).collect()
    param_grid = [(20, 5), (20, 10), (50, 5), (50, 10)]
    assert (
        sorted(fit_calls) == sorted(param_grid * 3)
        and [row[:2] for row in results] == param_grid
    )
    assert [run["pr_auc"] for run in logged_runs] == [
        row.mean_pr_auc for row in results
    ]
    (best_pr_auc,) = (row.mean_pr_auc for row in results if row.best)
    assert best_pr_auc == max(row.mean_pr_auc for row in results) >= 0.5


def test_model_rollover_registers_two_loadable_versions(spark, small_data_dir):
    examples_df = usable(Catalog(spark, small_data_dir).history())
    first_run_rows = examples_df.filter(
        col("event_time") < training.FIRST_NIGHT
    ).count()
    results = rows(training.model_rollover(spark, small_data_dir).drop("pr_auc"))
    assert results == [(1, first_run_rows, False, 0), (2, examples_df.count(), True, 0)]


def test_gated_retrain_compares_candidate_with_serving_model(spark, small_data_dir):
    serving_model = ModelRegistry(spark, small_data_dir).load()
    test_df = filter_split(
        split_examples(Catalog(spark, small_data_dir).history()), TEST
    )
    run = training.gated_retrain(spark, small_data_dir).first()
    assert run.serving_pr_auc == pytest.approx(pr_auc(serving_model.apply(test_df)))
    assert run.promoted == (run.pr_auc >= run.serving_pr_auc - 0.01)
    assert run.model_version == (serving_model.version + 1 if run.promoted else None)


def test_walk_forward_backtest_uses_expanding_training_window(spark, small_data_dir):
    folds = sorted(training.walk_forward_backtest(spark, small_data_dir).collect())
    examples_df = usable(Catalog(spark, small_data_dir).history())
    expected_train_rows = examples_df.filter(
        col("event_time") < training.BACKTEST_NIGHTS[0]
    ).count()
    assert len(folds) == 3
    for fold in folds:
        assert (
            fold.train_rows == expected_train_rows
            and fold.test_frauds / fold.test_rows < fold.pr_auc <= 1
        )
        expected_train_rows += fold.test_rows


def test_logistic_baseline_associates_fraud_with_high_amount_and_low_account_score(
    spark, small_data_dir
):
    weights = dict(rows(training.logistic_baseline(spark, small_data_dir)))
    assert set(weights) == {*FEATURES, "intercept"}
    assert (
        weights["valor_pix"]
        > 0
        > max(weights["score_conta_origem"], weights["intercept"])
    )


def test_velocity_feature_improves_pr_auc_on_large_dataset(spark, large_data_dir):
    test_df = filter_split(training.train_with_velocity(spark, large_data_dir), TEST)
    base_pr_auc, velocity_pr_auc = (
        pr_auc(test_df.withColumnRenamed(score_col, "score"))
        for score_col in ("base_score", "velocity_score")
    )
    assert velocity_pr_auc > base_pr_auc >= 0.45
