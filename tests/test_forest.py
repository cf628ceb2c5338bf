"""Tests for scoring with stored forests and evaluating the scores."""

import math
import random
from statistics import fmean

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, desc, rand

from fraudlens.config import ForestParams
from fraudlens.errors import NoModelError
from fraudlens.ml.forest import MAX_CELLS, NODE_SCHEMA, Forest
from fraudlens.ml.inspection import (
    area_by_version,
    with_feature_contributions,
    permutation_importance,
    find_prediction_flips,
)
from fraudlens.ml.metrics import (
    compute_calibration,
    downsample_curve,
    compute_pr_auc,
    compute_pr_curve,
    pr_auc,
)
from fraudlens.ml.registry import ModelRegistry, create_run_record
from fraudlens.plans import evaluation
from fraudlens.schema import FEATURES, HISTORY_SCHEMA
from fraudlens.session import records_to_dataframe
from tests.support import with_read_counter, payment, rows, stump_model, stump_nodes


def random_trees(rng, count, depth):
    """Generate random trees over the first three features, with unordered node numbers."""
    nodes = {}

    def build_subtree(tree_no, node_no, level):
        is_split = level < depth and rng.random() < 0.85
        children = [rng.randrange(1, 10**9) for _ in range(2)] if is_split else [-1, -1]
        feature_no = rng.randrange(3) if is_split else -1
        class_counts = rng.randrange(5), rng.randrange(1, 5)
        values = (
            tree_no,
            node_no,
            feature_no,
            rng.randrange(-6, 7) / 2,
            *children,
            *class_counts,
        )
        nodes[tree_no, node_no] = dict(zip(NODE_SCHEMA.names, values))
        for child in children if is_split else []:
            build_subtree(tree_no, child, level + 1)

    for i in range(count):
        build_subtree(i * 3, 0, 0)
    return nodes


def reference_score(nodes, row):
    tree_scores = []
    for tree_no in sorted({tree_no for tree_no, _ in nodes}):
        node = nodes[tree_no, 0]
        while node["feature_no"] >= 0:
            goes_left = row[FEATURES[node["feature_no"]]] <= node["threshold"]
            node = nodes[tree_no, node["left_no" if goes_left else "right_no"]]
        tree_scores.append(node["n_fraud"] / (node["n_legit"] + node["n_fraud"]))
    return fmean(tree_scores)


@pytest.fixture(scope="module")
def nodes():
    return random_trees(random.Random(4), count=7, depth=5)


@pytest.fixture(scope="module")
def forest(spark, nodes):
    return Forest.from_nodes(
        records_to_dataframe(spark, reversed(nodes.values()), NODE_SCHEMA)
    )


@pytest.fixture(scope="module")
def payments():
    rng = random.Random(6)
    return [
        payment(
            0,
            txn_id=txn_id,
            valor_pix=rng.choice([rng.randrange(-14, 15) / 4] * 8 + [1e300, -0.0]),
            is_fraude=rng.randrange(2),
            **{name: rng.randrange(-4, 5) for name in FEATURES[1:]},
        )
        for txn_id in range(80)
    ]


def make_scored_df(spark, scores_and_labels):
    return spark.createDataFrame(scores_and_labels, "score DOUBLE, is_fraude INT")


@pytest.mark.parametrize("max_cells", [MAX_CELLS, 0], ids=["looked_up", "walked"])
def test_scores_match_reference_tree_traversal(
    spark, nodes, forest, payments, max_cells
):
    incomplete_row = payment(0, txn_id=len(payments), hora_transacao=None)
    df = records_to_dataframe(spark, [*payments, incomplete_row], HISTORY_SCHEMA)
    actual = rows(forest.apply(df, max_cells=max_cells), "txn_id", "score")
    expected = [reference_score(nodes, row) for row in payments]
    assert [score for _, score in actual] == pytest.approx([*expected, None], abs=1e-12)


@pytest.mark.parametrize("max_cells", [MAX_CELLS, 0], ids=["looked_up", "walked"])
def test_lookup_and_traversal_agree_on_non_finite_values(
    spark, nodes, forest, max_cells
):
    records = [
        payment(0, txn_id=n, valor_pix=v)
        for n, v in enumerate([math.nan, math.inf, -math.inf])
    ]
    df = records_to_dataframe(spark, records, HISTORY_SCHEMA)
    actual = rows(forest.apply(df, max_cells=max_cells), "txn_id", "score")
    assert [score for _, score in actual] == pytest.approx(
        [reference_score(nodes, row) for row in records]
    )


def test_only_split_feature_contributes_to_score(spark):
    df = records_to_dataframe(
        spark, [payment(0, valor_pix=v) for v in (1.0, 2.0)], HISTORY_SCHEMA
    )
    output_cols = {"valor_pix": "from_amount", "tipo_chave": "from_key_type"}
    low, high = rows(
        with_feature_contributions(df, stump_model(spark, 1).forest, output_cols).drop(
            *df.columns
        )
    )
    assert (*low, *high) == pytest.approx((0.1, 0.5, -0.4, 0, 0.9, 0.5, 0.4, 0))


def test_all_model_versions_are_evaluated_in_one_scan(spark, folder):
    registry = ModelRegistry(spark, folder)
    for threshold in range(5):
        registry.register(
            create_run_record(ForestParams(1, 1), "test"), stump_nodes(spark, threshold)
        )
    records = [
        payment(0, valor_pix=float(n), is_fraude=int(n > 2)) for n in (1, 2, 3, 4)
    ]
    df, rows_read = with_read_counter(
        records_to_dataframe(spark, records, HISTORY_SCHEMA)
    )
    aucs = [row[-1] for row in rows(area_by_version(df, registry))]
    assert aucs == pytest.approx(
        [1 / 2, 2 / 3, 1, 7 / 8, 1 / 2]
    ) and rows_read.value == len(records)


def test_empty_forest_raises_no_model_error(spark):
    with pytest.raises(NoModelError):
        Forest.from_nodes(records_to_dataframe(spark, [], NODE_SCHEMA))


def test_permutation_importance_is_error_increase_over_all_pairs(
    spark, nodes, forest, payments
):
    def compute_mse(records):
        return fmean(
            (reference_score(nodes, row) - row["is_fraude"]) ** 2 for row in records
        )

    importance_df = permutation_importance(
        records_to_dataframe(spark, payments, HISTORY_SCHEMA), forest
    )
    by_feature = {name: values for name, *values in rows(importance_df)}
    base_mse = compute_mse(payments)
    for name in FEATURES:
        permuted_mse = compute_mse(
            {**row, name: other[name]} for row in payments for other in payments
        )
        assert by_feature[name] == pytest.approx(
            [len(payments), base_mse, permuted_mse, permuted_mse - base_mse]
        )
    assert len({values[1] for values in by_feature.values()}) == 1
    assert by_feature["tipo_chave"][-1] == 0
    assert not rows(
        permutation_importance(records_to_dataframe(spark, [], HISTORY_SCHEMA), forest)
    )


def test_predictions_flip_between_model_thresholds(spark):
    df = records_to_dataframe(
        spark, [payment(0, valor_pix=v) for v in (1.0, 2.0, 3.0)], HISTORY_SCHEMA
    )
    strict = stump_model(spark, 1).forest
    lenient = stump_model(spark, 2).forest
    columns = ("valor_pix", "change")
    assert rows(find_prediction_flips(df, strict, lenient), *columns) == [
        (2.0, "newly_approved")
    ]
    assert rows(find_prediction_flips(df, lenient, strict), *columns) == [
        (2.0, "newly_blocked")
    ]
    assert not rows(find_prediction_flips(df, lenient, lenient))


def test_pr_auc_uses_trapezoidal_rule_and_groups_tied_scores(spark):
    scores_and_labels = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.2, 1), (0.1, 0)]
    assert pr_auc(make_scored_df(spark, scores_and_labels)) == pytest.approx(49 / 90)
    assert (
        pr_auc(make_scored_df(spark, [(0.9, 0)]))
        == pr_auc(make_scored_df(spark, []))
        == 0
    )


def test_exact_and_downsampled_pr_auc_match_mllib(spark):
    df = spark.range(50_000).selectExpr(
        "if(id % 3 = 0, 0.25D, round(rand(1), 5)) AS score"
    )
    df = df.withColumn("is_fraude", (rand(2) < col("score") ** 3).cast("int"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score",
        labelCol="is_fraude",
        metricName="areaUnderPR",
        numBins=0,
    )
    exact_auc = evaluator.evaluate(df)
    downsampled_df = downsample_curve(compute_pr_curve(df))
    assert pr_auc(df) == pytest.approx(exact_auc, abs=1e-9)
    assert 500 <= downsampled_df.count() <= 1002
    assert compute_pr_auc(downsampled_df).first().pr_auc == pytest.approx(
        exact_auc, abs=0.002
    )


def test_binned_pr_auc_of_latest_model_is_close_to_exact(spark, small_data_dir):
    binned = evaluation.pr_auc_binned(spark, small_data_dir).first()
    versions_df = evaluation.pr_auc_by_version(spark, small_data_dir)
    exact = (
        versions_df.filter("model_name = 'fraud_prod'")
        .sort(desc("model_version"))
        .first()
    )
    assert binned[:3] == (exact.model_version, exact.usable_rows, exact.frauds)
    assert binned.pr_auc == pytest.approx(exact.pr_auc, abs=0.01)


def test_score_of_one_falls_in_top_calibration_bin(spark):
    calibration_df = compute_calibration(
        make_scored_df(spark, [(0.0, 0), (0.95, 0), (1.0, 1)])
    )
    assert rows(calibration_df, "band", "payments", "fraud_rate") == [
        (0, 1, 0.0),
        (9, 2, 0.5),
    ]
