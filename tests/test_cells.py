"""Tests for fitting forests on aggregated counts of binned rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit

from fraudlens.config import ForestParams
from fraudlens.jobs.upkeep import run_maintenance
from fraudlens.ml.cells import compute_split_points
from fraudlens.ml.registry import ModelRegistry
from fraudlens.ml.training import fit_forest, prepare_fit
from fraudlens.schema import ARCHIVE_SCHEMA, FEATURES, HISTORY_SCHEMA, REPORT_SCHEMA
from fraudlens.session import records_to_dataframe
from tests.support import at, payment, rows

AGGREGATED_FOREST_PARAMS = ForestParams(num_trees=3, max_depth=4, max_single_rows=0)


def examples(spark, num_rows):
    """Generate payments labelled as fraud when the payer score is low and the hour is late."""
    return spark.range(num_rows).selectExpr(
        "id % 3200 / 4 - 100 AS valor_pix",
        "int(id % 23) AS hora_transacao",
        "int(id % 7 * 10) AS score_conta_origem",
        "1 AS tipo_chave",
        "int(id % 23 > 17 AND id % 7 < 3) AS is_fraude",
    )


def test_large_fit_uses_all_rows_as_aggregated_counts(spark):
    params = ForestParams(num_trees=2, max_depth=2)
    prepared = prepare_fit(examples(spark, 6_000_000), params)
    assert prepared.rows.count() == 32 * 23 * 7
    roots = fit_forest(prepared, params).nodes.filter("node_no = 0").collect()
    sample_sizes = [root.n_legit + root.n_fraud for root in roots]
    assert sample_sizes == pytest.approx([6_000_000] * 2, abs=4 * 6_000_000**0.5)


def test_bins_are_equal_frequency_and_skew_does_not_reduce_bin_count(spark):
    df = examples(spark, 6400).withColumn("keys", greatest(ceil("valor_pix"), lit(660)))
    edges = compute_split_points(df, [*FEATURES, "keys"])
    assert edges["valor_pix"] == [25 * i - 100.125 for i in range(1, 32)]
    assert edges["hora_transacao"] == [hour + 0.5 for hour in range(22)]
    assert edges["score_conta_origem"] == [5, 15, 25, 35, 45, 55]
    assert edges["tipo_chave"] == []
    assert edges["keys"] == [key_count + 0.5 for key_count in range(660, 691)]


def test_bootstrap_samples_individual_rows_and_applies_weights(spark):
    constant_df = examples(spark, 16_100).withColumns(
        {name: lit(1) for name in FEATURES}
    )
    weighted_df = constant_df.withColumn("share", col("is_fraude") * 2 + 0.5)
    fitted = fit_forest(
        weighted_df, replace(AGGREGATED_FOREST_PARAMS, num_trees=12), weight="share"
    )
    sample_sizes = np.array(rows(fitted.nodes, "n_legit", "n_fraud")) / [0.5, 2.5]
    z_scores = (sample_sizes - [14_600, 1500]) / np.sqrt([14_600, 1500])
    assert (
        len(sample_sizes) == 12
        and abs(z_scores.mean()) < 0.7
        and 0.5 < z_scores.std() < 1.5
    )


def test_aggregated_and_row_level_fits_produce_same_splits(spark):
    tree_params = replace(AGGREGATED_FOREST_PARAMS, num_trees=1)
    columns = ("node_no", "feature_no", "threshold")
    aggregated_nodes, row_level_nodes = (
        rows(fit_forest(examples(spark, 5000), params).nodes, *columns)
        for params in (tree_params, replace(tree_params, max_single_rows=5000))
    )
    assert aggregated_nodes == row_level_nodes and aggregated_nodes[0] == (0, 1, 17.5)


def test_aggregated_fit_is_deterministic_and_loads_as_single_model(spark, folder):
    df = examples(spark, 5000)
    fitted = fit_forest(df, AGGREGATED_FOREST_PARAMS, path=f"{folder}/model")
    assert rows(fitted.nodes) == rows(
        fit_forest(df.repartition(5), AGGREGATED_FOREST_PARAMS).nodes
    )
    loaded = replace(fitted, pipeline=PipelineModel.load(f"{folder}/model"))
    assembler, classifier = loaded.pipeline.stages
    assert (tuple(assembler.getInputCols()), classifier.getNumTrees) == (FEATURES, 3)
    scored_df = fitted.forest.apply(loaded.apply_pipeline(df, "other"))
    assert scored_df.agg(F.max(F.abs(col("score") - col("other")))).first()[0] < 1e-12


def test_maintenance_registers_forest_fitted_on_aggregated_counts(spark, folder):
    records = [
        payment(n, txn_id=n, hora_transacao=n % 24, is_fraude=0) for n in range(1200)
    ]
    fraud_ids = (row["txn_id"] for row in records if row["hora_transacao"] > 20)
    reports = [
        {"report_id": n, "txn_id": n, "is_fraude": 1, "reported_at": at(n)}
        for n in fraud_ids
    ]
    registry = ModelRegistry(spark, f"{folder}/registry")
    (summary,) = run_maintenance(
        records_to_dataframe(spark, records[:1000], HISTORY_SCHEMA),
        records_to_dataframe(
            spark, [{**row, "msg_id": row["txn_id"]} for row in records], ARCHIVE_SCHEMA
        ),
        records_to_dataframe(spark, reports, REPORT_SCHEMA),
        registry,
        folder,
        replace(AGGREGATED_FOREST_PARAMS, num_trees=1),
    ).collect()
    assert (
        summary.usable_rows,
        summary.usable_frauds,
        summary.model_version,
        summary.pr_auc,
    ) == (1200, 150, 1, 1)
    assert list(registry.load().forest.edges["hora_transacao"]) == [20.5]
