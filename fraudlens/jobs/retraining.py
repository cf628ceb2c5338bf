"""The nightly training job."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from fraudlens.config import DEFAULT_FOREST, MODEL_NAME, ForestParams
from fraudlens.functions.rules import predicts_fraud
from fraudlens.ml.examples import TEST, TRAIN, filter_split, split_examples
from fraudlens.ml.metrics import compute_pr_auc, compute_pr_curve, pr_auc
from fraudlens.ml.registry import ModelRegistry, create_run_record
from fraudlens.ml.training import FittedForest, fit_forest
from fraudlens.schema import DOUBLE, INT, LONG, STRING, build_schema
from fraudlens.session import run_concurrently, records_to_dataframe

logger = logging.getLogger(__name__)

_ROLLOVER_SCHEMA = build_schema(
    model_version=INT,
    usable_rows=LONG,
    is_latest=BooleanType(),
    reload_mismatches=LONG,
    pr_auc=DOUBLE,
)
_MODEL_COMPARISON_SCHEMA = build_schema(
    model_name=STRING,
    test_rows=LONG,
    serving_version=INT,
    serving_pr_auc=DOUBLE,
    pr_auc=DOUBLE,
    promoted=BooleanType(),
    model_version=INT,
)

#: Maximum drop in PR-AUC from the serving model at which a new model is still promoted.
MAX_PR_AUC_DROP = 0.01


class TrainingResult(NamedTuple):
    """The run record, the saved forest, and the stored examples with their ``split`` column."""

    run: dict
    fitted: FittedForest
    examples: DataFrame


def retrain(
    history: DataFrame,
    registry: ModelRegistry,
    params: ForestParams = DEFAULT_FOREST,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Train on the full history and register a new model version regardless of its metrics.

    Returns the logged run record.
    """
    run_id = train_and_register(history, registry, params, name).run["run_id"]
    return registry.runs().filter(col("run_id") == run_id)


def train_and_register(
    history: DataFrame, registry: ModelRegistry, params: ForestParams, name: str
) -> TrainingResult:
    """Train and register a model like :func:`retrain`, also returning the forest and examples."""
    run, fitted, examples = _train_and_evaluate(history, registry, params, name)
    version = registry.register(run, fitted.nodes)
    logger.info(
        "registered %s version %d with PR-AUC %.4f", name, version, run["pr_auc"]
    )
    return TrainingResult({**run, "model_version": version}, fitted, examples)


def retrain_unless_worse(
    history: DataFrame,
    registry: ModelRegistry,
    params: ForestParams = DEFAULT_FOREST,
    name: str = MODEL_NAME,
    max_pr_auc_drop: float = MAX_PR_AUC_DROP,
) -> DataFrame:
    """Train like :func:`retrain`, but promote only if PR-AUC drops by at most ``max_pr_auc_drop``.

    The new and serving models are evaluated on the same test set. A rejected model is logged
    without a version, so it can be inspected but is never served. The first model under a given
    name is always promoted.
    """
    run, fitted, examples = _train_and_evaluate(history, registry, params, name)
    outcome = {
        **run,
        "serving_version": registry.latest_version(name),
        "promoted": True,
    }
    if outcome["serving_version"] is not None:
        outcome["serving_pr_auc"] = pr_auc(
            registry.load(name).apply(filter_split(examples, TEST))
        )
        outcome["promoted"] = (
            run["pr_auc"] >= outcome["serving_pr_auc"] - max_pr_auc_drop
        )
    if outcome["promoted"]:
        outcome["model_version"] = registry.register(run, fitted.nodes)
    else:
        registry.log(run)
        logger.warning(
            "kept %s version %d: the new one is worse", name, outcome["serving_version"]
        )
    return records_to_dataframe(registry.spark, [outcome], _MODEL_COMPARISON_SCHEMA)


def retrain_sequentially(
    histories: Sequence[DataFrame],
    registry: ModelRegistry,
    params: ForestParams = DEFAULT_FOREST,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Register one model version per history, in order, e.g. to backfill missed nightly runs.

    Each version is then reloaded. ``reload_mismatches`` counts the rows of its history for which
    the reloaded model's prediction differs from the prediction before saving.
    """
    spark = registry.spark
    results = run_concurrently(
        spark,
        lambda history: _train_and_evaluate(history, registry, params, name),
        histories,
    )
    versions = [
        registry.register(result.run, result.fitted.nodes) for result in results
    ]
    latest_version = registry.newest_runs(1, name)[0].model_version

    def verify_reload(index: int) -> dict:
        fitted = results[index].fitted
        reloaded = registry.load(name, versions[index])
        scored = reloaded.apply(
            fitted.apply_pipeline(results[index].examples, "fitted")
        )
        return {
            **reloaded.run.asDict(),
            "is_latest": reloaded.version == latest_version,
            "reload_mismatches": scored.filter(
                predicts_fraud() != predicts_fraud("fitted")
            ).count(),
        }

    return records_to_dataframe(
        spark,
        run_concurrently(spark, verify_reload, range(len(results))),
        _ROLLOVER_SCHEMA,
    )


def _train_and_evaluate(
    history: DataFrame, registry: ModelRegistry, params: ForestParams, name: str
) -> TrainingResult:
    """Fit a forest on 70% of the usable history, save it, and test the saved model on the rest."""
    run = create_run_record(params, "nightly", name)
    examples = split_examples(history, params)
    usable_rows = examples.count()
    logger.info("%d payments are usable for training", usable_rows)
    fitted = fit_forest(
        filter_split(examples, TRAIN),
        params,
        path=registry.pipeline_path(run["run_id"]),
    )
    test_metrics = compute_pr_auc(
        compute_pr_curve(fitted.forest.apply(filter_split(examples, TEST)))
    ).first()
    run_metrics = {
        "usable_rows": usable_rows,
        "train_rows": usable_rows - test_metrics.usable_rows,
        "test_rows": test_metrics.usable_rows,
        "pr_auc": test_metrics.pr_auc,
    }
    return TrainingResult({**run, **run_metrics}, fitted, examples)
