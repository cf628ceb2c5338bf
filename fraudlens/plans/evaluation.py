"""Queries that apply and evaluate the registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudlens.jobs.scoring import score_history
from fraudlens.ml import inspection, metrics
from fraudlens.ml.examples import usable
from fraudlens.ml.registry import ModelRegistry
from fraudlens.operators.distributions import population_drift
from fraudlens.operators.history import event_date
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import EVENT_TIME, FEATURES, KEY_TYPE
from fraudlens.sources.catalog import Catalog
from fraudlens.workspace import new_scratch_path

_CONTRIBUTION_COLUMNS = dict(
    zip(FEATURES, ("from_amount", "from_hour", "from_standing", "from_key_type"))
)


def score_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the latest registered model."""
    history = Catalog(spark, data_dir).history()
    model = ModelRegistry(spark, data_dir).load()
    scored = score_history(history, model, new_scratch_path(spark, "scores"))
    return scored.select("txn_id", EVENT_TIME, "model_version", "score", "prediction")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's precision-recall curve, for choosing a blocking cutoff."""
    points = metrics.compute_pr_curve(_load_scored_history(spark, data_dir))
    return points.select(
        "cutoff_ppm", "true_positives", "false_positives", "precision", "recall"
    )


def cutoff_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraudulent and legitimate amounts the current model blocks at each cutoff."""
    return metrics.amounts_by_cutoff(_load_scored_history(spark, data_dir))


def pr_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current model's PR-AUC from a curve downsampled to about 1,000 points."""
    model = ModelRegistry(spark, data_dir).load()
    points = metrics.downsample_curve(
        metrics.compute_pr_curve(model.apply(_load_usable_history(spark, data_dir)))
    )
    return metrics.compute_pr_auc(points).select(
        lit(model.version).alias("model_version"), "*"
    )


def pr_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered model's PR-AUC on the full history with its run's logged value."""
    return inspection.area_by_version(
        _load_usable_history(spark, data_dir), ModelRegistry(spark, data_dir)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the current model's scores match the observed fraud rates."""
    return metrics.compute_calibration(_load_scored_history(spark, data_dir))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix and PR-AUC by day and key type."""
    scored = _load_scored_history(spark, data_dir).select("*", event_date())
    return metrics.evaluate_by_group(scored, ["event_date", KEY_TYPE])


def model_version_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose prediction differs between the latest and previous model versions."""
    registry = ModelRegistry(spark, data_dir)
    latest_forests = [registry.model_of(run).forest for run in registry.newest_runs(2)]
    requests = parse_valid_requests(Catalog(spark, data_dir).requests())
    flips = inspection.find_prediction_flips(
        requests, previous=latest_forests[-1], current=latest_forests[0]
    )
    return flips.select("request_id", "previous_score", "current_score", "change")


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each valid request's score into a base score and per-feature contributions."""
    requests = parse_valid_requests(Catalog(spark, data_dir).requests())
    contributions = inspection.with_feature_contributions(
        requests, ModelRegistry(spark, data_dir).load().forest, _CONTRIBUTION_COLUMNS
    )
    return contributions.select(
        "request_id", "score", "base_score", *_CONTRIBUTION_COLUMNS.values()
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each feature for the current model."""
    forest = ModelRegistry(spark, data_dir).load().forest
    return inspection.permutation_importance(
        _load_usable_history(spark, data_dir), forest
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift (PSI) of live requests against the training data."""
    requests = parse_valid_requests(Catalog(spark, data_dir).requests())
    return population_drift(_load_usable_history(spark, data_dir), requests)


def _load_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(Catalog(spark, data_dir).history())


def _load_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        ModelRegistry(spark, data_dir)
        .load()
        .apply(_load_usable_history(spark, data_dir))
    )
