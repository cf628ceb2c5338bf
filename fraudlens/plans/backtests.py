"""Queries that backtest model and velocity rule decisions and measure their financial impact."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.rules import predicts_fraud, exceeds_velocity_threshold
from fraudlens.jobs.scoring import validate_and_score, replay_decisions
from fraudlens.ml.registry import ModelRegistry
from fraudlens.operators import backtests
from fraudlens.operators.decisions import (
    find_flipped_retries,
    outcomes_by_verdict,
    get_riskiest_approved,
)
from fraudlens.operators.history import verdicts
from fraudlens.schema import AMOUNT, EVENT_TIME, KEY_TYPE
from fraudlens.sources.catalog import Catalog
from fraudlens.workspace import new_scratch_path


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical payments and frauds per day by backtested action and reason."""
    history = Catalog(spark, data_dir).history()
    model = ModelRegistry(spark, data_dir).load()
    return backtests.daily_decisions(model.apply(history))


def decision_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history through the current model and the velocity rule."""
    history = Catalog(spark, data_dir).history()
    model = ModelRegistry(spark, data_dir).load()
    return replay_decisions(history, model, new_scratch_path(spark, "replay")).select(
        "txn_id",
        KEY_TYPE,
        EVENT_TIME,
        "recent_count",
        "prediction",
        "alert",
        "action",
        "reason",
    )


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the velocity rule at several thresholds, counting per key type and per account."""
    return backtests.threshold_sweep(Catalog(spark, data_dir).history())


def velocity_definition_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often the rule fires on published, trailing and final tumbling-window counts."""
    return backtests.compare_window_definitions(Catalog(spark, data_dir).history())


def velocity_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that the model would have approved but the velocity rule blocked."""
    overridden = _load_scored_requests(spark, data_dir).filter(
        exceeds_velocity_threshold() & ~predicts_fraud()
    )
    return overridden.select("request_id", KEY_TYPE, AMOUNT, "recent_count", "score")


def decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily request counts and amounts by decision and latest fraud verdict."""
    latest_verdicts = verdicts(Catalog(spark, data_dir).reports())
    return outcomes_by_verdict(_load_scored_requests(spark, data_dir), latest_verdicts)


def retry_decision_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that were blocked on one attempt and approved on another."""
    return find_flipped_retries(_load_scored_requests(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk approved requests per day for manual review."""
    return get_riskiest_approved(_load_scored_requests(spark, data_dir))


def _load_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return validate_and_score(
        catalog.requests(), ModelRegistry(spark, data_dir).load(), catalog.counter_log()
    )
