"""Queries that prepare training data and fit models."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fraudlens.functions.payments import label_counts
from fraudlens.functions.rules import prediction
from fraudlens.jobs.retraining import (
    retrain,
    retrain_sequentially,
    retrain_unless_worse,
)
from fraudlens.jobs.upkeep import run_maintenance
from fraudlens.ml import experiments
from fraudlens.ml.examples import (
    TRAIN,
    filter_split,
    split_examples,
    usable,
    with_feature_array,
)
from fraudlens.ml.registry import ModelRegistry
from fraudlens.ml.training import fit_forest, fit_logistic
from fraudlens.operators.distributions import approx_bin_edges
from fraudlens.operators.messages import parse_accepted_payments
from fraudlens.schema import (
    AMOUNT,
    DOUBLE,
    EVENT_TIME,
    LABEL,
    STRING,
    TRAINING_COLUMNS,
    build_schema,
)
from fraudlens.session import records_to_dataframe
from fraudlens.sources.catalog import Catalog
from fraudlens.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# Default training cutoffs: a model may only train on the history before its cutoff.
FIRST_NIGHT = datetime(2025, 3, 16, 2, tzinfo=UTC)
TEST_FROM = datetime(2025, 3, 13, tzinfo=UTC)
BACKTEST_NIGHTS = tuple(datetime(2025, 3, day, 2, tzinfo=UTC) for day in (13, 14, 15))

_PAYMENT_COLUMNS = ("txn_id", EVENT_TIME, LABEL)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean training set with feature vectors and log its row count."""
    examples = _load_training_rows(spark, data_dir)
    logger.info("%d payments are usable for training", examples.count())
    return with_feature_array(examples)


def training_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trainable rows, in total and per label, to check whether training can run."""
    return _load_training_rows(spark, data_dir).agg(
        count("*").alias("usable_rows"), *label_counts()
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainable rows with the random 70/30 train/test split that training uses."""
    examples = split_examples(Catalog(spark, data_dir).history())
    return examples.select("txn_id", EVENT_TIME, AMOUNT, LABEL, "split")


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins per feature, the forest's candidate split points."""
    return approx_bin_edges(_load_training_rows(spark, data_dir))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and return its fraud predictions for the training and test sets."""
    examples = split_examples(Catalog(spark, data_dir).history())
    forest = fit_forest(filter_split(examples, TRAIN)).forest
    return forest.apply(examples.drop("txn_id", EVENT_TIME)).withColumn(
        "prediction", prediction()
    )


def nightly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly training job against a copy of the registry and return its run record."""
    history = Catalog(spark, data_dir).history()
    run = retrain(history, _copy_registry(spark, data_dir))
    count_columns = ("usable_rows", "train_rows", "test_rows")
    return run.select(
        "model_name",
        "model_version",
        "num_trees",
        "max_depth",
        *count_columns,
        "pr_auc"
    )


def upkeep_to_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, relabel and compact a copy of the history, then train and register a model."""
    catalog = Catalog(spark, data_dir)
    registry = _copy_registry(spark, data_dir)
    payments = parse_accepted_payments(catalog.messages())
    scratch_dir = new_scratch_path(spark, "upkeep")
    return run_maintenance(
        catalog.history(), payments, catalog.reports(), registry, scratch_dir
    )


def gated_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, and register the new model unless it underperforms the serving model."""
    history = Catalog(spark, data_dir).history()
    return retrain_unless_worse(history, _copy_registry(spark, data_dir))


def model_rollover(
    spark: SparkSession, data_dir: str, first_night: datetime = FIRST_NIGHT
) -> DataFrame:
    """Train on two successive nights, and check which model is served and that both reload."""
    history = Catalog(spark, data_dir).history()
    snapshots = [history.filter(col(EVENT_TIME) < first_night), history]
    return retrain_sequentially(
        snapshots, ModelRegistry(spark, new_scratch_path(spark, "registry"))
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's tree count and depth by cross-validated PR-AUC."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    return experiments.grid_search(Catalog(spark, data_dir).history(), registry)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, nights: Sequence[datetime] = BACKTEST_NIGHTS
) -> DataFrame:
    """Backtest nightly retraining: train on data before each cutoff and test on the next day."""
    return experiments.run_walk_forward_backtest(
        Catalog(spark, data_dir).history(), nights
    )


def train_with_velocity(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Compare forests with and without a velocity feature: the account's recent distinct keys."""
    scored = experiments.compare_with_velocity(
        Catalog(spark, data_dir).history(), test_from
    )
    return scored.select(
        *_PAYMENT_COLUMNS, "distinct_keys", "split", "base_score", "velocity_score"
    )


def train_balanced_forest(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train with class weights to offset class imbalance, trading precision for recall."""
    scored = experiments.score_with_class_weights(
        Catalog(spark, data_dir).history(), test_from
    )
    return scored.select(*_PAYMENT_COLUMNS, "split", "weight", "score", "prediction")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic regression baseline on the same features as the forest."""
    coefficients = fit_logistic(_load_training_rows(spark, data_dir))
    records = [
        {"term": term, "coefficient": value} for term, value in coefficients.items()
    ]
    return records_to_dataframe(
        spark, records, build_schema(term=STRING, coefficient=DOUBLE)
    )


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(Catalog(spark, data_dir).history(TRAINING_COLUMNS))


def _copy_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.copy_from(ModelRegistry(spark, data_dir))
    return registry
