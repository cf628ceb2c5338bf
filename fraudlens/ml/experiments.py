"""Experiments for tuning random forests and evaluating training strategies."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import BooleanType

from fraudlens.config import DEFAULT_FOREST, ForestParams
from fraudlens.functions.rules import prediction
from fraudlens.ml.examples import (
    TRAIN,
    assign_folds,
    select_examples,
    filter_split,
    split_by_time,
    usable,
    with_class_weight,
)
from fraudlens.ml.metrics import pr_auc
from fraudlens.ml.registry import ModelRegistry, create_run_record
from fraudlens.ml.training import fit_forest, prepare_fit
from fraudlens.operators.trailing import with_recent_distinct
from fraudlens.schema import (
    DOUBLE,
    EVENT_TIME,
    INT,
    LABEL,
    LONG,
    TIMESTAMP,
    build_schema,
)
from fraudlens.session import run_concurrently, records_to_dataframe
from fraudlens.workspace import staged

_SEARCH_SCHEMA = build_schema(
    num_trees=INT,
    max_depth=INT,
    usable_rows=LONG,
    mean_pr_auc=DOUBLE,
    min_pr_auc=DOUBLE,
    max_pr_auc=DOUBLE,
    best=BooleanType(),
)
_BACKTEST_SCHEMA = build_schema(
    cutoff=TIMESTAMP, train_rows=LONG, test_rows=LONG, test_frauds=LONG, pr_auc=DOUBLE
)


def grid_search(
    history: DataFrame,
    registry: ModelRegistry,
    tree_counts: Sequence[int] = (20, 50),
    depths: Sequence[int] = (5, 10),
    folds: int = 3,
    params: ForestParams = DEFAULT_FOREST,
) -> DataFrame:
    """Cross-validate each hyperparameter combination on the same folds and log it as a run.

    Each combination is fitted once per fold. ``best`` marks the highest mean PR-AUC; ties are
    broken by fewer trees, then by lower depth.
    """
    param_grid = [
        replace(params, num_trees=num_trees, max_depth=depth)
        for num_trees, depth in product(sorted(tree_counts), sorted(depths))
    ]
    runs = {config: create_run_record(config, "grid_search") for config in param_grid}
    spark = history.sparkSession
    folds_df = assign_folds(
        select_examples(history, params.features), folds, params.seed
    )
    num_rows = folds_df.count()
    train_sets = run_concurrently(
        spark,
        lambda fold: prepare_fit(folds_df.filter(col("fold") != fold), params),
        range(folds),
    )

    def evaluate_trial(trial: tuple[ForestParams, int]) -> float:
        config, fold = trial
        return pr_auc(
            fit_forest(train_sets[fold], config).apply(
                folds_df.filter(col("fold") == fold)
            )
        )

    trials = list(product(param_grid, range(folds)))
    trial_aucs = dict(zip(trials, run_concurrently(spark, evaluate_trial, trials)))
    fold_aucs = {
        config: [trial_aucs[config, fold] for fold in range(folds)]
        for config in param_grid
    }
    mean_aucs = {config: fmean(aucs) for config, aucs in fold_aucs.items()}
    registry.log(
        *({**run, "pr_auc": mean_aucs[config]} for config, run in runs.items())
    )
    summary = [
        {
            "num_trees": config.num_trees,
            "max_depth": config.max_depth,
            "usable_rows": num_rows,
            "mean_pr_auc": mean_aucs[config],
            "min_pr_auc": min(fold_aucs[config]),
            "max_pr_auc": max(fold_aucs[config]),
            "best": config == max(param_grid, key=mean_aucs.get),
        }
        for config in param_grid
    ]
    return records_to_dataframe(spark, summary, _SEARCH_SCHEMA)


def run_walk_forward_backtest(
    history: DataFrame,
    cutoffs: Sequence[datetime],
    horizon: timedelta = timedelta(hours=24),
    params: ForestParams = DEFAULT_FOREST,
) -> DataFrame:
    """For each cutoff, train on all earlier data and test on the following ``horizon``.

    ``pr_auc`` is null when the training or test set is empty.
    """
    usable_df = usable(history)
    event_time = col(EVENT_TIME)

    def backtest(cutoff: datetime) -> dict:
        is_train = event_time < cutoff
        is_test = (event_time >= cutoff) & (event_time < cutoff + horizon)
        counts = usable_df.agg(
            count_if(is_train).alias("train_rows"),
            count_if(is_test).alias("test_rows"),
            count_if(is_test & (col(LABEL) == 1)).alias("test_frauds"),
        ).first()
        auc = None
        if counts.train_rows and counts.test_rows:
            auc = pr_auc(
                fit_forest(usable_df.filter(is_train), params).forest.apply(
                    usable_df.filter(is_test)
                )
            )
        return {"cutoff": cutoff, **counts.asDict(), "pr_auc": auc}

    spark = history.sparkSession
    return records_to_dataframe(
        spark, run_concurrently(spark, backtest, cutoffs), _BACKTEST_SCHEMA
    )


def compare_with_velocity(
    history: DataFrame, cutoff: datetime, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Score the usable rows with two forests trained on data before ``cutoff``.

    ``base_score`` uses the baseline features. ``velocity_score`` also uses ``distinct_keys``, the
    number of distinct keys the account paid in the last five minutes (0 if the account is null).
    """
    no_account_df = history.filter(isnull("account_id")).withColumn(
        "distinct_keys", lit(0)
    )
    enriched_df = usable(with_recent_distinct(history).unionByName(no_account_df))
    split_df = staged(split_by_time(enriched_df.drop("account_id", "pay_key"), cutoff))
    base_model, velocity_model = run_concurrently(
        history.sparkSession,
        lambda config: fit_forest(filter_split(split_df, TRAIN), config),
        [params, replace(params, features=(*params.features, "distinct_keys"))],
    )
    return velocity_model.apply(
        base_model.apply(split_df, "base_score"), "velocity_score"
    )


def score_with_class_weights(
    history: DataFrame, cutoff: datetime, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Score the usable rows with a class-weighted forest trained on data before ``cutoff``."""
    weighted_df = with_class_weight(split_by_time(usable(history), cutoff))
    forest = fit_forest(
        filter_split(weighted_df, TRAIN), params, weight="weight"
    ).forest
    return forest.apply(weighted_df).withColumn("prediction", prediction())
