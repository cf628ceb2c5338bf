"""Nightly maintenance job: backfill, relabel, compact and retrain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fraudlens.config import DEFAULT_FOREST, MODEL_NAME, ForestParams
from fraudlens.jobs.history import Backfill, CompactHistory, Relabelling
from fraudlens.jobs.retraining import train_and_register
from fraudlens.ml.examples import TRAIN
from fraudlens.ml.registry import ModelRegistry
from fraudlens.operators.history import event_date
from fraudlens.schema import LABEL


def run_maintenance(
    history: DataFrame,
    payments: DataFrame,
    reports: DataFrame,
    registry: ModelRegistry,
    folder: str,
    params: ForestParams = DEFAULT_FOREST,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Update a copy of the history, register a model trained on it, and return per-date stats.

    Each stage reads the previous stage's output under ``folder``. Rerunning in the same folder
    does not duplicate payments, and no model is registered unless every stage succeeds.
    """
    spark = registry.spark
    backfill = Backfill(spark, f"{folder}/backfilled")
    backfill.merge(history, payments)
    relabelled = Relabelling(spark, f"{folder}/relabelled").merge(
        backfill.merged.read(), reports
    )
    compact_history = CompactHistory(spark, f"{folder}/compact", relabelled.schema)
    compact_history.rewrite(relabelled)
    run, _, examples = train_and_register(
        compact_history.read(), registry, params, name
    )

    daily_example_counts = examples.groupBy(event_date()).agg(
        count("*").alias("usable_rows"),
        F.sum(LABEL).alias("usable_frauds"),
        count_if(col("split") == TRAIN).alias("train_rows"),
    )
    return (
        compact_history.read()
        .groupBy("event_date")
        .agg(count("*").alias("row_count"))
        .join(daily_example_counts, "event_date", "left")
        .fillna(0)
        .withColumns(
            {column: lit(run[column]) for column in ("model_version", "pr_auc")}
        )
    )
