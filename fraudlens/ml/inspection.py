"""Inspection and comparison of registered models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct, when

from fraudlens.functions.numbers import bin_upper_edge
from fraudlens.functions.rules import predicts_fraud
from fraudlens.ml.forest import Forest
from fraudlens.ml.metrics import compute_pr_auc, compute_pr_curve, squared_error
from fraudlens.ml.registry import ModelRegistry
from fraudlens.schema import DOUBLE, INT, LABEL, LONG, STRING, build_schema
from fraudlens.session import run_concurrently, records_to_dataframe
from fraudlens.workspace import cut_lineage

_VERSION_SCHEMA = build_schema(
    build_schema(model_name=STRING, model_version=INT, num_trees=INT, max_depth=INT),
    logged_pr_auc=DOUBLE,
    usable_rows=LONG,
    frauds=LONG,
    pr_auc=DOUBLE,
)


def find_prediction_flips(
    df: DataFrame, previous: Forest, current: Forest
) -> DataFrame:
    """Return rows where two forests disagree, with both scores and the ``change`` type."""
    scored_df = current.apply(previous.apply(df, "previous_score"), "current_score")
    is_blocked = predicts_fraud("current_score")
    change = when(is_blocked, "newly_blocked").otherwise("newly_approved")
    flipped_df = scored_df.filter(is_blocked != predicts_fraud("previous_score"))
    return flipped_df.withColumn("change", change)


def with_feature_contributions(
    df: DataFrame, forest: Forest, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add ``score``, ``base_score`` and each feature's contribution to their difference.

    ``output_cols`` maps each feature to the name of its contribution column.
    """
    df = forest.apply(df).withColumn("base_score", lit(forest.base_score))
    for feature, output_col in output_cols.items():
        df = forest.credit_of(feature).apply(df, output_col)
    return df


def area_by_version(df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Return each registered model's PR-AUC on the same usable rows, alongside its logged PR-AUC.

    A single scan aggregates the rows into cells defined by the combined thresholds of all models.
    The models are then loaded a few at a time and evaluated on those cells.
    """
    cells_df = cut_lineage(_count_by_feature_bins(df, registry.thresholds()))

    def evaluate_run(run: Row) -> dict:
        curve_df = compute_pr_curve(
            registry.model_of(run).forest.apply(cells_df), copies="count"
        )
        return {
            **run.asDict(),
            "logged_pr_auc": run.pr_auc,
            **compute_pr_auc(curve_df).first().asDict(),
        }

    results = run_concurrently(
        registry.spark, evaluate_run, registry.registered().collect()
    )
    return records_to_dataframe(registry.spark, results, _VERSION_SCHEMA)


def permutation_importance(df: DataFrame, forest: Forest) -> DataFrame:
    """Compute the increase in mean squared error when each feature is permuted across rows.

    This is the expected value over all permutations rather than a single random one. Values
    between adjacent thresholds are equivalent to the forest, so one scan aggregates the rows
    into counts per cell, and each cell is rescored with every bin of every feature. After that
    scan, the cost depends on the model size rather than the row count.
    """
    counts_df = _count_by_feature_bins(df, forest.edges)
    partitioned_df = counts_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *counts_df.columns
    )
    cells_df = cut_lineage(forest.apply(partitioned_df, "base_score"))
    base_error = squared_error("base_score")
    num_rows, error_sum = cells_df.agg(
        F.sum("count"), F.sum(col("count") * base_error)
    ).first()
    row_fraction = col("count") / lit(num_rows)
    mean_error = lit(error_sum) / lit(num_rows)
    bins_df = (
        cells_df.unpivot("count", list(forest.features), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("count"))
        .agg(collect_list(struct("feature", "value", row_fraction.alias("chance"))))
    )
    permuted_cols = {
        name: when(col("feature") == name, col("value")).otherwise(col(name))
        for name in forest.features
    }
    trials_df = cells_df.withColumn("bins", bins_df.scalar()).select(
        *cells_df.columns, inline("bins")
    )
    error_increase = (
        row_fraction * col("chance") * (squared_error("score") - base_error)
    )
    return (
        forest.apply(trials_df.withColumns(permuted_cols))
        .groupBy("feature")
        .agg(F.sum(error_increase).alias("importance"))
        .select(
            "feature",
            lit(num_rows).cast(LONG).alias("usable_rows"),
            mean_error.alias("base_error"),
            (mean_error + col("importance")).alias("shuffled_error"),
            "importance",
        )
    )


def _count_by_feature_bins(
    df: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Count rows by label and feature bins, representing each bin by its upper edge."""
    upper_edges = (
        bin_upper_edge(name, splits).alias(name) for name, splits in edges.items()
    )
    return df.groupBy(*upper_edges, LABEL).count()
