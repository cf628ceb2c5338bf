"""Evaluation metrics for fraud scores.

Scores are first aggregated at a resolution of one part per million. A curve therefore has at most
1,000,001 points regardless of the number of payments, and only those points are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from fraudlens.functions.numbers import bin_number
from fraudlens.functions.payments import sum_where
from fraudlens.functions.rules import predicts_fraud
from fraudlens.schema import AMOUNT, LABEL

PARTS_PER_MILLION = 1_000_000
SWEEP_CUTOFFS = tuple(step / 20 for step in range(1, 20))


def compute_pr_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Compute each group's precision-recall curve, with one point per distinct ``cutoff_ppm``.

    A point covers all rows scoring at or above its cutoff, so tied rows are included together.
    ``frauds`` and ``legitimate`` count the rows added at that point. ``copies`` optionally names
    a column holding the number of payments each row represents.
    """
    cutoff = (
        floor(col("score") * PARTS_PER_MILLION + 0.5).cast("int").alias("cutoff_ppm")
    )
    conditions = {"frauds": col(LABEL) == 1, "legitimate": col(LABEL) == 0}
    conditions |= {
        f"{name}_flagged": cond & predicts_fraud() for name, cond in conditions.items()
    }
    counts_df = (
        scored_df.withColumn("_copies", col(copies) if copies else lit(1))
        .groupBy(*group_cols, cutoff)
        .agg(
            *(
                sum_where(cond, "_copies").alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("cutoff_ppm"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = col("true_positives")
    return counts_df.withColumns(
        {
            "true_positives": F.sum("frauds").over(cumulative_window),
            "false_positives": F.sum("legitimate").over(cumulative_window),
            "all_frauds": F.sum("frauds").over(full_window),
        }
    ).withColumns(
        {
            "precision": true_positives / (true_positives + col("false_positives")),
            "recall": coalesce(try_divide(true_positives, col("all_frauds")), lit(0.0)),
        }
    )


def downsample_curve(curve_df: DataFrame, num_points: int = 1000) -> DataFrame:
    """Downsample a curve to about ``num_points`` points by merging adjacent scores.

    Recall is divided into equal-width bins, and the points on both sides of each boundary are
    kept. Merged segments thus span little recall, and so little area, for any score distribution.
    """
    window = Window.orderBy(desc("cutoff_ppm"))
    recall_bin = ceil(col("recall") * (num_points // 2))
    is_interior = (lag(recall_bin, 1, -1).over(window) == recall_bin) & (
        lead(recall_bin, 1, -1).over(window) == recall_bin
    )
    return (
        curve_df.withColumn("_inside", is_interior)
        .filter(~col("_inside"))
        .drop("_inside")
    )


def compute_pr_auc(
    curve_df: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``usable_rows``, ``frauds`` and trapezoidal ``pr_auc``.

    The curve starts at recall 0 with its first point's precision, as in MLlib's evaluator, so
    this is not average precision. The area is 0 if there are no frauds.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc("cutoff_ppm"))
    width = col("recall") - lag("recall", 1, 0.0).over(window)
    height = (
        col("precision") + coalesce(lag("precision").over(window), "precision")
    ) / 2
    return (
        curve_df.withColumn("_area", width * height)
        .groupBy(*group_cols)
        .agg(
            zeroifnull(F.max(expr("true_positives + false_positives"))).alias(
                "usable_rows"
            ),
            zeroifnull(F.max("true_positives")).alias("frauds"),
            zeroifnull(F.sum("_area")).alias("pr_auc"),
            *extra_aggs,
        )
    )


def pr_auc(scored_df: DataFrame) -> float:
    """Return the area under the precision-recall curve over all rows."""
    return compute_pr_auc(compute_pr_curve(scored_df)).first().pr_auc


def evaluate_by_group(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's PR-AUC and its confusion matrix at the blocking cutoff."""
    flagged_aggs = [
        F.sum(name).alias(name) for name in ("frauds_flagged", "legitimate_flagged")
    ]
    return compute_pr_auc(
        compute_pr_curve(scored_df, group_cols), group_cols, *flagged_aggs
    ).selectExpr(
        *group_cols,
        "frauds_flagged AS true_positives",
        "legitimate_flagged AS false_positives",
        "frauds - frauds_flagged AS false_negatives",
        "usable_rows - frauds - legitimate_flagged AS true_negatives",
        "pr_auc",
    )


def compute_calibration(scored_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare the mean score with the observed fraud rate in equal-width score bands."""
    score = col("score")
    band = least(floor(score * num_bands), lit(num_bands - 1)).cast("int").alias("band")
    return scored_df.groupBy(band).agg(
        count("*").alias("payments"),
        F.sum(LABEL).alias("frauds"),
        avg(score).alias("mean_score"),
        avg(LABEL).alias("fraud_rate"),
        avg(squared_error("score")).alias("brier"),
    )


def amounts_by_cutoff(
    scored_df: DataFrame, cutoffs: Sequence[float] = SWEEP_CUTOFFS
) -> DataFrame:
    """Sum the fraud stopped, fraud missed and legitimate payments blocked at each cutoff.

    A payment is blocked if it scores above the cutoff. Each amount is reported with its payment
    count, since a single outlier can dominate a sum. Payments are pre-aggregated between adjacent
    cutoffs, so additional cutoffs add negligible work.
    """
    cutoffs = sorted(cutoffs)
    is_fraud = col(LABEL) == 1
    is_blocked = col("place") < col("cutoffs_below")
    outcomes = {
        "fraud_stopped": is_blocked & is_fraud,
        "fraud_missed": ~is_blocked & is_fraud,
        "legitimate_blocked": is_blocked & ~is_fraud,
    }
    return (
        scored_df.groupBy(bin_number("score", cutoffs).alias("cutoffs_below"), LABEL)
        .agg(count("*").alias("payments"), F.sum(AMOUNT).alias("amount"))
        .select("*", posexplode(lit(cutoffs)).alias("place", "cutoff"))
        .groupBy("cutoff")
        .agg(
            sum_where(is_blocked, "payments").alias("blocked"),
            *(sum_where(cond, "amount").alias(name) for name, cond in outcomes.items()),
            *(
                sum_where(cond, "payments").alias(f"{name}_payments")
                for name, cond in outcomes.items()
            ),
        )
    )


def squared_error(score_col: str) -> Column:
    """Return the squared difference between ``score_col`` and the label."""
    error = col(score_col) - col(LABEL)
    return error * error
