"""Fit a random forest on all rows of a table that is too large to rescan at each tree level.

MLlib discretizes each feature into 32 bins and samples each row Poisson(1) times per tree. The
n rows in a *cell* (same feature bins, label and weight) are indistinguishable to a tree, and
together are sampled Poisson(n) times. Rows are therefore aggregated into counts per cell, and
MLlib fits each tree on its own sample from those counts. This is equivalent to row-level
bootstrapping, but only the aggregation cost grows with the table size.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    lit,
    log1p,
    pandas_udf,
    posexplode,
    regexp_extract,
    signum,
    transform,
    xxhash64,
)

from fraudlens.functions.numbers import bin_number_for_column
from fraudlens.operators.skew import with_running_aggregates
from fraudlens.schema import LONG, build_schema
from fraudlens.session import run_concurrently
from fraudlens.workspace import (
    cached,
    checkpoint_and_measure,
    cut_lineage,
    new_scratch_path,
)

_MAX_BINS = 32
_CELLS_PER_TASK = 100_000
# Values are ranked in log-scale blocks, each with a relative width of about 1.6%.
_BLOCKS_PER_LOG_UNIT = 64


@dataclass(frozen=True)
class Cells:
    """Checkpointed ``rows`` with a ``count`` per cell and features binned by ``edges``."""

    rows: DataFrame
    edges: Mapping[str, Sequence[float]]


def count_cells(df: DataFrame, features: Sequence[str]) -> Cells:
    """Count rows grouped by their feature bins and all remaining columns."""
    edges = compute_split_points(df, features)
    # Bins are 1-based because MLlib estimates the number of zeros instead of counting them.
    bins = {
        name: bin_number_for_column(df, name, splits) + 1
        for name, splits in edges.items()
    }
    counts_df, num_cells = checkpoint_and_measure(
        df.withColumns(bins).groupBy(*df.columns).count()
    )
    partitioned_df = counts_df.repartition(
        math.ceil(num_cells / _CELLS_PER_TASK), *df.columns
    )
    return Cells(cut_lineage(partitioned_df.sortWithinPartitions(*df.columns)), edges)


def compute_split_points(
    df: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return ascending thresholds that split each feature into at most 32 equal-frequency bins.

    Thresholds are computed from exact counts, so they do not depend on partitioning or row order.
    """
    feature_array = array(*(col(name).cast("double") for name in features))
    value = col("value")
    values_df = df.select(posexplode(feature_array).alias("feature", "value"))
    counts_df, num_values = checkpoint_and_measure(
        values_df.groupBy("feature", "value").count(), col("count")
    )
    block = floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    running_aggs = {"rank": ("sum", lit(1)), "up_to": ("sum", "count")}
    ranked_df = cut_lineage(
        with_running_aggregates(counts_df, ["feature"], ["value"], block, running_aggs)
    )

    def count_filled_bins(row_count_expr: str) -> Column:
        return expr(
            f"({row_count_expr}) * {_MAX_BINS} div {num_values // len(features)}"
        )

    quantiles = (
        ranked_df.withColumn("filled", count_filled_bins("up_to"))
        .where(col("filled") > count_filled_bins("up_to - count"))
        .collect()
    )
    end_ranks = [
        _find_bin_end_ranks(
            {row.rank: row.filled for row in quantiles if row.feature == idx}
        )
        for idx in range(len(features))
    ]
    boundary_ranks = {
        rank + offset for ranks in end_ranks for rank in ranks for offset in (0, 1)
    }
    boundary_rows = ranked_df.where(col("rank").isin(boundary_ranks)).collect()
    half_values = {(row.feature, row.rank): row.value / 2 for row in boundary_rows}
    return {
        name: [
            half_values[idx, rank] + half_values[idx, rank + 1]
            for rank in end_ranks[idx]
        ]
        for idx, name in enumerate(features)
    }


def fit_on_cells(
    classifier: RandomForestClassifier, cells: Cells
) -> RandomForestClassificationModel:
    """Fit ``classifier`` on cells with assembled features; the model takes unbinned features."""
    spark = cells.rows.sparkSession
    num_trees = classifier.getNumTrees()
    seed = classifier.getSeed()
    input_cols = [classifier.getFeaturesCol(), classifier.getLabelCol()]
    weight_col = classifier.getWeightCol()
    trees_dir = new_scratch_path(spark, "trees")
    cell_seed = xxhash64(lit(seed), *cells.edges, classifier.getLabelCol(), weight_col)
    bootstrap_df = cells.rows.withColumn(
        "draws", _bootstrap_counts(cell_seed, num_trees)
    ).select(*input_cols, weight_col, "draws.*")

    def fit_and_save_tree(tree_idx: int) -> None:
        draws = col(f"tree_{tree_idx}")
        sample_df = bootstrap_df.where(draws > 0).select(
            *input_cols, (draws * col(weight_col)).alias(weight_col)
        )
        single_tree_params = {
            classifier.numTrees: 1,
            classifier.bootstrap: False,
            classifier.featureSubsetStrategy: "sqrt" if num_trees > 1 else "all",
            # The extra bin is for the zeros that MLlib may estimate.
            classifier.maxBins: _MAX_BINS + 1,
            classifier.seed: seed + tree_idx,
        }
        classifier.fit(sample_df, single_tree_params).save(f"{trees_dir}/{tree_idx}")

    with cached(bootstrap_df):
        bootstrap_df.count()
        run_concurrently(
            spark,
            fit_and_save_tree,
            range(num_trees),
            spark.sparkContext.defaultParallelism,
        )
    return _load_merged_forest(spark, trees_dir, num_trees, cells.edges)


def _find_bin_end_ranks(filled_bins_by_rank: Mapping[int, int]) -> list[int]:
    """Return the ranks at which bins end, given the number of bins filled at each quantile rank.

    Extra bins spanned by a frequent value are reassigned to its neighbours. Low-cardinality
    features get one bin per distinct value.
    """
    num_distinct = max(filled_bins_by_rank)
    end_ranks = [0]
    for bin_idx in range(1, min(num_distinct, _MAX_BINS)):
        quantile = min(
            rank for rank, bins in filled_bins_by_rank.items() if bins >= bin_idx
        )
        end_ranks.append(
            max(end_ranks[-1] + 1, min(quantile, num_distinct - _MAX_BINS + bin_idx))
        )
    return end_ranks[1:]


def _bootstrap_counts(cell_seed: Column, num_trees: int) -> Column:
    """Return a cell's bootstrap count for each tree, as a struct of ``tree_<number>`` fields."""
    field_names = [f"tree_{tree_idx}" for tree_idx in range(num_trees)]

    @pandas_udf(build_schema(**dict.fromkeys(field_names, LONG)))
    def sample_poisson(seeds: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rngs = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        samples = [rng.poisson(count, num_trees) for rng, count in zip(rngs, counts)]
        return pd.DataFrame(np.reshape(samples, (-1, num_trees)), columns=field_names)

    return sample_poisson(cell_seed, "count")


def _load_merged_forest(
    spark: SparkSession,
    trees_dir: str,
    num_trees: int,
    edges: Mapping[str, Sequence[float]],
) -> RandomForestClassificationModel:
    """Merge the trees in ``trees_dir`` into one forest, mapping bin numbers back to edges."""

    def read_trees(subdir: str) -> DataFrame:
        """Read ``subdir`` of every saved tree and set the first column to the tree index."""
        tree_idx = regexp_extract(
            "_metadata.file_path", rf"/(\d+)/{subdir}/[^/]+$", 1
        ).cast("int")
        df = spark.read.parquet(
            *(f"{trees_dir}/{idx}/{subdir}" for idx in range(num_trees))
        )
        return df.withColumn(df.columns[0], tree_idx)

    node = col("nodeData")
    field = "split.leftCategoriesOrThreshold"
    forest_dir = f"{trees_dir}/forest"
    all_edges = array(
        *(lit(list(splits)).cast("array<double>") for splits in edges.values())
    )
    feature_edges = all_edges[node["split"]["featureIndex"]]
    thresholds = transform(
        f"nodeData.{field}", lambda x: feature_edges[x.cast("int") - 1]
    )
    nodes_df = read_trees("data").withColumn(
        "nodeData", node.withField(field, thresholds)
    )
    nodes_df.write.parquet(f"{forest_dir}/data")
    read_trees("treesMetadata").write.parquet(f"{forest_dir}/treesMetadata")

    metadata_df = spark.read.text(f"{trees_dir}/0/metadata")
    metadata = {**json.loads(metadata_df.first().value), "numTrees": num_trees}
    metadata["paramMap"].update(numTrees=num_trees, bootstrap=True, maxBins=_MAX_BINS)
    metadata_df.select(lit(json.dumps(metadata))).write.text(f"{forest_dir}/metadata")
    return RandomForestClassificationModel.load(forest_dir)
