"""Model training with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    stddev,
    struct,
)

from fraudlens.config import DEFAULT_FOREST, ForestParams
from fraudlens.errors import NoTrainingDataError
from fraudlens.functions.payments import label_counts
from fraudlens.ml.cells import Cells, count_cells, fit_on_cells
from fraudlens.ml.forest import MAX_CELLS, Forest
from fraudlens.operators.skew import lookup_side
from fraudlens.schema import AMOUNT, FEATURES, LABEL
from fraudlens.workspace import cut_lineage, new_scratch_path

# At each tree level, every task shuffles a histogram per active node, writing one block for every
# other task. To limit that overhead, grow the task size before exceeding the target task count.
_TARGET_TASK_COUNT = 24
_SMALL_TASK_ROWS = 16_000
_LARGE_TASK_ROWS = 250_000
# Declaring two classes saves MLlib a scan and keeps the model binary even on single-class data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class FittedForest:
    """A fitted MLlib ``pipeline``, its saved tree ``nodes``, and the ``forest`` built from them."""

    pipeline: PipelineModel
    nodes: DataFrame
    forest: Forest

    def apply(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Score complete rows in the JVM by lookup, or with MLlib if there are too many cells."""
        if self.forest.cells <= MAX_CELLS:
            return self.forest.apply(df, output_col)
        score_fn = (
            self._apply_per_cell if self.forest.cells < 2**63 else self.apply_pipeline
        )
        return score_fn(df, output_col)

    def apply_pipeline(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the fraud probability predicted by the MLlib pipeline."""
        score = vector_to_array(col("rawPrediction"))[1] / len(self.forest.roots)
        return self.pipeline.transform(df).select(*df.columns, score.alias(output_col))

    def _apply_per_cell(self, df: DataFrame, output_col: str) -> DataFrame:
        """Score each non-empty cell once, since all rows in a cell share the same score."""
        cell_df = df.withColumn("_cell", self.forest.cell_number(df))
        feature_mins = (
            F.min(feature).alias(feature) for feature in self.forest.features
        )
        scores = self.apply_pipeline(
            cell_df.groupBy("_cell").agg(*feature_mins), output_col
        )
        scored = cell_df.join(
            lookup_side(scores.select("_cell", output_col)), "_cell", "left"
        )
        return scored.select(*df.columns, output_col)


@dataclass(frozen=True)
class FitInput:
    """Checkpointed training ``rows``; ``large`` is true if they need the larger task size."""

    rows: DataFrame
    large: bool


def prepare_fit(
    df: DataFrame, params: ForestParams = DEFAULT_FOREST, weight: str | None = None
) -> FitInput | Cells:
    """Prepare trainable rows, optionally weighted, for reuse across forest sizes and depths.

    MLlib caches every row with a weight per tree and rescans them at each tree level, so inputs
    larger than ``params.max_single_rows`` are pre-aggregated into counts per cell.
    """
    row_count = df.count()
    if not row_count:
        raise NoTrainingDataError(
            "no usable payment to train on: is the history labelled?"
        )
    row_weight = col(weight) if weight else lit(1.0)
    inputs = df.select(*params.features, LABEL, row_weight.alias("weight"))
    sample_size = (
        row_count
        if params.max_fit_rows is None
        else min(row_count, params.max_fit_rows)
    )
    sample = inputs.sample(sample_size / row_count, params.seed)
    if sample_size > params.max_single_rows:
        return count_cells(sample, params.features)

    num_tasks = math.ceil(sample_size / _SMALL_TASK_ROWS)
    sort_cols = inputs.columns
    if is_large := num_tasks > _TARGET_TASK_COUNT:
        num_tasks = max(_TARGET_TASK_COUNT, math.ceil(sample_size / _LARGE_TASK_ROWS))
        # Sort by the high-cardinality amount last so adjacent rows follow similar tree paths.
        sort_cols = sorted(sort_cols, key=lambda name: name == AMOUNT)

    # Bootstrap sampling uses row position, which must be deterministic across clusters and retries.
    # Number duplicate rows as a salt so heavily repeated rows are spread across all tasks.
    salt = explode(sequence(lit(1), "count")).alias("_copy")
    salted = sample.groupBy(*inputs.columns).count().select(*inputs.columns, salt)
    shuffled = salted.repartition(num_tasks, *salted.columns)
    return FitInput(
        cut_lineage(shuffled.drop("_copy").sortWithinPartitions(*sort_cols)), is_large
    )


def fit_forest(
    data: DataFrame | FitInput | Cells,
    params: ForestParams = DEFAULT_FOREST,
    weight: str | None = None,
    path: str | None = None,
) -> FittedForest:
    """Fit a random forest on trainable rows, optionally weighted, and save it to a new ``path``.

    Fits on the same data can reuse the result of :func:`prepare_fit`, which includes the weights.
    """
    prepared = (
        prepare_fit(data, params, weight) if isinstance(data, DataFrame) else data
    )
    spark = prepared.rows.sparkSession
    assembler = VectorAssembler(inputCols=list(params.features), outputCol="features")
    classifier = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        seed=params.seed,
        # Caching node IDs does not affect the model but keeps three extra values per row and tree.
        cacheNodeIds=isinstance(prepared, FitInput) and not prepared.large,
        checkpointInterval=-1,
    )
    train_df = assembler.transform(
        prepared.rows.withMetadata(LABEL, _BINARY_LABEL_METADATA)
    )
    if isinstance(prepared, Cells):
        model = fit_on_cells(classifier, replace(prepared, rows=train_df))
    else:
        model = classifier.fit(train_df)

    # Copying drops the training summary, which would serialise the session into every task.
    pipeline = PipelineModel([assembler, model.copy()])
    nodes = _save_and_load_nodes(
        spark, pipeline, path or new_scratch_path(spark, "forest")
    )
    return FittedForest(pipeline, nodes, Forest.from_nodes(nodes, params.features))


def _save_and_load_nodes(
    spark: SparkSession, pipeline: PipelineModel, path: str
) -> DataFrame:
    """Save a pipeline and load its tree nodes, with the total weight of each label per node."""
    pipeline.save(path)
    return spark.read.parquet(
        f"{path}/stages/1_{pipeline.stages[1].uid}/data"
    ).selectExpr(
        "treeID AS tree_no",
        "nodeData.id AS node_no",
        "nodeData.split.featureIndex AS feature_no",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.leftChild AS left_no",
        "nodeData.rightChild AS right_no",
        "nodeData.impurityStats[0] AS n_legit",
        "nodeData.impurityStats[1] AS n_fraud",
    )


def fit_logistic(
    df: DataFrame, l2_penalty: float = 0.005, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Fit a logistic regression on standardised features, with the amount log-transformed.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of squared coefficients. Returns
    each feature's coefficient and the ``intercept``, or an empty dict if either class is missing.
    """
    inputs = df.withColumn(AMOUNT, log1p(greatest(AMOUNT, lit(0.0))))
    stats = inputs.agg(
        *label_counts(),
        *(
            struct(avg(name).alias("mean"), stddev(name).alias("deviation")).alias(name)
            for name in features
        ),
    ).first()
    if not (stats.frauds and stats.legitimate):
        return {}
    standardised = {
        name: (col(name) - stats[name].mean) / (stats[name].deviation or math.inf)
        for name in features
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    ).fit(assembler.transform(inputs.withColumns(standardised)))
    coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
    return {**coefficients, "intercept": model.intercept}
