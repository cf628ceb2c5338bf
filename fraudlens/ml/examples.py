"""Training example selection and reproducible dataset splits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from fraudlens.config import DEFAULT_FOREST, SEED, TRAIN_FRACTION, ForestParams
from fraudlens.functions.payments import is_trainable, label_counts
from fraudlens.schema import EVENT_TIME, FEATURES, LABEL
from fraudlens.session import bulk_settings
from fraudlens.workspace import staged

TRAIN, TEST = "train", "test"

_COPIES_PER_TASK = 100_000
_DRAW_BITS = 53


def usable(history: DataFrame) -> DataFrame:
    """Return payments with non-null, finite features and a 0 or 1 label, keeping duplicates."""
    return history.filter(is_trainable())


def select_examples(
    history: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the features, label and identifying columns of the usable rows."""
    return usable(history).select("txn_id", EVENT_TIME, *features, LABEL)


def with_feature_array(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``features``: the model's inputs in order, neither scaled nor encoded."""
    return rows.withColumn(
        "features", array(*(col(name).cast("double") for name in features))
    )


def split_examples(
    history: DataFrame, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Materialize the examples with a random ``split`` column, scanning ``history`` once."""
    return split_at_random(select_examples(history, params.features), seed=params.seed)


def split_at_random(
    rows: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Materialize rows with ``split``: ``train`` for about ``fraction`` of them, else ``test``."""
    split_expr = when(col("draw") < fraction, TRAIN).otherwise(TEST)
    with bulk_settings(rows.sparkSession):
        return _materialize_with_random_column(rows, "split", split_expr, seed)


def split_by_time(rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``split``: ``train`` before ``cutoff``, else ``test``."""
    return rows.withColumn(
        "split", when(col(EVENT_TIME) < cutoff, TRAIN).otherwise(TEST)
    )


def assign_folds(rows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Materialize rows with a random ``fold`` from 0 to ``folds - 1``."""
    return _materialize_with_random_column(
        rows, "fold", floor(col("draw") * folds), seed
    )


def filter_split(rows: DataFrame, split_name: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a DataFrame with a ``split`` column."""
    return rows.filter(col("split") == split_name)


def with_class_weight(rows: DataFrame) -> DataFrame:
    """Add ``weight`` to the ``train`` rows so that both classes have equal total weight."""
    num_fraud, num_legit = filter_split(rows, TRAIN).agg(*label_counts()).first()
    denominator = when(col(LABEL) == 1, 2.0 * num_fraud).otherwise(2.0 * num_legit)
    weight = try_divide(lit(num_fraud + num_legit), denominator)
    return rows.withColumn("weight", when(col("split") == TRAIN, weight))


def _materialize_with_random_column(
    rows: DataFrame, output_col: str, value_expr: Column, seed: int
) -> DataFrame:
    """Materialize rows with ``output_col``, computed by ``value_expr`` from each row's ``draw``.

    Duplicates are counted once, and a single task numbers the first chunk of each group. To limit
    skew, larger groups are detected from the staged counts and their remaining copies are
    repartitioned across tasks.
    """
    num_copies = col("_copies")
    chunk_start = col("_first")
    chunk_size = lit(_COPIES_PER_TASK)

    def expand_and_stage(chunks_df: DataFrame) -> DataFrame:
        copy_idx = explode(
            sequence(chunk_start, least(chunk_start + chunk_size - 1, num_copies))
        )
        numbered_df = chunks_df.withColumn("_copy", copy_idx).withColumn(
            "draw", _deterministic_uniform(rows, seed)
        )
        return staged(
            numbered_df.select(*rows.columns, num_copies, value_expr.alias("_drawn"))
        )

    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    staged_df = expand_and_stage(counts_df.withColumn("_first", lit(1)))
    skewed_df = staged_df.filter(num_copies > chunk_size).drop("_drawn")
    if skewed_df.count():
        remaining_df = skewed_df.distinct().withColumn(
            "_first", explode(sequence(chunk_size + 1, num_copies, chunk_size))
        )
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        staged_df = staged_df.union(
            expand_and_stage(
                remaining_df.repartition(num_partitions, "_first", *rows.columns)
            )
        )
    return staged_df.withColumn(output_col, col("_drawn")).drop("_copies", "_drawn")


def _deterministic_uniform(rows: DataFrame, seed: int) -> Column:
    """Hash each row and its duplicate index ``_copy`` to a uniform value in [0, 1).

    Unlike ``randomSplit``, this is stable across task retries, cluster sizes and file rewrites.
    Duplicates are split like any other rows and do not affect other rows' assignments. The label
    is excluded from the hash, so relabelling a payment does not change its assignment either.
    """
    hash_cols = [name for name in rows.columns if name != LABEL]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), "_copy", *hash_cols, *map(isnull, hash_cols))
    return shiftrightunsigned(row_hash, 64 - _DRAW_BITS) / 2**_DRAW_BITS
