"""Helpers for joins and window functions over skewed keys."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fraudlens.workspace import cached, checkpoint_and_measure

BROADCAST_LIMIT_BYTES = 128 * 2**20

#: Eagerly materializes a DataFrame and prepares it for a join, like :func:`lookup_side`.
Prepare = Callable[[DataFrame], DataFrame]

# Lower and upper bounds on the default row count above which a key is considered hot.
_HOT_KEY_ROWS = (250_000, 5_000_000)
# Broadcast up to this many hot keys regardless of session config, because a shuffle would send
# all rows of each hot key to one partition.
_FEW_HOT_KEYS = 1_000

# Aggregate type -> (aggregate function, function that merges two nullable partial results).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def lookup_side(frame: DataFrame) -> DataFrame:
    """Prepare a DataFrame as the lookup side of a join with a large table.

    The DataFrame is checkpointed and its size estimated first. If it is small, it is broadcast
    to avoid shuffling the large side. Otherwise both sides feed the join through a plain shuffle,
    the only plan shape in which adaptive query execution can split a hot key across tasks.
    """
    return _broadcast_if_small(
        *checkpoint_and_measure(frame, _estimate_bytes(struct("*"), frame.schema))
    )


@contextmanager
def cached_lookups() -> Iterator[Prepare]:
    """Yield a :func:`lookup_side` variant for micro-batches that caches instead of checkpointing.

    Cached DataFrames are released when the context exits.
    """
    with ExitStack() as stack:

        def prepare(frame: DataFrame) -> DataFrame:
            row_sizes = stack.enter_context(cached(frame)).select(
                _estimate_bytes(struct("*"), frame.schema)
            )
            return _broadcast_if_small(
                frame, row_sizes.toDF("size").agg(F.sum("size")).first()[0] or 0
            )

        yield prepare


def find_hot_keys(
    df: DataFrame, key: str, hot_rows: int | None = None
) -> DataFrame | None:
    """Return the values of ``key`` with more than ``hot_rows`` rows, or ``None`` if there are none.

    The default threshold is twice the average rows per core, clamped to ``_HOT_KEY_ROWS``.
    """
    total_rows = df.count()
    if hot_rows is None:
        min_threshold, max_threshold = _HOT_KEY_ROWS
        rows_per_core = total_rows // df.sparkSession.sparkContext.defaultParallelism
        hot_rows = min(max(2 * rows_per_core, min_threshold), max_threshold)
    if total_rows <= hot_rows:
        return None
    key_counts = df.groupBy(key).count()
    hot_keys, num_hot_keys = checkpoint_and_measure(
        key_counts.filter(col("count") > hot_rows).select(key)
    )
    if not num_hot_keys:
        return None
    return (
        broadcast(hot_keys) if num_hot_keys <= _FEW_HOT_KEYS else lookup_side(hot_keys)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    aggregates: Mapping[str, tuple[str, Column | str]],
    include_current: bool = True,
) -> DataFrame:
    """Add running sums, minima or maxima per key without sending all of a key's rows to one task.

    ``block`` must be non-decreasing in ``order_by`` order. Each block is scanned independently,
    then merged with the prefix aggregate of earlier blocks, computed from one row per block.
    ``aggregates`` maps each new column to ``("sum" | "min" | "max", input)``. Keys must not be
    null.
    """
    group_cols = ["_block", *keys]
    with_block = df.withColumn("_block", block)
    start = Window.unboundedPreceding
    prefix_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(start, -1)
    block_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(start, 0 if include_current else -1)
    )
    block_aggs = []
    prefix_aggs = []
    local_aggs = {}
    merged_aggs = {}
    for name, (agg_type, value) in aggregates.items():
        aggregate, merge = _RUNNING_AGGREGATES[agg_type]
        block_aggs.append(aggregate(value).alias(name))
        prefix_aggs.append(
            aggregate(name).over(prefix_window).alias(f"_carried_{name}")
        )
        local_aggs[name] = aggregate(value).over(block_window)
        merged_aggs[name] = merge(col(name), col(f"_carried_{name}"))
    prefixes = (
        with_block.groupBy(*group_cols)
        .agg(*block_aggs)
        .select(*group_cols, *prefix_aggs)
    )
    joined = with_block.withColumns(local_aggs).join(prefixes, group_cols, "left")
    return joined.withColumns(merged_aggs).select(*df.columns, *aggregates)


def _broadcast_if_small(frame: DataFrame, size_bytes: int) -> DataFrame:
    broadcast_disabled = (
        frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] == "-"
    )
    return (
        frame
        if broadcast_disabled or size_bytes > BROADCAST_LIMIT_BYTES
        else broadcast(frame)
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in a join's hash table, in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(24),
        )
    if isinstance(data_type, ArrayType):
        item_sizes = transform(
            value, lambda item: _estimate_bytes(item, data_type.elementType)
        )
        return 24 + zeroifnull(
            F.aggregate(item_sizes, lit(0), lambda acc, size: acc + size)
        )
    if isinstance(data_type, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value))
    return lit(8)
