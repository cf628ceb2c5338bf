"""Helpers for running Arrow and NumPy code on DataFrame partitions with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.llm.arrays import lengths_to_offsets, run_offsets

CHUNK_BYTES = 2**20

_VALUES_PER_ROW = 4096
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

Batches = Iterable[pa.RecordBatch]
# Factory called once per task; returns the function to apply to each chunk of texts.
TextWorker = Callable[[], Callable[[pa.Array], Sequence]]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into (start, end) ranges, each smaller than ``limit`` excluding its last row."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def iter_chunks(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks with about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[start:end]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    fields: str | StructType,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain columns, which are cast to ``fields``."""
    schema = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return _map_in_arrow(df, map_partition, schema)


def map_texts(
    docs: DataFrame,
    init_worker: TextWorker,
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute ``fields`` from each row's text, passing through the ``keep`` columns."""

    def map_partition(batches: Batches) -> Iterator[Sequence]:
        compute_columns = init_worker()
        for chunk in iter_chunks(batches, limit=chunk_bytes):
            yield *chunk.columns[:-1], *compute_columns(chunk["text"])

    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(fields)])
    return map_batches(
        docs.select(*keep, sanitize_text().alias("text")), map_partition, schema
    )


def filter_by_text(
    docs: DataFrame, init_worker: TextWorker, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the rows whose text satisfies a predicate, unchanged and without a shuffle."""

    def filter_partition(batches: Batches) -> Batches:
        predicate = init_worker()
        for chunk in iter_chunks(batches, limit=chunk_bytes):
            yield chunk.drop_columns("text").filter(predicate(chunk["text"]))

    renamed_df = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    input_df = renamed_df.withColumn(
        "text", sanitize_text(renamed_df[docs.columns.index("text")])
    )
    return _map_in_arrow(input_df, filter_partition, renamed_df.schema).toDF(
        *docs.columns
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    fields: str,
    *order_by: Column,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch with its group offsets.

    Each group is sorted by ``order_by``. Unlike ``applyInArrow``, this handles many small groups
    per call. The keys must be integers, and the caller must ensure that group sizes are bounded.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def map_partition(batches: Batches) -> Iterator[Sequence]:
        carryover = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*carryover, batch])
            group_starts = get_group_offsets(batch)[:-1]
            carryover = [batch[group_starts[-1] :]]
            if group_starts[-1]:
                yield from func(batch[: group_starts[-1]], group_starts)
        for batch in carryover:
            yield from func(batch, get_group_offsets(batch))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        map_partition,
        fields,
    )


def sum_over_tasks(
    docs: DataFrame, func: Callable[[Iterator[pa.Array]], np.ndarray], size: int
) -> np.ndarray:
    """Compute an array of length ``size`` from each partition's texts and sum them element-wise.

    The arrays are summed in slices on the executors, so the driver collects only one array.
    """

    def compute_slices(batches: Batches) -> Iterator[Sequence]:
        values = func(chunk["text"] for chunk in iter_chunks(batches)).astype(
            np.float64
        )
        starts = range(0, size, _VALUES_PER_ROW)
        yield list(starts), [
            values[start : start + _VALUES_PER_ROW] for start in starts
        ]

    def sum_slices(batches: Batches) -> Iterator[Sequence]:
        sums = {}
        for batch in batches:
            for start, part in zip(batch["start"].to_pylist(), batch["part"]):
                sums[start] = sums.get(start, 0) + part.values.to_numpy()
        yield list(sums), list(sums.values())

    schema = "start int, part array<double>"
    partial_df = map_batches(
        docs.select(sanitize_text().alias("text")), compute_slices, schema
    )
    totals = (
        map_batches(partial_df.repartition("start"), sum_slices, schema)
        .toArrow()
        .sort_by("start")
    )
    return pc.list_flatten(totals["part"]).to_numpy() if len(totals) else np.zeros(size)


def _map_in_arrow(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` with low off-heap memory usage.

    Each batch is copied several times on its way to Python, so this sets a small batch size on the
    session unless one is already configured. Python workers are reused across tasks, so each task
    releases unused Arrow memory when it finishes.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)
