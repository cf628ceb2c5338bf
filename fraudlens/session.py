"""Recommended Spark settings and SparkSession helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.schema import AMOUNT, EVENT_TIME, HEADERS

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Writes the Parquet statistics needed for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Applies skew join optimization even when the join feeds an aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keeps generated methods small enough for JIT compilation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Prevents a large batch for another sink from blocking a counter refresh.
    "spark.scheduler.mode": "FAIR",
    # Prevents checkpoints from accumulating in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Saves several calls to the JVM for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}


def get_job_session(name: str) -> SparkSession:
    """Return the session for a submitted job; the launcher sets the master and resources."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    settings = {
        **RECOMMENDED_SETTINGS,
        **_LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(overrides or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("fraudlens")
    return builder.config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bulk_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for large table rewrites, without overriding existing settings.

    Each ``with`` block unsets only the settings it applied, so blocks can nest or overlap across
    threads and still restore the original session configuration.
    """
    settings = {
        # The default, INT96, is slower both to write and to read.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # The next stage can split a file across tasks only at row group boundaries.
        "parquet.block.size": str(16 * 2**20),
        # With about one task per core, most cores sit idle while the last few tasks run.
        "spark.sql.files.minPartitionNum": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        # On high-cardinality columns, dictionary encoding saves too little space to justify the time.
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in (*HEADERS, AMOUNT, EVENT_TIME)
        },
    }
    missing_settings = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in missing_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Assign the jobs and streams started inside a ``with`` block to a fair scheduler pool."""
    sc = spark.sparkContext
    property_key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(property_key)
    sc.setLocalProperty(property_key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(property_key, previous_pool)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run the Spark jobs of each ``func(item)`` concurrently and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as run metrics; missing fields become null."""
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
