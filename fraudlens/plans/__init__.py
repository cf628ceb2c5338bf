"""Predefined queries. Each takes a Spark session and the directory of the input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. Each module has a companion ``<module>_sql.py`` with reference DuckDB SQL that
defines the exact results the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import (
    accounts,
    backtests,
    counters,
    evaluation,
    history,
    ingest,
    scoring,
    training,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries keyed by name, in module order."""
    query_modules = (
        ingest,
        history,
        counters,
        accounts,
        scoring,
        backtests,
        training,
        evaluation,
    )
    return {
        name: member
        for module in query_modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
