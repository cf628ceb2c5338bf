"""Binning expressions for numeric columns."""

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

_MAX_LISTED_INTEGERS = 1024


def bin_number(name: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ascending ``edges`` strictly below the column value."""
    return expr(
        _binary_search_sql(name, edges, [str(index) for index in range(len(edges) + 1)])
    )


def integer_bin_number(name: str, edges: Sequence[float]) -> Column:
    """Compute :func:`bin_number` for an integer column, using an array lookup for narrow ranges.

    The lookup generates a tenth as much code, which matters because the JVM does not JIT-compile
    methods larger than 8,000 bytes.
    """
    if not (
        len(edges)
        and abs(edges[0]) < 2**31
        and edges[-1] - edges[0] < _MAX_LISTED_INTEGERS
    ):
        return bin_number(name, edges)
    low = math.floor(edges[0])
    high = math.floor(edges[-1]) + 1
    bins = ", ".join(str(bisect_left(edges, value)) for value in range(low, high + 1))
    return expr(
        f"get(array({bins}), int(least(greatest(`{name}`, {low}), {high}) - ({low})))"
    )


def bin_number_for_column(df: DataFrame, name: str, edges: Sequence[float]) -> Column:
    """Compute :func:`bin_number` with the most compact expression for the column's data type."""
    is_integral = isinstance(df.schema[name].dataType, IntegralType)
    return (integer_bin_number if is_integral else bin_number)(name, edges)


def bin_upper_edge(name: str, edges: Sequence[float]) -> Column:
    """Return the first of the ascending ``edges`` at or above the column value, or infinity.

    The binary search runs as a loop, so the generated code does not grow with the number of edges.
    """
    edges_sql = f"array({', '.join(map(_double_literal_sql, [*edges, math.inf]))})"
    steps = ", ".join(str(2**power) for power in range(len(edges).bit_length(), -1, -1))
    next_index = (
        f"if(get({edges_sql}, below + step - 1) < `{name}`, below + step, below)"
    )
    return expr(
        f"get({edges_sql}, aggregate(array({steps}), 0, (below, step) -> {next_index}))"
    )


def _binary_search_sql(name: str, edges: Sequence[float], results: list[str]) -> str:
    """Unroll a binary search over ``edges`` into nested SQL conditionals."""
    if not len(edges):
        return results[0]
    middle = len(edges) // 2
    lower = _binary_search_sql(name, edges[:middle], results[: middle + 1])
    upper = _binary_search_sql(name, edges[middle + 1 :], results[middle + 1 :])
    return f"if(`{name}` <= {_double_literal_sql(edges[middle])}, {lower}, {upper})"


def _double_literal_sql(number: float) -> str:
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"
