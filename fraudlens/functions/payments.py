"""Predicates and aggregates over payment columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from fraudlens.schema import AMOUNT, FEATURES, LABEL


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input yields null."""
    return F.abs(col_name) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def finite_sum(col_name: str = AMOUNT) -> Column:
    """Sum the finite values of a column, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(col_name)), lit(0.0))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a count column over rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(col_name))), lit(0))


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all of the columns are non-null."""
    return reduce(operator.and_, (isnotnull(name) for name in col_names))


def all_null(col_names: Iterable[str]) -> Column:
    """Check that all of the columns are null."""
    return reduce(operator.and_, (isnull(name) for name in col_names))


def null_column_names(col_names: Iterable[str]) -> Column:
    """Return the names of the null columns as a comma-separated string."""
    return concat_ws(",", *(when(isnull(name), name) for name in col_names))


def is_scorable() -> Column:
    """Check that a payment can be scored: all features are non-null and the amount is finite."""
    return all_not_null(FEATURES) & is_finite(AMOUNT)


def has_valid_label() -> Column:
    """Check that the label is non-null and either 0 (legitimate) or 1 (fraud)."""
    return isnotnull(LABEL) & col(LABEL).isin(0, 1)


def is_trainable() -> Column:
    """Check that a payment can be used for training."""
    return is_scorable() & has_valid_label()


def label_counts() -> list[Column]:
    """Return aggregates counting rows labelled 1 (``frauds``) and 0 (``legitimate``)."""
    label = col(LABEL)
    return [
        count_if(label == 1).alias("frauds"),
        count_if(label == 0).alias("legitimate"),
    ]
