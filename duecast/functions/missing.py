"""Helpers for normalizing missing values to null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column


def nan_to_null(column: ColumnLike) -> Column:
    return F.nanvl(as_column(column), F.lit(None))


def is_finite(column: ColumnLike) -> Column:
    """Check whether a value is finite. NaN also yields false, because Spark orders it above infinity."""
    return F.abs(as_column(column).cast("double")) < math.inf


def finite_or_null(column: ColumnLike) -> Column:
    """Cast a value to double, returning null if it is NaN or infinite."""
    return F.when(is_finite(column), as_column(column).cast("double"))


def is_labelled(target: ColumnLike = "target") -> Column:
    """Check whether the target is a valid label: 1 for default, 0 for non-default."""
    return as_column(target).isin(0, 1)
