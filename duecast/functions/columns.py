"""Helpers for column references and literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Reference a column by its exact name, even if it contains dots. Expressions are returned unchanged."""
    if isinstance(column, str):
        return F.col("`" + column.replace("`", "``") + "`")
    return column


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def seeded_hash(seed: int, purpose: str, *keys: ColumnLike) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash of the seed and the key columns.

    Unlike ``rand()``, the result is independent of the file layout and stable across task retries.
    ``purpose`` salts the hash so that, for example, a split and a shuffle with the same seed are independent.
    """
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *map(as_column, keys))


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero. The result stays exact beyond 2**53."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def multiply_exact(left: ColumnLike, right: Column | int) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return as_column(left).cast("decimal(18,0)") * F.lit(right).cast("decimal(18,0)")
