"""Z-score standardization of numeric features, using statistics that are fitted once and reused."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, array_literal, as_column
from duecast.functions.missing import finite_or_null
from duecast.runtime import create_local_dataframe

STATISTICS_SCHEMA = "dim_no int, feature string, value_count bigint, mean_value double, std_value double"


class Moments(NamedTuple):
    feature: str
    value_count: int
    mean: float | None
    deviation: float | None


@dataclass(frozen=True)
class Normalizer:
    """Standardizes each feature to ``(value - mean) / deviation``.

    Uses the population standard deviation, or 1 when all values are equal, so a constant feature
    becomes zeros. Missing and infinite values are ignored when fitting and transformed to null.
    """

    moments: tuple[Moments, ...] | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Normalizer":
        """Fit one feature per column."""
        stats = df.agg(*[_moments(finite_or_null(name)) for name in columns]).collect()[
            0
        ]
        return cls(
            tuple(Moments(name, *values) for name, values in zip(columns, stats))
        )

    @classmethod
    def fit_vectors(cls, df: DataFrame, vector: ColumnLike) -> "Normalizer":
        """Fit one feature per position of a fixed-length array."""
        exploded_df = df.select(
            F.posexplode(as_column(vector)).alias("position", "value")
        )
        stats = sorted(
            exploded_df.groupBy("position")
            .agg(_moments(finite_or_null("value")))
            .collect()
        )
        return cls(tuple(Moments(str(position), *values) for position, values in stats))

    def transform(self, df: DataFrame, suffix: str = "_z") -> DataFrame:
        """Add a standardized ``<column><suffix>`` for each fitted column."""
        return df.withColumns(
            {
                f"{name}{suffix}": (finite_or_null(name) - F.lit(mean)) / F.lit(stddev)
                for name, _, mean, stddev in self._fitted()
            }
        )

    def transform_vector(self, vector: ColumnLike) -> Column:
        """Standardize an array with one element per fitted feature."""
        scales = array_literal(
            [[stats.mean, stats.deviation] for stats in self._fitted()], "array<double>"
        )
        return F.zip_with(
            as_column(vector),
            scales,
            lambda value, scale: (finite_or_null(value) - scale[0]) / scale[1],
        )

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and standard deviations for a neural network; NaN where nothing was fitted.

        Casting to float32 drops the least significant digits, which vary with summation order. The
        floor on the standard deviation avoids amplifying that rounding in a nearly constant feature.
        """
        means, stddevs = np.array(
            [[stats.mean, stats.deviation] for stats in self._fitted()], np.float32
        ).T
        return means, np.maximum(stddevs, 1e-5 * np.maximum(np.abs(means), 1))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, *moments) for i, moments in enumerate(self._fitted())]
        return create_local_dataframe(spark, rows, STATISTICS_SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> "Normalizer":
        return cls(tuple(Moments(*row[1:]) for row in sorted(stats_df.collect())))

    def _fitted(self) -> tuple[Moments, ...]:
        if self.moments is None:
            raise ValueError(
                "This normalizer has no statistics yet; fit or load it before use"
            )
        return self.moments


def _moments(value: Column) -> Column:
    is_constant = (F.min(value) == F.max(value)) | (F.stddev_pop(value) == 0)
    return F.struct(
        F.count(value),
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)),
        F.when(is_constant, 1.0).otherwise(F.stddev_pop(value)),
    )
