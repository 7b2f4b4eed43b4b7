"""Quantile bucketing: fit bucket edges and assign values to buckets.

Edge ``i`` of ``k`` lies at position ``i * (n - 1) / k`` of the ``n`` sorted values, interpolated
linearly, so the first edge is the minimum and the last the maximum. Duplicate edges are kept. Missing and
infinite values are excluded from fitting and get a null bucket. A value equal to an edge is in the lower bucket.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duecast.functions.columns import (
    ColumnLike,
    array_literal,
    as_column,
    integer_divide,
)
from duecast.functions.dates import MICROS_PER_DAY, age_days, epoch_micros, timestamp
from duecast.functions.missing import finite_or_null, is_finite
from duecast.operators.ordering import get_keys_at_positions
from duecast.runtime import (
    run_concurrently,
    limit_sketch_partitions,
    materialize,
    create_local_dataframe,
)

NUM_BUCKETS = 10
HISTORY_FEATURES = ("amount", "age")
MAX_HISTOGRAM_VALUES = 50_000
SKETCH_ACCURACY = 5000
EDGES_SCHEMA = "feature string, edge_no int, edge double"

Edges = dict[str, list[float]]


def fit_edges(
    df: DataFrame,
    features: Sequence[str],
    num_buckets: int = NUM_BUCKETS,
    value_counts: Sequence[int] | None = None,
) -> Edges:
    """Compute exact quantile edges at any cardinality, sharing the same passes across all features.

    Features missing from ``df`` are skipped, and a feature without values gets no edges. Pass
    ``value_counts`` if the number of finite values of each present feature is already known.
    """
    features = [name for name in features if name in df.columns]
    if not features:
        return {}
    value_columns = [finite_or_null(name) for name in features]
    counts = value_counts or df.agg(*map(F.count, value_columns)).collect()[0]
    # When sorted by feature and value, each feature's offset is the total count of the preceding features.
    offsets = [0, *accumulate(counts)]
    unpivoted_df = df.select(
        F.posexplode(F.array(*value_columns)).alias("feature", "value")
    ).dropna()
    positions = [
        offset + round_fn(position)
        for offset, count in zip(offsets, counts)
        for position in _edge_positions(count, num_buckets)
        for round_fn in (math.floor, math.ceil)
    ]
    keys_by_position = get_keys_at_positions(
        unpivoted_df, ["feature", "value"], positions, offsets[-1]
    )
    return {
        name: _interpolate(
            lambda index, offset=offset: keys_by_position[offset + index].values[1],
            count,
            num_buckets,
        )
        for name, offset, count in zip(features, offsets, counts)
    }


def fit_discrete_edges(
    df: DataFrame, value: ColumnLike, num_buckets: int = NUM_BUCKETS
) -> list[float]:
    """Compute exact edges in one pass for a low-cardinality value, such as a length or an age in days.

    Falls back to ``fit_edges`` above ``MAX_HISTOGRAM_VALUES`` distinct values.
    """
    values_df = df.select(finite_or_null(value).alias("value"))
    histogram = (
        values_df.groupBy("value").count().limit(MAX_HISTOGRAM_VALUES + 1).collect()
    )
    if len(histogram) > MAX_HISTOGRAM_VALUES:
        return fit_edges(values_df, ["value"], num_buckets)["value"]
    histogram = sorted(row for row in histogram if row["value"] is not None)
    cum_counts = list(accumulate(row["count"] for row in histogram))
    return _interpolate(
        lambda i: histogram[bisect_right(cum_counts, i)]["value"],
        cum_counts[-1] if cum_counts else 0,
        num_buckets,
    )


def _edge_positions(count: int, num_buckets: int) -> list[Fraction]:
    if num_buckets < 1:
        raise ValueError(f"At least one bucket is needed, not {num_buckets}")
    edge_indices = range(num_buckets + 1) if count else ()
    return [Fraction(index * (count - 1), num_buckets) for index in edge_indices]


def _interpolate(
    value_at: Callable[[int], float], count: int, num_buckets: int
) -> list[float]:
    """Interpolate the edges, rounding each down to the nearest double so that ``edge < x`` stays exact."""
    edges = []
    for position in _edge_positions(count, num_buckets):
        low = Fraction(value_at(math.floor(position)))
        high = Fraction(value_at(math.ceil(position)))
        exact = low + (high - low) * (position % 1)
        nearest = float(exact)
        edges.append(
            nearest if nearest <= exact else math.nextafter(nearest, -math.inf)
        )
    return edges


def max_timestamp(df: DataFrame, date_column: str) -> Column:
    """Return the column's maximum timestamp as a literal, or an arbitrary one if it has no non-null values."""
    latest = df.agg(F.max(date_column).cast("string")).collect()[0][0]
    return timestamp(latest or "1970-01-01")


def age_in_days(
    df: DataFrame, date_column: str, scoring_time: date | str | None = None
) -> Column:
    """Return the age in whole days as of ``scoring_time``, which defaults to the latest date in ``df``."""
    return age_days(
        date_column,
        timestamp(scoring_time) if scoring_time else max_timestamp(df, date_column),
    )


def bucket_amount_and_age(
    transactions: DataFrame, num_buckets: int = NUM_BUCKETS
) -> tuple[DataFrame, Edges]:
    """Add ``amount_bucket`` and ``age_bucket`` where their source columns exist, and also return the edges."""
    tasks = [lambda: fit_edges(transactions, ["amount"], num_buckets)]
    if "txn_date" in transactions.columns:
        transactions = transactions.withColumn(
            "age", age_in_days(transactions, "txn_date")
        )
        tasks.append(
            lambda: {"age": fit_discrete_edges(transactions, "age", num_buckets)}
        )
    edges = {
        name: fitted
        for result in run_concurrently(transactions.sparkSession, tasks)
        for name, fitted in result.items()
    }
    return apply_buckets(transactions, edges), edges


def sketch_amount_and_age_edges(
    transactions: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Approximate the ``amount`` and ``age`` edges in one pass, with relative rank error up to ``1 / accuracy``.

    Age decreases as the date increases, so the age edges are derived from the reversed date edges.
    """
    probabilities = array_literal(
        [index / num_buckets for index in range(1, num_buckets)], "double"
    )

    def approximate_edges(value: Column) -> Column:
        inner_edges = F.percentile_approx(value, probabilities, accuracy)
        edges = F.concat(F.array(F.min(value)), inner_edges, F.array(F.max(value)))
        return F.struct(F.count(value).alias("count"), edges.alias("edges"))

    def build_feature(name: str, count: str, edges: Column) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.col(count).alias("value_count"),
            edges.cast("array<double>").alias("edges"),
        )

    latest_ts = F.element_at("time.edges", -1)
    age_edges = F.transform(
        F.reverse("time.edges"),
        lambda ts: integer_divide(latest_ts - ts, MICROS_PER_DAY),
    )
    features = F.array(
        build_feature("amount", "amount.count", F.col("amount.edges")),
        build_feature("age", "time.count", age_edges),
    )
    return (
        limit_sketch_partitions(transactions)
        .select(
            finite_or_null("amount").alias("amount"),
            epoch_micros("txn_date").alias("time"),
        )
        .agg(
            approximate_edges(F.col("amount")).alias("amount"),
            approximate_edges(F.col("time")).alias("time"),
        )
        .select(F.inline(features))
        .select(
            "feature", "value_count", F.posexplode("edges").alias("edge_no", "edge")
        )
        .select("feature", "edge_no", "value_count", "edge")
    )


def count_edges_below(value: ColumnLike, edges: Sequence[float]) -> Column:
    """Count the sorted ``edges`` strictly below the value using binary search."""
    value = as_column(value)

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value > edges[middle], search(middle + 1, high)).otherwise(
            search(low, middle)
        )

    return F.when(is_finite(value), search(0, len(edges)))


def bucket_index(value: ColumnLike, edges: Sequence[float]) -> Column:
    """Return the zero-based bucket, or null without edges. Out-of-range values are clamped to the outer buckets."""
    return count_edges_below(value, edges[1:-1]) if edges else F.lit(None).cast("int")


def bucket_by_rank(
    rows_below: Column, rows: Column, num_buckets: int = NUM_BUCKETS
) -> Column:
    """Compute a fitted value's bucket from the number of fitted values strictly below it.

    An edge is below the value exactly when its position is below ``rows_below``, so groups
    can be bucketed independently without computing their edges.
    """
    inner_edges_below = integer_divide(rows_below * num_buckets - 1, rows - 1)
    return F.when(rows_below == 0, 0).otherwise(inner_edges_below).cast("int")


def apply_buckets(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add ``<feature>_bucket`` for each fitted feature in ``df``, or ``<feature>_buckets`` for an array column."""

    def bucketize_array(column_name: str, feature_edges: Sequence[float]) -> Column:
        return F.transform(
            as_column(column_name), lambda value: bucket_index(value, feature_edges)
        )

    bucket_columns = {}
    for name in (name for name in edges if name in df.columns):
        if isinstance(df.schema[name].dataType, ArrayType):
            bucket_columns[f"{name}_buckets"] = bucketize_array(name, edges[name])
        else:
            bucket_columns[f"{name}_bucket"] = bucket_index(name, edges[name])
    return df.withColumns(bucket_columns)


def history_feature_columns(scoring_time: ColumnLike) -> dict[str, Column]:
    """Build the ``amount`` and ``age`` array columns from a row's ``transactions``.

    Ages are whole days before ``scoring_time`` or, where that is null, before the history's latest date.
    """
    dates = F.col("transactions.txn_date")
    reference_time = F.coalesce(as_column(scoring_time), F.array_max(dates))
    ages = F.zip_with(
        dates, F.array_repeat(reference_time, F.array_size(dates)), age_days
    )
    return {"amount": F.col("transactions.amount"), "age": ages}


def fit_history_edges(
    histories: DataFrame, scoring_time: ColumnLike, num_buckets: int = NUM_BUCKETS
) -> Edges:
    """Compute exact edges for ``history_feature_columns``, counting a transaction once per history containing it."""
    feature_columns = history_feature_columns(scoring_time)
    exploded_df = materialize(
        histories.withColumns(feature_columns).select(
            F.inline(F.arrays_zip(*feature_columns))
        )
    )
    return fit_edges(exploded_df, list(feature_columns), num_buckets)


def edges_to_table(
    spark: SparkSession, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    rows = [
        (name, *edge)
        for name, feature_edges in edges.items()
        for edge in enumerate(feature_edges)
    ]
    return create_local_dataframe(spark, rows, EDGES_SCHEMA).coalesce(1)


def edges_from_table(table: DataFrame, features: Sequence[str] = ()) -> Edges:
    """Load saved edges. Any of ``features`` that had no values to fit maps to an empty list."""
    edges: Edges = {name: [] for name in features}
    for feature, _, edge in sorted(
        table.select("feature", "edge_no", "edge").collect()
    ):
        edges.setdefault(feature, []).append(edge)
    return edges
