"""Data profiling reports on the size, completeness and distribution of a table."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from duecast.functions.dates import month_start
from duecast.functions.missing import finite_or_null, nan_to_null
from duecast.operators.buckets import fit_edges
from duecast.operators.copies import count_duplicates, with_file_group
from duecast.runtime import limit_sketch_partitions, materialize, create_local_dataframe

log = logging.getLogger(__name__)

QUALITY_SCHEMA = (
    "table_name string, column_name string, data_type string, missing_count bigint,"
    " missing_pct double, total_rows bigint, total_columns int, duplicate_rows bigint"
)
STATISTICS_SCHEMA = (
    "table_name string, column_name string, value_count bigint, mean_value double,"
    " std_value double, min_value double, max_value double, q25 double, q50 double, q75 double"
)


def quality_report(frame: DataFrame, table_name: str) -> DataFrame:
    """Report each column's type and missing values, along with the table's size and duplicate row count.

    Null and NaN both count as missing and compare equal; an empty string is not missing. A warning
    is logged for every column with missing values.

    The table is read twice. The first pass shuffles only a fingerprint per row. The second shuffles just
    the candidate duplicates and compares all their values, so the count is exact (see ``copies``).
    """
    aliases = [f"c{i}" for i in range(len(frame.columns))]
    float_cols = [
        name
        for name, field in zip(aliases, frame.schema)
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    normalized_df = with_file_group(frame, aliases).withColumns(
        {name: nan_to_null(name) for name in float_cols}
    )
    count_exprs = {"rows": F.count("*")} | {name: F.count(name) for name in aliases}
    counts_df = count_duplicates(
        normalized_df, row_fingerprint(normalized_df.select(aliases)), count_exprs
    )
    sum_exprs = [
        F.sum("rows"),
        F.expr("sum(if(may_repeat, 1, rows))"),
        *[F.expr(f"sum(rows - {name})") for name in aliases],
    ]
    total_rows, distinct_rows, *missing_counts = [
        total or 0 for total in counts_df.agg(*sum_exprs).collect()[0]
    ]

    report_rows = []
    for (name, dtype), missing_count in zip(frame.dtypes, missing_counts):
        missing_pct = 100 * missing_count / total_rows if total_rows else None
        if missing_count:
            log.warning(
                "%s.%s lacks %d values (%.1f%%)",
                table_name,
                name,
                missing_count,
                missing_pct,
            )
        report_rows.append(
            (
                table_name,
                name,
                dtype,
                missing_count,
                missing_pct,
                total_rows,
                len(aliases),
                total_rows - distinct_rows,
            )
        )
    return create_local_dataframe(frame.sparkSession, report_rows, QUALITY_SCHEMA)


def row_fingerprint(df: DataFrame) -> Column:
    """Return a 64-bit row hash. Columns containing maps are excluded because Spark cannot hash them."""
    return F.xxhash64(
        F.lit(0), *[name for name, dtype in df.dtypes if "map<" not in dtype]
    )


def column_statistics(
    frame: DataFrame, table_name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    Only finite values are included. Defaults to all numeric columns; columns not in the table are skipped.
    """
    if columns is None:
        columns = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, NumericType)
        ]
    columns = [name for name in columns if name in frame.columns]
    report_rows = []
    if columns:
        finite_values = [finite_or_null(name) for name in columns]
        moments = frame.agg(
            *[
                F.struct(F.count(value), F.avg(value), F.stddev_samp(value))
                for value in finite_values
            ]
        ).collect()[0]
        edges = fit_edges(
            frame, columns, 4, value_counts=[count for count, _, _ in moments]
        )
        for name, (count, mean, stddev) in zip(columns, moments):
            min_value, *quartiles, max_value = edges[name] or [None] * 5
            report_rows.append(
                (
                    table_name,
                    name,
                    count,
                    mean,
                    stddev,
                    min_value,
                    max_value,
                    *quartiles,
                )
            )
    return create_local_dataframe(frame.sparkSession, report_rows, STATISTICS_SCHEMA)


def class_distribution(frame: DataFrame, target_col: str = "target") -> DataFrame:
    """Count rows per ``split`` and class, per split, and overall; ``scope`` gives the aggregation level.

    ``share`` is a class's fraction of its split, or a split's fraction of all rows.
    """
    class_counts_df = materialize(
        frame.groupBy("split", nan_to_null(target_col).alias("target")).count()
    )
    split_sizes = dict(class_counts_df.groupBy("split").agg(F.sum("count")).collect())
    total_rows = sum(split_sizes.values())
    subtotals = [
        ("split", split, None, size, size / total_rows)
        for split, size in split_sizes.items()
    ]
    if total_rows:
        subtotals.append(("all", None, None, total_rows, 1.0))
    split_size = F.coalesce(
        *[
            F.when(F.col("split").eqNullSafe(split), size)
            for split, size in split_sizes.items()
        ],
        F.lit(1),
    )
    schema = "scope string, split string, target double, row_count bigint, share double"
    return create_local_dataframe(frame.sparkSession, subtotals, schema).union(
        class_counts_df.select(
            F.lit("class"), "split", "target", "count", F.col("count") / split_size
        )
    )


def monthly_profile(
    transactions_df: DataFrame, sketch_bits: int = 14, accuracy: int = 1000
) -> DataFrame:
    """Estimate distinct clients, distinct descriptions and amount quartiles per month using sketches.

    Only fixed-size sketches are shuffled. Distinct counts have a standard error of about
    ``2 ** (-sketch_bits / 2)``, and quartiles have a relative rank error of at most ``1 / accuracy``.
    """

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(name, sketch_bits))

    # Hash the values first, because the HLL sketch ignores empty strings.
    hashes = [
        F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)
        for name in ("client_id", "description")
    ]
    return (
        limit_sketch_partitions(transactions_df)
        .select(
            month_start("txn_date").alias("txn_month"),
            *hashes,
            finite_or_null("amount").alias("amount"),
        )
        .groupBy("txn_month")
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct("client_id").alias("distinct_clients"),
            estimate_distinct("description").alias("distinct_descriptions"),
            F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias(
                "quartiles"
            ),
        )
        .withColumns(
            {
                name: F.get("quartiles", i)
                for i, name in enumerate(("q25", "q50", "q75"))
            }
        )
        .drop("quartiles")
    )
