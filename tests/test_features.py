import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duecast.functions.offers import history_size_bucket, offer_month
from duecast.operators import buckets, profiling
from duecast.operators.batching import length_bucket
from duecast.operators.scaling import Normalizer
from duecast.plans.features import approx_bucket_edges
from duecast.plans.transactions import approx_monthly_profile
from tests.plain_python import exact_quantile_edges, read_rows
from tests.support import collect_sorted_tuples

ANY_OR_ADJACENT_FLOATS = st.floats(
    allow_nan=False, allow_infinity=False
) | st.sampled_from([1.0, 1.0 + 2**-52])


def assert_within_rank_error(
    estimate: float, sorted_values: list, quantile: float, relative_error: float
) -> None:
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + relative_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - relative_error) * len(sorted_values) - 1
    )


def finite_amounts(rows: list[dict]) -> list[float]:
    return sorted(
        row["amount"]
        for row in rows
        if row["amount"] is not None and math.isfinite(row["amount"])
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ANY_OR_ADJACENT_FLOATS, min_size=1, max_size=80), st.integers(1, 10))
def test_buckets_match_exact_quantiles(spark, values, bucket_count):
    df = spark.createDataFrame(
        [(value,) for value in [*values, None, math.nan]], "x double"
    )
    edges = buckets.fit_edges(df, ["x", "absent"], bucket_count)
    assert edges == {"x": buckets.fit_discrete_edges(df, "x", bucket_count)}

    inner_edges = exact_quantile_edges(values, bucket_count)[1:-1]
    bucket_ids = [
        row["x_bucket"]
        for row in buckets.apply_buckets(df, edges | {"absent": [0, 1]}).collect()
    ]
    assert bucket_ids == [
        sum(edge < value for edge in inner_edges) for value in values
    ] + [None, None]


def test_bucket_functions_at_boundary_values(spark):
    edges = [10.0, 20.0, 30.0, 40.0, 50.0]
    bucketed_df = spark.range(10, 60, 10).select(
        buckets.count_edges_below("id", edges),
        buckets.bucket_index("id", edges),
        length_bucket("id", edges),
        length_bucket("id", edges, wrap_shortest=False),
    )
    assert list(zip(*bucketed_df.collect())) == [
        (0, 1, 2, 3, 4),
        (0, 0, 1, 2, 3),
        (3, 0, 1, 2, 3),
        (0, 0, 1, 2, 3),
    ]


def test_edges_are_exact_when_cardinality_exceeds_histogram_limit(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_HISTOGRAM_VALUES", 5)
    assert buckets.fit_discrete_edges(spark.range(101), "id", 4) == [0, 25, 50, 75, 100]


def test_edges_round_trip_through_table(spark):
    edges = {"amount": [0.1, 0.1, 7.5], "age": [-1.0, 3.0]}
    assert buckets.edges_from_table(buckets.edges_to_table(spark, edges)) == edges


def test_age_counts_elapsed_days_not_calendar_days(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 3, 9, 23),), (datetime(2024, 3, 10, 13),)], "at timestamp_ntz"
    )
    assert [
        age
        for age, in df.select(
            buckets.age_in_days(df, "at", "2024-03-10 01:00:00")
        ).collect()
    ] == [0, -1]


def test_offer_features(spark):
    df = spark.createDataFrame(
        [("2024-12-31", 49), ("garbage", 50), (None, 900)], "day string, rows int"
    )
    assert [
        tuple(row)
        for row in df.select(offer_month("day"), history_size_bucket("rows")).collect()
    ] == [
        (11, 0),
        (0, 1),
        (0, 10),
    ]


def test_approx_edges_are_within_rank_error(spark, any_dir):
    transactions = read_rows(any_dir, "bank_txns")
    dates = [row["txn_date"] for row in transactions if row["txn_date"]]
    latest_date = max(dates, default=None)
    values = {
        "amount": finite_amounts(transactions),
        "age": sorted((latest_date - txn_date).days for txn_date in dates),
    }
    edges = approx_bucket_edges(spark, any_dir).collect()
    assert len(edges) == (22 if transactions else 0)
    for feature, edge_no, count, edge in edges:
        assert count == len(values[feature])
        assert_within_rank_error(edge, values[feature], edge_no / 10, 0.001)
        assert edge == {0: values[feature][0], 10: values[feature][-1]}.get(
            edge_no, edge
        )


def test_approx_monthly_profile_is_within_tolerance(spark, any_dir):
    rows_by_month = {}
    for row in read_rows(any_dir, "bank_txns"):
        rows_by_month.setdefault(
            row["txn_date"] and row["txn_date"].date().replace(day=1), []
        ).append(row)
    profile = approx_monthly_profile(spark, any_dir).collect()
    assert len(profile) == len(rows_by_month)
    for month in profile:
        rows = rows_by_month.pop(month.txn_month)
        assert month.row_count == len(rows)
        for estimate, column in (
            (month.distinct_clients, "client_id"),
            (month.distinct_descriptions, "description"),
        ):
            assert estimate == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.05, abs=2
            )
        for estimate, quantile in (
            (month.q25, 0.25),
            (month.q50, 0.5),
            (month.q75, 0.75),
        ):
            assert_within_rank_error(estimate, finite_amounts(rows), quantile, 0.01)


def test_normalizer_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = spark.range(10, 60, 10).withColumns(
        {"fee": F.lit(0.1), "gap": F.lit(None).cast("double")}
    )
    normalizer = Normalizer.from_table(
        Normalizer.fit(df, ["id", "fee", "gap"]).to_table(spark)
    )
    first_row = normalizer.transform(df).first()
    assert (first_row.id_z, first_row.fee_z, first_row.gap_z) == (
        pytest.approx(-20 / math.sqrt(200)),
        0.0,
        None,
    )


def test_normalizer_requires_fit_before_transform(spark):
    with pytest.raises(ValueError, match="fit"):
        Normalizer().transform(spark.range(1))


def test_profiling_warns_about_missing_values_and_detects_numeric_columns(
    spark, caplog
):
    rows = [(1, None, ""), (1, math.nan, ""), (3, 2.0, "")]
    df = spark.createDataFrame(rows, "`a.b` int, gap double, text string")
    report_df = profiling.quality_report(df, "sample")
    counts = collect_sorted_tuples(
        report_df, "column_name", "missing_count", "duplicate_rows"
    )
    assert counts == [("a.b", 0, 1), ("gap", 2, 1), ("text", 0, 1)]
    assert [record.getMessage() for record in caplog.records] == [
        "sample.gap lacks 2 values (66.7%)"
    ]
    stats_df = profiling.column_statistics(df, "sample")
    assert collect_sorted_tuples(stats_df, "column_name", "value_count", "q75") == [
        ("a.b", 3, 2.0),
        ("gap", 1, 2.0),
    ]
