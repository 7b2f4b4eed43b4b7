import logging
import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.operators import splits, weights
from duecast.operators.balancing import rebalance
from duecast.plans import sampling
from duecast.sources.tables import read_table
from tests.plain_python import read_rows, assign_split_names
from tests.support import assert_same_rows, physical_plan, collect_sorted_tuples


@pytest.mark.parametrize(
    "shares", [(0.6, 0.3, 0.2), (1.2, -0.2, 0.0), (math.nan, 0.5, 0.5)]
)
def test_rejects_invalid_split_ratios(shares):
    with pytest.raises(ValueError, match="add up"):
        splits.SplitRatios(*shares)


@pytest.mark.parametrize("rows", [1, 2, 4, 9, 10])
def test_split_sizes_are_exact_for_small_tables(spark, rows):
    assert [
        split
        for _, split in collect_sorted_tuples(
            splits.split_in_order(spark.range(rows), ["id"])
        )
    ] == assign_split_names(rows)


@pytest.mark.parametrize(
    ("shares", "sizes"),
    [((0.7, 0.2, 0.1), (63, 18, 9)), ((1, 0, 0), (90, 0, 0)), ((0, 0, 1), (0, 0, 90))],
)
def test_split_respects_custom_ratios(spark, shares, sizes):
    split_df = splits.split_random(
        spark.range(90).selectExpr("string(id) AS id"),
        "id",
        splits.SplitRatios(*shares),
    )
    counts = Counter(row.split for row in split_df.collect())
    assert (counts["train"], counts["val"], counts["test"]) == sizes


def test_remainder_goes_to_validation_when_test_ratio_is_zero(spark):
    split_df = splits.split_in_order(
        spark.range(9), ["id"], splits.SplitRatios(0.6, 0.4, 0)
    )
    assert [split for _, split in collect_sorted_tuples(split_df)] == ["train"] * 5 + [
        "val"
    ] * 4


def test_split_sizes_are_exact_when_duplicates_span_both_boundaries(spark):
    duplicates_df = spark.range(1000).select(F.expr("if(id < 5, id, 7) AS key"))
    assert Counter(
        row.split for row in splits.split_in_order(duplicates_df, ["key"]).collect()
    ) == Counter(assign_split_names(1000))


def test_random_split_does_not_shuffle(spark, bank_dir):
    assert "Exchange" not in physical_plan(sampling.split_random(spark, bank_dir))


def test_explicit_cutoff_overrides_median_date(spark):
    dates_df = spark.createDataFrame(
        [(datetime(2024, 1, day),) for day in (1, 2, 3)] + [(None,)], "at timestamp_ntz"
    )
    assert [
        side for _, side in collect_sorted_tuples(splits.split_by_date(dates_df, "at"))
    ] == ["before", "after", "after"]
    assert [
        side
        for _, side in collect_sorted_tuples(
            splits.split_by_date(dates_df, "at", "2024-01-03")
        )
    ] == ["before", "before", "after"]


def test_random_split_is_exact_and_independent_of_id_order(spark, any_dir):
    split_names = [
        split
        for _, split in collect_sorted_tuples(sampling.split_random(spark, any_dir))
    ]
    assert Counter(split_names) == Counter(
        assign_split_names(len(read_rows(any_dir, "loan_applications")))
    )
    for decile in filter(len, np.array_split(split_names, 10)):
        assert abs(np.mean(decile == "train") - 0.6) < 2.5 / math.sqrt(len(decile))


def test_stratified_split_preserves_class_proportions(spark, any_dir):
    split_rows = sampling.split_stratified(spark, any_dir).collect()
    targets = [row["target"] for row in read_rows(any_dir, "loan_applications")]
    class_counts = Counter(
        target for target in targets if target is not None and not math.isnan(target)
    )
    assert Counter(row.target for row in split_rows) == class_counts

    holdout_counts = Counter(row.target for row in split_rows if row.split != "train")
    test_counts = Counter(row.target for row in split_rows if row.split == "test")
    assert holdout_counts.total() == -(-2 * len(split_rows) // 5)
    assert test_counts.total() == -(-holdout_counts.total() // 2)
    for target, count in class_counts.items():
        assert (
            abs(
                holdout_counts[target]
                - count * holdout_counts.total() / len(split_rows)
            )
            < 1
        )
        assert (
            abs(
                test_counts[target]
                - holdout_counts[target] * test_counts.total() / holdout_counts.total()
            )
            < 1
        )


def test_approximate_split_assigns_equal_dates_to_same_split(spark, filled_dir, caplog):
    with caplog.at_level(logging.INFO, "duecast"):
        split_rows = sampling.approx_split_temporal(spark, filled_dir).collect()
    assert "Cut at" in caplog.text
    assert {row.split for row in split_rows if row.txn_date is None} == {"test"}
    dated_rows = [row for row in split_rows if row.txn_date]
    for quantile, earlier_splits in ((0.6, {"train"}), (0.8, {"train", "val"})):
        cutoff = max(row.txn_date for row in dated_rows if row.split in earlier_splits)
        assert all(
            (row.txn_date <= cutoff) == (row.split in earlier_splits)
            for row in dated_rows
        )
        assert (
            sum(row.txn_date < cutoff for row in dated_rows)
            <= (quantile + 0.001) * len(dated_rows) + 1
        )
        assert (
            sum(row.txn_date <= cutoff for row in dated_rows)
            >= (quantile - 0.001) * len(dated_rows) - 1
        )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df, seed: splits.split_random(df, "application_id", seed=seed),
        lambda df, seed: splits.split_stratified(df, "application_id", seed=seed),
        lambda df, seed: rebalance(df, "application_id", "oversample", seed=seed),
    ],
    ids=["random", "stratified", "oversample"],
)
def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, awkward_dir, operation
):
    df = (
        read_table(spark, awkward_dir, "loan_applications")
        .select("application_id", "target")
        .dropna()
    )
    reordered_df = df.orderBy(F.desc("application_id")).repartition(5)
    assert_same_rows(operation(reordered_df, 42), operation(df, 42))
    assert collect_sorted_tuples(operation(df, 43)) != collect_sorted_tuples(
        operation(df, 42)
    )


@pytest.mark.parametrize(
    ("query", "redrawn"),
    [(sampling.oversample_minority, 1), (sampling.undersample_majority, 0)],
)
def test_rebalance_resamples_only_one_class_with_replacement(
    spark, filled_dir, query, redrawn
):
    def group_ids_by_class(rows: list) -> list[list[tuple]]:
        return [
            [
                (row["application_id"], row["client_id"])
                for row in rows
                if row["target"] == y
            ]
            for y in (0, 1)
        ]

    balanced_rows = query(spark, filled_dir).collect()
    before = group_ids_by_class(read_rows(filled_dir, "loan_applications"))
    after = group_ids_by_class(balanced_rows)
    assert Counter(after[1 - redrawn]) == Counter(before[1 - redrawn])
    assert len(balanced_rows) == 2 * len(after[redrawn]) and set(after[redrawn]) <= set(
        before[redrawn]
    )
    class_size = len(before[redrawn])
    assert len(set(after[redrawn])) == pytest.approx(
        class_size * (1 - (1 - 1 / class_size) ** len(after[redrawn])), rel=0.12
    )


@pytest.mark.parametrize(("method", "kept"), [("oversample", 1), ("undersample", 0)])
def test_rebalance_tie_break_for_equal_class_counts(spark, method, kept):
    balanced_df = rebalance(
        spark.range(200).withColumn("target", F.col("id") % 2), "id", method
    )
    distinct_counts = dict(balanced_df.distinct().groupBy("target").count().collect())
    assert distinct_counts[kept] == 100 > distinct_counts[1 - kept]


def test_undersampling_without_replacement(spark):
    df = spark.range(500).selectExpr("id", "int(id % 5 = 0) AS target")
    balanced_rows = rebalance(df, "id", "undersample", replace=False).collect()
    assert len(set(balanced_rows)) == 200 and Counter(
        row.target for row in balanced_rows
    ) == {0: 100, 1: 100}


def test_rebalance_rejects_single_class_or_unknown_method(spark):
    df = spark.range(3).withColumn("target", F.lit(0))
    with pytest.raises(ValueError, match="Both classes"):
        rebalance(df, "id", "oversample")
    with pytest.raises(ValueError, match="Unknown"):
        rebalance(df, "id", "smote")


def test_sample_weights_match_known_values(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 1, 1), 0), (datetime(2024, 1, 1), 0)],
        "at timestamp_ntz, target int",
    )
    assert collect_sorted_tuples(
        weights.with_sample_weight(df, "temporal", "at"), "weight"
    ) == [
        (pytest.approx(0.733044),),
        (pytest.approx(1.266956),),
    ]
    slow_decay_weights = collect_sorted_tuples(
        weights.with_recency_weight(df, "at", decay=2.0), "recency_weight"
    )
    assert slow_decay_weights[0][0] / slow_decay_weights[1][0] == pytest.approx(
        (math.exp(-0.5) + 0.5) / 1.5
    )

    labels_df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "target int")
    weighted_df = weights.with_sample_weight(labels_df, "balanced", scale="row_count")
    assert [
        weight for weight, in collect_sorted_tuples(weighted_df, "weight")
    ] == pytest.approx([8 / 3, 8 / 3, 8 / 3, 8])


@pytest.mark.parametrize(
    ("method", "complaint"),
    [("recent", "Unknown"), ("temporal", "date"), ("combined", "date")],
)
def test_sample_weights_reject_unknown_method_or_missing_date_column(
    spark, method, complaint
):
    with pytest.raises(ValueError, match=complaint):
        weights.with_sample_weight(spark.range(1), method)
