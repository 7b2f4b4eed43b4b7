import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from duecast.operators.ordering import (
    get_keys_at_positions,
    running_max,
    running_sum,
    with_position,
    with_running_aggregates,
)
from tests.support import largest_partition_share, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, "", 'quo"te', "ж"]
    return [
        (
            rng.choice(groups) if number % 3 else f"rare {number % 200}",
            number,
            rng.choice([None, 1.5, -2.0, number / 8]),
        )
        for number in rng.sample(range(-500, 3500), 3000)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_aggregates_match_reference(spark, rows, partitions):
    df = spark.createDataFrame(
        rows, "group string, place long, value double"
    ).repartition(partitions)
    aggregates = {"sum": running_sum("value"), "peak": running_max("value")}
    result_df = with_running_aggregates(
        df, ["place"], aggregates, by=["group"], totals=True
    )

    sums = defaultdict(float)
    maxima = defaultdict(lambda: None)
    running_rows = []
    for group, sort_key, value in sorted(rows, key=lambda row: row[1]):
        if value is not None:
            sums[group] += value
            maxima[group] = (
                value if maxima[group] is None else max(maxima[group], value)
            )
        running_rows.append((group, sort_key, sums[group], maxima[group]))
    expected = [(*row, sums[group], maxima[group]) for group, *row in running_rows]
    assert (
        collect_sorted_tuples(
            result_df, "place", "sum", "peak", "sum_total", "peak_total"
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 31, 32, 33, 1000])
def test_positions_are_contiguous_for_any_row_count(spark, size):
    numbered_df = with_position(spark.range(size), [-F.col("id")])
    assert collect_sorted_tuples(numbered_df) == [
        (value, size - 1 - value) for value in range(size)
    ]


def test_skewed_group_is_ranked_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(60_000).withColumn(
        "group", F.expr("if(id % 10 = 0, id, -1)")
    )
    assert largest_partition_share(with_position(skewed_df, ["id"], by=["group"])) < 0.3


def test_get_keys_at_positions_returns_values_and_ranks_with_ties(spark):
    rng = random.Random(2)
    keys = [
        (rng.choice([5, 5, rng.randrange(300)]), rng.choice("ab")) for _ in range(4000)
    ]
    positions = [0, 1, 77, 2000, 3998, 3999]
    actual = get_keys_at_positions(
        spark.createDataFrame(keys, "number int, letter string"),
        ["number", "letter"],
        positions,
        4000,
    )
    keys.sort()
    assert {
        position: (key.values, key.rows_before) for position, key in actual.items()
    } == {
        position: (keys[position], keys.index(keys[position])) for position in positions
    }
