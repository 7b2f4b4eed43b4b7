import pytest
from pyspark.sql import functions as F

from duecast.operators.joins import HotKeys, Lookup
from tests.support import assert_same_rows, largest_partition_share, physical_plan


@pytest.fixture
def rows(spark):
    skewed_key = F.expr(
        "CASE WHEN id % 10 < 5 THEN 4 WHEN id % 10 < 8 THEN NULL ELSE id END"
    )
    return spark.range(40_000, numPartitions=16).withColumn("key", skewed_key)


@pytest.fixture
def table(spark):
    return spark.range(0, 40_000, 2).selectExpr("id AS key", "string(id) AS label")


def test_small_lookup_uses_broadcast_join(rows, table):
    assert "BroadcastHashJoin" in physical_plan(
        Lookup.measure(table).join(rows, ["key"])
    )


def test_size_estimate_includes_string_lengths(spark, set_conf):
    set_conf("spark.duecast.broadcastLimitBytes", 100_000)
    assert Lookup.measure(spark.range(10).withColumn("text", F.lit("x"))).is_small
    assert not Lookup.measure(
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), 20_000))
    ).is_small


def test_hot_keys_include_null_and_exclude_unskewed_keys(spark, rows):
    assert len(HotKeys.find(rows, ["key"]).spread_by_hash) == 2
    assert not HotKeys.find(spark.range(5000), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_uses_salted_join(rows, table, no_broadcasts, how):
    joined_df = Lookup.measure(table).join(rows, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(table, "key", how))


def test_salting_reduces_partition_skew(rows, table, no_broadcasts, set_conf):
    set_conf("spark.sql.adaptive.enabled", False)
    assert largest_partition_share(rows.join(table, "key", "left")) > 0.5
    assert largest_partition_share(Lookup.measure(table).join(rows, ["key"])) < 0.3


def test_low_frequency_key_is_hot_with_many_shuffle_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 10_000)
    df = spark.range(400_000).selectExpr("if(id % 400 = 0, 0, id) AS key")
    (salt_count,) = HotKeys.find(df, ["key"]).spread_by_hash.values()
    assert salt_count > 25
