"""Tests for exact duplicate row counts, including when duplicates far exceed one Bloom filter's capacity."""

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duecast.operators.copies import (
    count_duplicates,
    split_with_duplicate_hashes,
    with_file_group,
)
from duecast.operators.joins import BROADCAST_LIMIT_SETTING
from duecast.operators.key_filter import bloom_filter_capacity
from duecast.operators.profiling import quality_report
from tests.support import collect_sorted_tuples

FILES, NAMES = 200, ["a", "b", "c"]


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write 40,000 distinct rows: 1,200 are duplicated (50 of them twice), and one more fills a third of the table."""
    rows = [
        (
            key,
            None if key % 7 == 0 else f"shop {key % 90}",
            None if key % 5 else key / 4,
        )
        for key in range(40_000)
    ]
    rows += rows[:1200] + rows[:50] + rows[-1:] * 20_000
    random.Random(2).shuffle(rows)
    data_dir = tmp_path_factory.mktemp("ledger")
    for file_index in range(FILES):
        keys, texts, amounts = zip(*rows[file_index::FILES])
        # Every other file stores missing amounts as NaN instead of null.
        amounts = [
            math.nan if amount is None and file_index % 2 else amount
            for amount in amounts
        ]
        pq.write_table(
            pa.table({"lot": keys, "_metadata": texts, "rows": amounts}),
            data_dir / f"{file_index}.parquet",
        )
    return str(data_dir), rows


@pytest.fixture
def small_filters(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 2048)
    assert bloom_filter_capacity(spark) == 160


def count_rows_with_copies(df, row_hash=None):
    row_hash = F.xxhash64(*NAMES[:2]) if row_hash is None else row_hash
    return count_duplicates(df.drop("c"), row_hash, {"rows": F.count("*")})


def test_quality_report_is_exact_when_table_is_read_in_chunks(
    spark, ledger, small_filters
):
    data_dir, rows = ledger
    report_df = quality_report(spark.read.parquet(data_dir), "ledger")
    missing_counts = {
        name: [row[i] for row in rows].count(None)
        for i, name in enumerate(["lot", "_metadata", "rows"])
    }
    assert collect_sorted_tuples(
        report_df, "column_name", "missing_count", "total_rows", "duplicate_rows"
    ) == sorted(
        (name, count, len(rows), len(rows) - len(set(rows)))
        for name, count in missing_counts.items()
    )


def test_chunking_reduces_bloom_filter_false_positives(spark, ledger, small_filters):
    df = with_file_group(spark.read.parquet(ledger[0]), NAMES)
    chunked_false_positives, unchunked_false_positives = (
        count_rows_with_copies(input_df).filter("may_repeat AND rows = 1").count()
        for input_df in (df, df.drop("lot"))
    )
    assert chunked_false_positives < 1000 and unchunked_false_positives > 20_000


def test_each_file_is_scanned_once_across_chunks(spark, ledger, small_filters):
    chunks = split_with_duplicate_hashes(
        with_file_group(spark.read.parquet(ledger[0]), NAMES), F.xxhash64("a")
    )
    file_counts = []
    for chunk_df, _ in chunks:
        scan = chunk_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        file_counts.append(scan.selectedPartitions().totalNumberOfFiles())
    assert sum(file_counts) == FILES and max(file_counts) < FILES / 5


def test_hash_collisions_do_not_affect_counts(spark, ledger, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    data_dir, rows = ledger
    counts_df = count_rows_with_copies(
        with_file_group(spark.read.parquet(data_dir), NAMES), F.xxhash64(F.col("a") % 6)
    )
    assert dict(collect_sorted_tuples(counts_df, "value_a", "rows")) == Counter(
        row[0] for row in rows
    )


def test_non_file_source_has_no_file_group_column(spark):
    df = with_file_group(spark.range(10).selectExpr("id % 4", "'shop'", "1"), NAMES)
    assert df.columns == NAMES
    assert collect_sorted_tuples(count_rows_with_copies(df), "value_a", "rows") == [
        (0, 3),
        (1, 3),
        (2, 2),
        (3, 2),
    ]
