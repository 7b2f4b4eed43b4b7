import zlib
from collections import Counter

import pytest

from duecast.llm.queries import balanced_shards
from duecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import largest_partition_share, physical_plan, collect_sorted_tuples


def places(sizes: list[int], num_shards: int) -> list[tuple]:
    offset = 0
    rows_per_shard = Counter()
    assignments = []
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((size, offset, shard, rows_per_shard[shard]))
        offset += size
        rows_per_shard[shard] += 1
    return assignments


def test_query_assigns_contiguous_shards_balanced_by_bytes(spark, bank_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sorted(
            read_column_by_key(bank_dir, "documents", "doc_id", "text").items()
        )
    }
    expected = places([len(data) + 1 for data in texts.values()], 16)
    result_df = balanced_shards(spark, bank_dir)
    assert collect_sorted_tuples(
        result_df,
        "doc_id",
        "text_crc32",
        "law",
        "grown_shard",
        "size",
        "byte_offset",
        "shard",
        "slot",
    ) == [
        (doc_id, zlib.crc32(data), "bytes", None, *assignment)
        for (doc_id, data), assignment in zip(texts.items(), expected)
    ]
    shard_sizes = [
        sum(size for size, _, assigned_shard, _ in expected if assigned_shard == shard)
        for shard in range(16)
    ]
    assert (
        max(abs(shard_size - sum(shard_sizes) / 16) for shard_size in shard_sizes)
        <= max(expected)[0]
    )
    assert (
        "SinglePartition" not in physical_plan(result_df)
        and largest_partition_share(result_df) < 0.3
    )


def test_handles_nulls_ties_duplicates_and_oversized_text(spark, tmp_path):
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "ab"),
        (3, "ab"),
        (3, "abc"),
        (4, "x" * 10**6),
        (5, "z"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows[::-1]), "shard", "SIZE"), 4
    )
    result = sharded_df.orderBy("byte_offset").collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    assert [
        (row.size, row.byte_offset, row.shard, row.slot) for row in result
    ] == places([len((text or "").encode()) + 1 for _, text in rows], 4)
    assert_conflicting_columns_preserved(result)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=2",
        "shard=3",
    ]


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
