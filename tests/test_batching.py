import math
from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from duecast.jobs.batches import write_batches
from duecast.operators import batching
from duecast.operators.splits import SplitRatios
from duecast.plans import examples, examples_sql, text_sql
from duecast.sources.files import read_parquet
from duecast.sources.outputs import resolve_current_version
from duecast.sources.tables import table_path
from tests.plain_python import (
    client_histories,
    client_splits,
    exact_quantile_edges,
    read_rows,
)
from tests.support import sql_rows, collect_sorted_tuples


def group_by(rows: list, key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(sorted(groups.items()))


def assert_batched_by_bucket(rows: list, batch_size: int) -> None:
    """Assert that batch IDs are contiguous across buckets and only each bucket's last batch can be partial."""
    next_id = 0
    for bucket_rows in group_by(rows, "bucket").values():
        full_batches, remainder = divmod(len(bucket_rows), batch_size)
        sizes = [batch_size] * full_batches + [remainder] * bool(remainder)
        batches = group_by(bucket_rows, "batch_id")
        assert {batch_id: len(batch) for batch_id, batch in batches.items()} == dict(
            enumerate(sizes, next_id)
        )
        next_id += len(sizes)


def test_examples_are_shuffled_within_their_buckets(spark, any_dir):
    assignments = examples.assign_batches(spark, any_dir).collect()
    buckets = {
        row["example_id"]: row["bucket"]
        for row in sql_rows(examples_sql.LENGTH_BUCKETS, any_dir)
    }
    assert len(assignments) == len(buckets) and all(
        buckets[row.example_id] == row.bucket for row in assignments
    )
    assert_batched_by_bucket(assignments, 128)
    for batch in group_by(assignments, "batch_id").values():
        positions = [row.batch_pos for row in sorted(batch)]
        assert sorted(positions) == list(range(len(batch)))
        assert len(batch) < 10 or positions != sorted(positions)


def test_drop_last_removes_partial_batches(spark, awkward_dir):
    assignments = examples.assign_batches(spark, awkward_dir, drop_last=True).collect()
    counts = [
        row
        for row in sql_rows(examples_sql.COUNT_BATCHES, awkward_dir)
        if row["batch_size"] == 128
    ]
    assert len(assignments) == 128 * sum(row["full_batches"] for row in counts) > 0
    assert_batched_by_bucket(assignments, 128)


def test_bucketed_batches_are_padded_to_their_longest_example(spark, any_dir):
    padded_rows = examples.pad_bucketed(spark, any_dir).collect()
    original_steps = {
        row["example_id"]: row["steps"] or []
        for row in read_rows(any_dir, "prepared_examples")
    }
    assert sorted(row.example_id for row in padded_rows) == sorted(original_steps)
    assert_batched_by_bucket(padded_rows, 64)
    for batch in group_by(padded_rows, "batch_id").values():
        max_length = max(len(original_steps[row.example_id]) for row in batch)
        for row in batch:
            steps = original_steps[row.example_id]
            pad_length = max_length - row.seq_length
            assert row.steps == np.float32(steps).tolist() + [[0.0] * 4] * pad_length
            assert row.mask == [True] * len(steps) + [False] * pad_length


class TestCollate:
    @pytest.fixture
    def sequences(self, spark):
        return spark.createDataFrame(
            [(1, [[1.0]]), (2, [[1.0], [2.0], [3.0]])],
            "id long, steps array<array<float>>",
        )

    def test_variable_mode_pads_to_longest_sequence(self, sequences):
        collated_df = batching.collate(sequences, "id", width=1, pad_value=-1.0)
        assert collect_sorted_tuples(collated_df, "ids", "steps", "lengths") == [
            ([1, 2], [[[1], [-1], [-1]], [[1], [2], [3]]], [1, 3])
        ]

    def test_fixed_mode_truncates_left_and_pads_right(self, sequences):
        collated_df = batching.collate(
            sequences, "id", width=1, mode="fixed", max_length=2
        )
        assert collect_sorted_tuples(collated_df, "steps", "mask") == [
            ([[[1], [0]], [[2], [3]]], [[True, False], [True, True]])
        ]

    def test_bucket_mode_needs_less_padding_than_variable_mode(self, spark, bank_dir):
        def count_real_and_total_steps(mode: str) -> tuple[int, int]:
            batches = (
                examples.collate_batches(spark, bank_dir, mode).select("mask").collect()
            )
            masks = [mask for batch in batches for mask in batch.mask]
            return sum(map(sum, masks)), sum(map(len, masks))

        (bucket_real, bucket_total), (variable_real, variable_total) = (
            count_real_and_total_steps("bucket"),
            count_real_and_total_steps("variable"),
        )
        assert bucket_real == variable_real < bucket_total < variable_total

    def test_rejects_unknown_mode(self, sequences):
        with pytest.raises(ValueError, match="mode"):
            batching.collate(sequences, "id", width=1, mode="ragged")


def test_training_batches_are_split_weighted_and_bucketed(spark, any_dir):
    assignments = examples.write_training_batches(spark, any_dir).collect()
    histories = client_histories(any_dir)
    assert sorted((row.client_id, row.split) for row in assignments) == sorted(
        client_splits(histories).items()
    )

    for split, rows in group_by(assignments, "split").items():
        assert_batched_by_bucket(rows, 128 if split == "train" else 256)
        edges = exact_quantile_edges([len(histories[row.client_id]) for row in rows])
        for batch in group_by(rows, "batch_id").values():
            assert {row.padded_length for row in batch} == {
                max(row.seq_length for row in batch)
            }
        for row in rows:
            history = histories[row.client_id]
            assert (row.seq_length, row.target) == (len(history), history[-1]["target"])
            assert row.bucket == (sum(edge < row.seq_length for edge in edges) - 1) % 10

        raw_weights = np.ones(len(rows))
        if split == "train":
            dates = [histories[row.client_id][-1]["txn_date"] for row in rows]
            latest_date = max(filter(None, dates))
            raw_weights = np.array(
                [
                    math.exp(-(latest_date - (txn_date or latest_date)).days / 365)
                    + 0.5
                    for txn_date in dates
                ]
            )
        assert [row.weight for row in rows] == pytest.approx(
            raw_weights / raw_weights.mean(), rel=1e-12
        )


def test_rerun_overwrites_batches_of_padded_text_vectors(spark, awkward_dir, tmp_path):
    inputs = table_path(awkward_dir, "bank_txns"), table_path(
        awkward_dir, "word_vectors"
    )
    write_batches(spark, *inputs, str(tmp_path))
    write_batches(
        spark,
        *inputs,
        str(tmp_path),
        SplitRatios(0.5, 0.5, 0),
        train_batch_size=4,
        eval_batch_size=3
    )
    stored_rows = read_parquet(spark, str(tmp_path)).collect()

    assert sorted(row.client_id for row in stored_rows) == sorted(
        client_splits(client_histories(awkward_dir))
    )
    assert_batched_by_bucket([row for row in stored_rows if row.split == "val"], 3)
    contiguous_runs = [
        (file.parent.name, batch_id, [row["batch_pos"] for row in rows])
        for file in Path(
            resolve_current_version(spark, str(tmp_path)).removeprefix("file:")
        ).glob("*/*.parquet")
        for batch_id, rows in groupby(
            pq.ParquetFile(file).read().to_pylist(), itemgetter("batch_id")
        )
    ]
    assert len(contiguous_runs) == len(
        {(row.split, row.batch_id) for row in stored_rows}
    )
    assert all(
        positions == list(range(len(positions))) for _, _, positions in contiguous_runs
    )

    vectors = {
        row["client_id"]: row["steps"]
        for row in sql_rows(text_sql.EMBED_SEQUENCES, awkward_dir)
    }
    for row in stored_rows:
        pad_length = row.padded_length - row.seq_length
        np.testing.assert_allclose(
            row.steps, vectors[row.client_id] + [[0.0] * 50] * pad_length, atol=1e-7
        )
        assert row.mask == [True] * row.seq_length + [False] * pad_length
        assert row.offer_features[1] == min(row.seq_length // 50, 10)
