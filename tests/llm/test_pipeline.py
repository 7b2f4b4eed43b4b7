from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from duecast.llm.queries import read_corpus_table
from duecast.llm.scratch import Scratch, skew_aware_join, keep
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    read_column_by_key,
    text,
    with_conflicting_columns,
)
from tests.support import largest_partition_share


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    stage_dfs = [read_corpus_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(keep(stage(spark, stage_dfs[-1], small_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    stage_rows = [df.collect() for df in stage_dfs]
    assert all(
        set(after) < set(before) and len(set(after)) == len(after)
        for before, after in pairwise(stage_rows[:-1])
    )

    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        {row.doc_id: row.text for row in rows} for rows in stage_rows
    )
    assert all(
        read_column_by_key(small_dir, "labels", "doc_id", "quality").get(doc_id, 1)
        for doc_id in filtered
    )
    assert set(deduplicated) == {
        doc_id
        for doc_id, *_, is_kept in brute_force.near_duplicate_groups(filtered, 5)
        if is_kept
    }
    benchmark_items = list(
        read_column_by_key(small_dir, "benchmark", "item_id", "text").items()
    )
    assert set(decontaminated) == {
        doc_id
        for doc_id, *_, flagged in brute_force.contamination(
            deduplicated, benchmark_items
        )
        if not flagged
    }
    num_sampled_words, num_input_words = (
        len(brute_force.words(" ".join(texts.values())))
        for texts in (mixed, decontaminated)
    )
    assert num_sampled_words / num_input_words == pytest.approx(
        corpus_pipeline.MIXTURE_FRACTION, abs=0.05
    )
    assert sharded == mixed and {row.shard for row in stage_rows[-1]} == set(range(16))


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, is_empty):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twin"),
        (3, "twin"),
        (4, "leak"),
        (5, text("long", 50_000), "en", "a"),
        # Synthetic junk documents.
        *[(doc_id, "$$$ ### " * doc_id, "en", "spam") for doc_id in range(6, 9)],
    ]
    labels = [
        (None, None, None),
        *[(doc_id, int(doc_id < 6), 0) for doc_id in range(1, 9)],
    ]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows), "kept", "epoch"),
        "labels": create_local_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, [(None, None), (1, "leak")], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.filter(f"NOT {is_empty}").write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.doc_id, row.kept, row.epoch) for row in result] == [
        (doc_id, "theirs", "theirs") for doc_id in (() if is_empty else (None, 3, 5))
    ]
    if result:
        assert_conflicting_columns_preserved(result)


def test_skew_aware_join_distributes_hot_key_and_scratch_files_are_deleted(
    spark, no_broadcasts, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    with Scratch(spark) as scratch:
        counts_df = scratch.store(skewed_df.groupBy("key").count())
        scratch_files = [Path(urlparse(url).path) for url in counts_df.inputFiles()]
        joined_df = skew_aware_join(skewed_df, counts_df, ["key"], ["id"])
        assert joined_df.count() == 6000 and largest_partition_share(joined_df) < 0.25
    assert scratch_files and not any(path.exists() for path in scratch_files)
