import csv
import io
import random

import pytest

from duecast.runtime import materialize
from duecast.sources import files, spanning
from tests.support import collect_sorted_tuples


def to_csv_line(*fields) -> str:
    csv.writer(buffer := io.StringIO()).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(300, 10_000), (4000, 3)])
def test_records_are_independent_of_split_and_batch_boundaries(
    spark, tmp_path, set_conf, split_bytes, batch_rows
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.openCostInBytes", 0)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng, expected = random.Random(split_bytes), []
    for name, trailing_newline in (("a.csv", "\r\n"), ("b.csv", "")):
        sizes = [rng.choice((1, 5, 20, 20, 700)) for _ in range(20)]
        texts = [
            "".join(rng.choices(['"', "\n", "\r\n", ",", "é"], k=size))
            for size in sizes
        ]
        lines = [
            to_csv_line("two\nlines", "b"),
            *(to_csv_line(text, text[:3]) for text in texts),
        ]
        (tmp_path / name).write_bytes(("\r\n".join(lines) + trailing_newline).encode())
        expected += [(line, i == 0) for i, line in enumerate(lines)]
    assert collect_sorted_tuples(
        spanning.read_records(spark, [str(path) for path in tmp_path.iterdir()])
    ) == sorted(expected)


def test_only_split_boundary_fragments_are_shuffled(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.files.maxPartitionBytes", 20_000)
    (tmp_path / "a.csv").write_text(
        "".join(f'{i},"one\ntwo\nthree"\n' for i in range(8000))
    )
    materialized_dfs = []
    monkeypatch.setattr(
        spanning,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[0],
    )
    assert (
        spanning.read_records(spark, [str(tmp_path / "a.csv")]).distinct().count()
        == 8000
    )
    num_splits = materialized_dfs[0].select("split").distinct().count()
    assert (
        num_splits > 5
        and 0
        < materialized_dfs[0].filter("opening IS NOT NULL").count()
        < 2 * num_splits
    )


def test_oversized_record_from_misplaced_quotes_raises(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    # Both quotes are deliberately misplaced.
    (tmp_path / "a.csv").write_text(
        'id,note\n1,"cut\n' + "2,plain\n" * 1000 + '3,inch"\n'
    )
    with pytest.raises(ValueError, match="a.csv has a record of 8014 bytes"):
        files.read_csv(spark, str(tmp_path), multi_line=True, max_record_bytes=8013)
