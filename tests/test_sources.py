import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duecast.jobs.histories import prepare_histories
from duecast.jobs.prediction import predict
from duecast.runtime import materialize
from duecast.sources import exports, files
from duecast.sources.manifest import Manifest
from duecast.sources.outputs import publish
from duecast.sources.storage import Storage
from duecast.sources.tables import table_path
from tests.awkward_tables import EXPORT_FILES
from tests.support import physical_plan, collect_sorted_tuples


@pytest.fixture
def drop_folder(tmp_path):
    folder = tmp_path / "drop [1]"
    folder.mkdir()
    for name, lines in EXPORT_FILES.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    return folder


def test_large_export_is_split_across_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    path = tmp_path / "large.csv"
    path.write_text(
        "\ufeffamount,txn_id\r\n"
        + "".join(f"1.5,{txn_id}\r\n" for txn_id in range(2000))
    )
    lines_df = exports.read_lines(spark, [str(path)])
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 5
    assert collect_sorted_tuples(
        exports.parse_exports(lines_df), "txn_id", "amount"
    ) == [(txn_id, 1.5) for txn_id in range(2000)]


def test_types_are_inferred_per_file_from_all_values(spark, drop_folder):
    paths = Manifest.matching(spark, str(drop_folder), "[hr]*.csv").paths
    inferred_df = exports.infer_column_types(exports.read_lines(spark, paths))
    column_types_df = inferred_df.orderBy("file_name", "column_pos").drop(
        "file_name", "column_pos"
    )
    assert [tuple(row) for row in column_types_df.collect()] == [
        ("txn_id", "string", 0, 0),
        ("date", "string", 0, 0),
        ("amount", "double", 3, 0),
        ("txn_id", "bigint", 3, 0),
        ("channel", "string", 3, 1),
        ("Date", "string", 3, 0),
        ("note", "double", 3, 0),
    ]


class TestMixedFolder:
    @pytest.fixture
    def folder(self, tmp_path):
        # The last lines of two.csv and _hidden.csv deliberately have too many fields.
        (tmp_path / "one.csv").write_text("a,b\n1,2\n")
        (tmp_path / "two.csv").write_text("b,a\n3.5,4\n1,2,3\n")
        (tmp_path / "skipped.txt").write_text("a\n9\n")
        (tmp_path / "_hidden.csv").write_text("a\n7\n8,8\n")
        pq.write_table(pa.table({"a": [5], "c": [""]}), tmp_path / "three.parquet")
        pq.write_table(pa.table({"d": [True], "a": [6]}), tmp_path / "four.pq")
        return str(tmp_path)

    def test_columns_align_by_name(self, spark, folder):
        result = files.load_folder(spark, folder)
        assert collect_sorted_tuples(result.rejected) == [
            ("_hidden.csv", "8,8"),
            ("two.csv", "1,2,3"),
        ]
        assert (result.files_read, result.rows_loaded, result.lines_left_out) == (
            5,
            5,
            2,
        )
        assert collect_sorted_tuples(
            result.rows, "a", "b", "c", "d", "source_format"
        ) == [
            (1, 2.0, None, None, "csv"),
            (4, 3.5, None, None, "csv"),
            (5, None, "", None, "parquet"),
            (6, None, None, True, "parquet"),
            (7, None, None, None, "csv"),
        ]

    def test_explicit_schema_prunes_columns(self, spark, folder):
        df = files.load_folder(spark, folder, schema="a bigint, e string").rows
        assert collect_sorted_tuples(df, "a", "e") == [
            (1, None),
            (4, None),
            (5, None),
            (6, None),
            (7, None),
        ]
        assert "ReadSchema: struct<a:bigint>" in physical_plan(df)


def test_read_csv_infers_schema_from_values(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text('id,net.sum,note\n1,NA,"two\n""lines"""\n2,1e2,N/A\n')
    df = files.read_csv(spark, str(path), multi_line=True)
    assert df.dtypes == [("id", "bigint"), ("net.sum", "double"), ("note", "string")]
    assert [tuple(row) for row in df.collect()] == [
        (1, None, 'two\n"lines"'),
        (2, 100.0, None),
    ]
    assert files.read_csv(spark, str(path), row_limit=1, multi_line=True).count() == 1


@pytest.mark.parametrize("multi_line", [False, True])
def test_unclosed_quote_fails_jobs_instead_of_dropping_rows(
    spark, small_dir, tmp_path, multi_line
):
    # One line is deliberately truncated inside a quoted field.
    lines = [f'{i // 10},2024-01-01,1,0,"shop' + '"' * (i != 9) for i in range(1000)]
    path = tmp_path / "ledger.csv"
    output_dir = str(tmp_path / "out")
    path.write_text("\n".join(["client_id,date,amount,target,description", *lines]))
    model_paths = [
        table_path(small_dir, name) for name in ("model_layers", "word_vectors")
    ]
    for job in (
        prepare_histories,
        lambda session, *args, **kwargs: predict(
            session, *model_paths, *args, **kwargs
        ),
    ):
        with pytest.raises(
            ValueError, match="never closed" if multi_line else "1 malformed"
        ):
            job(spark, str(path), output_dir, multi_line=multi_line)


@pytest.mark.parametrize("line", ["1,2,3", 'a"b",2', "x,2", "txn_id,amount"])
def test_malformed_record_raises(spark, tmp_path, line):
    (tmp_path / "dump.csv").write_text(f"txn_id,amount\n1,2\n{line}\n")
    with pytest.raises(ValueError, match="malformed"):
        files.read_csv(spark, str(tmp_path), types="txn_id bigint")


def test_exports_are_parsed_in_one_pass(spark, drop_folder, monkeypatch):
    plans = []
    monkeypatch.setattr(
        exports,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    paths = Manifest.matching(spark, str(drop_folder), "*.csv").paths
    records_df = exports.parse_exports(exports.read_lines(spark, paths))
    assert [
        plan.count("FileScan text") for plan in (*plans, physical_plan(records_df))
    ] == [1, 0]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_readers_see_last_committed_output(spark, tmp_path, file_format):
    output_dir = str(tmp_path)
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
    (tmp_path / "unrelated.txt").write_text("stays")
    publish(spark.range(2), output_dir, file_format)
    publish(spark.range(3), output_dir, file_format)
    with pytest.raises(Exception, match="lost"):
        publish(failing_df, output_dir, file_format)
    assert collect_sorted_tuples(files.read_data(spark, output_dir)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert (tmp_path / "unrelated.txt").read_text() == "stays"


def test_storage_does_not_overwrite_or_delete_preexisting_files(spark, tmp_path):
    storage = Storage(spark)
    existing_path = tmp_path / "theirs"
    new_path = tmp_path / "ours"
    existing_path.write_text("kept")
    with pytest.raises(FileExistsError):
        storage.create(str(existing_path), b"new")
    storage.create(str(new_path), b"\x00\xff")
    assert storage.read(str(new_path)) == b"\x00\xff"
    storage.discard(str(existing_path))
    storage.discard(str(new_path))
    assert existing_path.read_text() == "kept" and not new_path.exists()
