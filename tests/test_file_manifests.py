"""Tests for input file discovery and for merging Parquet files with different schemas."""

import gzip
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from duecast.functions.widening import wider_type
from duecast.sources import file_tasks, files
from duecast.sources.manifest import Manifest
from tests.support import physical_plan, collect_sorted_tuples


def write(base_dir: Path, name: str, **columns) -> None:
    (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), base_dir / name)


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_files_are_selected_by_extension_regardless_of_prefix(
    spark, tmp_path, caplog, multi_line
):
    names = [
        "a.csv",
        "_b.csv",
        ".c [1].csv",
        "day=1/_d.csv",
        "a.csv.bak",
        "done/a.csv",
        "_temporary/e.csv",
        "_SUCCESS",
    ]
    for i, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"id\n{i}\n")
    (tmp_path / "_packed.csv.gz").write_bytes(gzip.compress(b"id\n9\n"))
    assert collect_sorted_tuples(files.read_data(spark, str(tmp_path), multi_line)) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (9,),
    ]
    assert ": a.csv.bak, done/a.csv\n" in caplog.text


def test_read_data_rejects_mixed_format_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    write(tmp_path, "b.parquet", id=[2])
    with pytest.raises(ValueError, match="b.parquet"):
        files.read_data(spark, str(tmp_path))


def test_manifest_is_split_by_file_size(spark, tmp_path):
    for name, size in {"a": 4, "b": 6, "c": 30, "d": 0, "e": 1}.items():
        (tmp_path / name).write_bytes(bytes(size))
    assert list(map(str, Manifest.below(spark, str(tmp_path)).in_parts(10))) == [
        "a, b",
        "c",
        "d, e",
    ]


@pytest.mark.parametrize("known_to_tasks", [True, False])
def test_schema_merge_preserves_data_and_predicate_pushdown(
    spark, tmp_path, monkeypatch, known_to_tasks
):
    if not known_to_tasks:
        monkeypatch.setattr(file_tasks, "ARROW_SCHEMES", {})
    write(
        tmp_path,
        "a.parquet",
        id=pa.array([1], pa.int32()),
        amount=[2**60],
        day=[date(2024, 3, 10)],
    )
    write(tmp_path, "a.parquet.bak", id=[1])
    write(
        tmp_path,
        "b 5%.pq",
        amount=pa.array([0.1], pa.float32()),
        id=[2],
        note=pa.nulls(1, pa.string()),
    )
    write(
        tmp_path,
        "_c.parquet",
        id=[3],
        amount=[-math.inf],
        day=[datetime(2024, 3, 10, 2, 30)],
        note=[""],
    )
    df = files.read_data(spark, str(tmp_path))
    assert dict(df.dtypes) == {
        "id": "bigint",
        "amount": "double",
        "day": "timestamp_ntz",
        "note": "string",
    }
    assert collect_sorted_tuples(df, "id", "amount", "day", "note") == [
        (1, 2**60, datetime(2024, 3, 10), None),
        (2, pa.scalar(0.1, pa.float32()).as_py(), None, None),
        (3, -math.inf, datetime(2024, 3, 10, 2, 30), ""),
    ]
    plan = physical_plan(df.filter("id > 2").select("id"))
    assert (
        plan.count("GreaterThan(id,2)") == plan.count("ReadSchema: struct<id:") == 3
        and "Exchange" not in plan
    )


def test_schema_merge_handles_nested_and_partition_columns(spark, tmp_path):
    write(
        tmp_path,
        "year=2023/a.parquet",
        steps=[[{"x": 1}, None]],
        price=[Decimal("12.5")],
        Note=["upper"],
    )
    write(
        tmp_path,
        "year=2024/_b.parquet",
        steps=[[{"y": "new", "x": 0.5}]],
        price=[Decimal("0.125")],
        note=["lower"],
    )
    df = files.read_parquet(spark, str(tmp_path))
    assert df.columns == ["steps", "price", "Note", "year", "note"]
    assert list(map(tuple, df.orderBy("year").collect())) == [
        ([(1.0, None), None], Decimal("12.5"), "upper", 2023, None),
        ([(0.5, "new")], Decimal("0.125"), None, 2024, "lower"),
    ]


def test_corrupt_parquet_error_includes_file_name(spark, tmp_path):
    write(tmp_path, "whole.parquet", id=[1])
    # Simulate a truncated Parquet file.
    (tmp_path / "cut.parquet").write_bytes(
        (tmp_path / "whole.parquet").read_bytes()[:50]
    )
    with pytest.raises(ValueError, match="not Parquet: cut.parquet"):
        files.read_parquet(spark, str(tmp_path))


def test_column_types_are_widened_across_csv_and_parquet(spark, tmp_path):
    (tmp_path / "a.csv").write_text("amount,day,code\n1.5,2024-01-02,007\n")
    write(tmp_path, "b.parquet", amount=[2], day=[datetime(2024, 1, 3)], code=["x"])
    assert collect_sorted_tuples(files.load_folder(spark, str(tmp_path)).rows) == [
        ("csv", 1.5, datetime(2024, 1, 2), "007"),
        ("parquet", 2.0, datetime(2024, 1, 3), "x"),
    ]


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        ("smallint", "bigint", "bigint"),
        ("int", "float", "double"),
        ("int", "decimal(5,2)", "decimal(12,2)"),
        ("void", "array<int>", "array<int>"),
        ("map<int,date>", "map<bigint,timestamp>", "map<bigint,timestamp>"),
        ("bigint", "decimal(30,25)", None),
        ("timestamp", "timestamp_ntz", None),
        ("boolean", "int", None),
        ("array<int>", "int", None),
    ],
)
def test_type_widening(spark, one, other, expected):
    data_types = [DataType.fromDDL(ddl) for ddl in (one, other)]
    for pair in (data_types, data_types[::-1]):
        if expected:
            assert wider_type(*pair).simpleString() == expected
        else:
            with pytest.raises(TypeError):
                wider_type(*pair)
