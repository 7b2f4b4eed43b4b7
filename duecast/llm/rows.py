"""Row-level helpers that preserve the caller's columns and avoid column name collisions."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecast.functions.columns import ColumnLike, as_column

ROWS_PER_BATCH = 512
BYTES_PER_BATCH = 4 * 2**20


def pack_columns(df: DataFrame, **working_cols: ColumnLike) -> DataFrame:
    """Pack the input columns into a ``row`` struct so their names cannot collide with ``working_cols``."""
    row_struct = F.struct(*map(as_column, df.columns))
    return df.select(row_struct, *map(as_column, working_cols.values())).toDF(
        "row", *working_cols
    )


def unpack_columns(
    packed_df: DataFrame, results: dict[str, ColumnLike] | None = None
) -> DataFrame:
    """Reverse ``pack_columns`` and add ``results``, overwriting input columns with the same names."""
    columns = {
        name.lower(): (name, F.col("row")[name])
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): (name, as_column(value))
        for name, value in (results or {}).items()
    }
    # Rename last, or Spark might resolve a name in a result expression as a lateral column alias.
    names, values = zip(*columns.values())
    return packed_df.select(*values).toDF(*names)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it.

    Otherwise, an expression inside a ``transform`` lambda is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so downstream filters do not re-evaluate it."""
    return F.explode(F.array(value))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values, converting a few hundred rows at a time.

    Large rows are converted in smaller batches, and their results are emitted before more are read.
    Integer arrays are passed to ``func`` as NumPy arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            for values in zip(
                *map(_to_python_values, batch.slice(start, ROWS_PER_BATCH).columns)
            ):
                yield from func(*values)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(small_parts, batches)):
            for rows in batched(generate_rows(batch), ROWS_PER_BATCH):
                yield to_record_batch(rows, arrow_schema)

    return df.toDF(*[f"value{i}" for i in range(len(df.columns))]).mapInArrow(
        map_batches, schema
    )


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice fits in ``BYTES_PER_BATCH`` or is one row, preserving order."""
    if len(batch) <= 1 or batch.nbytes <= BYTES_PER_BATCH:
        yield batch
    else:
        yield from small_parts(batch.slice(0, len(batch) // 2))
        yield from small_parts(batch.slice(len(batch) // 2))


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return [value.values.to_numpy() if value.is_valid else None for value in column]
    return column.to_pylist()
