"""Parquet tables laid out for key lookups without a full scan.

Rows are globally sorted by key and written in small pages. Parquet's page index stores each page's
min and max key, so a scan with a pushed-down key filter reads one page per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.runtime import estimate_size_bytes, materialize, session_setting

PAGE_ROWS = 32
# Disable dictionary encoding, or reading any page would also read the column's dictionary for the whole row group.
PAGED_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.enable.dictionary": "false",
}
# Each key in the pushed-down filter costs about as much as reading this many bytes.
BYTES_PER_KEY = 32 * 2**10
MIN_SKIPPING_BYTES = 8 * 2**20
MAX_KEYS = 50_000
# Spark pushes longer IN lists down to Parquet in a form that prunes pages only by the list's min/max range.
MAX_KEYS_PER_IN_LIST = 10


def write_sorted_by_key(df: DataFrame, key: str, path: str) -> None:
    df.repartitionByRange(key).sortWithinPartitions(key).write.options(
        **PAGED_WRITE_OPTIONS
    ).parquet(path)


def lookup_by_keys(table_df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of ``table_df`` whose integer ``key`` occurs in ``lookup_df``.

    ``table_df`` is a scan of files written by ``write_sorted_by_key``. Falls back to a full scan and
    semi join if page skipping would save nothing or there are more than ``MAX_KEYS`` keys.
    """
    keys_df = lookup_df.select(key).dropna().distinct()
    table_bytes = estimate_size_bytes(table_df)
    key_limit = min(table_bytes // BYTES_PER_KEY, MAX_KEYS)
    if (
        table_bytes < MIN_SKIPPING_BYTES
        or len(key_rows := keys_df.take(key_limit + 1)) > key_limit
    ):
        return table_df.join(keys_df, key, "semi")
    predicate = (
        _build_binary_search_predicate(key, sorted(int(value) for (value,) in key_rows))
        if key_rows
        else "false"
    )
    # The predicate is far too large for codegen, and each row evaluates only one short branch of it.
    spark = table_df.sparkSession
    with (
        session_setting(spark, "spark.sql.codegen.factoryMode", "NO_CODEGEN"),
        session_setting(spark, "spark.sql.subexpressionElimination.enabled", "false"),
    ):
        return materialize(table_df.filter(predicate))


def _build_binary_search_predicate(key: str, values: Sequence[int]) -> str:
    """Build a SQL membership test as a binary search of sorted ``values``, usable for Parquet page pruning."""
    if len(values) <= MAX_KEYS_PER_IN_LIST:
        return f"{key} IN ({', '.join(f'{value}L' for value in values)})"
    mid = len(values) // 2
    lower = _build_binary_search_predicate(key, values[:mid])
    upper = _build_binary_search_predicate(key, values[mid:])
    return (
        f"({key} < {values[mid]}L AND {lower} OR {key} >= {values[mid]}L AND {upper})"
    )
