"""The transaction schema and its row-level rules."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import as_column
from duecast.functions.missing import nan_to_null
from duecast.functions.text import lowered
from duecast.operators.joins import Lookup

log = logging.getLogger(__name__)

MIN_TRANSACTIONS = 9
UNKNOWN_FLAG = "unknown"
REQUIRED_COLUMNS = ("client_id", "txn_date", "amount", "target")

_STANDARD_TYPES = {
    "txn_date": "timestamp_ntz",
    "description": "string",
    "amount": "double",
    "send_flag": "string",
    "target": "double",
}


def standardize_columns(
    df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Conform a DataFrame to the column names and types that the other operators expect.

    ``column_mapping`` maps standard names to source names, and ``date`` is accepted as an alias for
    ``txn_date``. Missing optional columns are added as null. Without a ``txn_id``, a hash of
    the record breaks ties between equal dates, so results never depend on row order.
    """
    source_columns = dict(column_mapping or {})
    if "txn_date" not in df.columns:
        source_columns.setdefault("txn_date", "date")
    missing_columns = [
        name for name in required if source_columns.get(name, name) not in df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"No column for {', '.join(missing_columns)} among {df.columns}"
        )

    mapped_df = df.withColumns(
        {
            name: as_column(source)
            for name, source in source_columns.items()
            if source in df.columns
        }
    )
    typed_df = mapped_df.withColumns(
        {
            name: (F.col(name) if name in mapped_df.columns else F.lit(None)).cast(
                data_type
            )
            for name, data_type in _STANDARD_TYPES.items()
        }
    )
    if "txn_id" in typed_df.columns:
        return typed_df
    # The target only breaks ties between otherwise identical rows, so it cannot leak into model inputs.
    content_hash = F.shiftleft(
        F.xxhash64("txn_date", "description", "amount", "send_flag"), 16
    )
    return typed_df.withColumn(
        "txn_id", content_hash + F.pmod(F.xxhash64("target"), F.lit(2**16))
    )


def normalization_expressions() -> dict[str, Column]:
    """Return the normalization expressions, keyed by column name."""
    return {
        "description": lowered("description"),
        "amount": nan_to_null("amount"),
        "send_flag": F.coalesce("send_flag", F.lit(UNKNOWN_FLAG)),
        "target": nan_to_null("target"),
    }


def normalize(transactions_df: DataFrame) -> DataFrame:
    """Lowercase descriptions, fill missing text and flags, and convert NaN to null."""
    return transactions_df.withColumns(normalization_expressions())


def count_rows_per_client(transactions_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each non-null ``client_id``."""
    valid_df = transactions_df.filter(F.col("client_id").isNotNull())
    return valid_df.groupBy("client_id").agg(F.count("*").alias("row_count"))


def keep_active_clients(
    transactions_df: DataFrame, min_transactions: int = MIN_TRANSACTIONS
) -> DataFrame:
    """Return all rows of clients with at least ``min_transactions``, and log the client and row counts."""
    active_clients = Lookup.build(
        count_rows_per_client(transactions_df).filter(
            F.col("row_count") >= min_transactions
        )
    )
    active_row_count = active_clients.table.agg(F.sum("row_count")).collect()[0][0] or 0
    log.info(
        "Kept %d active clients with %d rows", active_clients.rows, active_row_count
    )
    filtered_df = active_clients.join(transactions_df, ["client_id"], "semi")
    return filtered_df.select(*map(as_column, transactions_df.columns))


def get_last_transactions(
    transactions_df: DataFrame, min_transactions: int = 1
) -> DataFrame:
    """Return each client's ``row_count`` and the id, date and target of their latest transaction.

    The latest row determines the label even when its target is missing. Null dates count as newest.
    This is a single aggregation, so a skewed client is reduced to one row per task before the shuffle.
    """
    txn_struct = F.struct(F.isnull("txn_date"), "txn_date", "txn_id", "target")
    return (
        transactions_df.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.max(txn_struct).alias("last"), F.count("*").alias("row_count"))
        .filter(F.col("row_count") >= min_transactions)
        .select(
            "client_id",
            "row_count",
            F.col("last.txn_id").alias("last_txn_id"),
            F.col("last.txn_date").alias("last_date"),
            nan_to_null(F.col("last.target")).alias("target"),
        )
    )
