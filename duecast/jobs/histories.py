"""Build stored client histories with a full load, or update them incrementally."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.functions.missing import nan_to_null
from duecast.operators.histories import (
    MAX_LENGTH,
    aggregate_histories,
    merge_load,
    summarize_load,
)
from duecast.operators.transactions import (
    MIN_TRANSACTIONS,
    normalize,
    standardize_columns,
)
from duecast.sources.files import read_data
from duecast.sources.incremental import KeyedTable
from duecast.sources.outputs import publish

log = logging.getLogger(__name__)


def prepare_histories(
    spark: SparkSession,
    data: str,
    output: str,
    column_names: Mapping[str, str] | None = None,
    min_transactions: int = MIN_TRANSACTIONS,
    max_length: int = MAX_LENGTH,
    multi_line: bool = False,
) -> DataFrame:
    """Aggregate CSV or Parquet transactions into one labelled history per client and write the result.

    ``column_names`` maps standard column names to source column names, where they differ.
    ``multi_line`` allows quoted CSV fields to span multiple lines.
    """
    transactions = standardize_columns(read_data(spark, data, multi_line), column_names)
    histories = aggregate_histories(
        transactions, min_transactions=min_transactions, max_length=max_length
    )
    published_df = publish(
        histories.select(
            "client_id", "transactions", "seq_length", "target", "last_date"
        ),
        output,
    )
    num_clients, num_transactions = published_df.agg(
        F.count("*"), F.sum("seq_length")
    ).collect()[0]
    log.info("Kept %d clients with %d transactions", num_clients, num_transactions or 0)
    return published_df


def refresh_histories(
    spark: SparkSession, data: str, output: str, load_id: str
) -> DataFrame:
    """Merge an incremental load of transactions into a history store and count clients by merge outcome."""
    store = HistoryStore(
        spark,
        output,
        fields="description string, amount double, send_flag string, target double",
    )
    store.merge(normalize(standardize_columns(read_data(spark, data))), load_id)
    return store.outcomes(load_id).groupBy("outcome").count()


class HistoryStore:
    """Incrementally updated store of client histories, with support for late-arriving transactions.

    Stores each client's total row count and latest ``max_length`` rows, including the extra ``fields``.
    Clients below ``min_transactions`` are also stored, since later loads may bring them up to the threshold.
    The table is paged by client, so a small load reads and writes little more than the affected clients.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: str = "target double",
        min_transactions: int = MIN_TRANSACTIONS,
        max_length: int = MAX_LENGTH,
    ):
        self.fields = StructType.fromDDL(fields).names
        self.min_transactions = min_transactions
        self.max_length = max_length
        schema = (
            "client_id bigint, rows_seen bigint, active_since string, changed_in string, entries"
            f" array<struct<undated boolean, txn_date timestamp_ntz, txn_id bigint, {fields}>>"
        )
        self._table = KeyedTable(spark, folder, schema, ["client_id"], paged=True)

    def merge(self, transactions: DataFrame, load_id: str | int) -> None:
        """Upsert the clients in one load. Idempotent: a previously merged load is skipped."""
        if self._table.has_load(load_id):
            return
        load_summary = summarize_load(transactions, self.fields, self.max_length)
        existing_df = self._table.read(only=transactions)
        self._table.add(
            merge_load(
                existing_df,
                load_summary,
                str(load_id),
                self.min_transactions,
                self.max_length,
            ),
            load_id,
        )

    def histories(self, touched_by: str | int | None = None) -> DataFrame:
        """Return active clients' current histories, or only those written by the ``touched_by`` load."""
        state_df = (
            self._table.read()
            if touched_by is None
            else self._table.read_loads(touched_by)
        )
        last_entry = F.element_at("entries", -1)
        label_columns = (
            [nan_to_null(last_entry["target"]).alias("target")]
            if "target" in self.fields
            else []
        )
        return state_df.filter(F.col("active_since").isNotNull()).select(
            "client_id",
            "rows_seen",
            F.col("entries").alias("transactions"),
            F.array_size("entries").alias("seq_length"),
            last_entry["txn_date"].alias("last_date"),
            *label_columns,
            "active_since",
            "changed_in",
        )

    def outcomes(self, load_id: str | int) -> DataFrame:
        """Return ``histories`` with an ``outcome`` column for the latest load: inserted, updated or unchanged."""
        outcome = (
            F.when(F.col("active_since") == str(load_id), "inserted")
            .when(F.col("changed_in") == str(load_id), "updated")
            .otherwise("unchanged")
        )
        return self.histories().withColumn("outcome", outcome)
