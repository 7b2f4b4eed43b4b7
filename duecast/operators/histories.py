"""Client histories: each client's latest transactions in chronological order.

Transactions are ordered by date, nulls last, and then by ID. A history is truncated to its
maximum length before it is collected into an array, so array and task sizes stay bounded for any client.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike
from duecast.functions.missing import nan_to_null
from duecast.functions.sequences import take_last, coalesce_to_empty_array
from duecast.operators.joins import HotKeys
from duecast.operators.transactions import MIN_TRANSACTIONS, normalization_expressions
from duecast.runtime import estimate_size_bytes

MAX_LENGTH = 550

# Up to this input size, the rows that all map tasks retain for one key fit in a single reducer.
SINGLE_PASS_BYTES = 128 * 2**30


def get_latest_rows(
    transactions: DataFrame,
    limit: int = MAX_LENGTH,
    keys: Sequence[str] = ("client_id",),
    input_bytes: int | None = None,
) -> DataFrame:
    """Return the latest ``limit`` rows per key, ranked by ``recency`` starting at 1 for the latest.

    Spark applies the limit inside every map task, so a hot key shuffles at most ``limit`` rows per
    task. With very many map tasks, or a limit too large for Spark to push down,
    that can still overload one reducer, so hot keys are first truncated within salted groups.
    ``input_bytes`` overrides Spark's size estimate, which is far too high after a join.
    """
    if limit < 1:
        raise ValueError(f"A history holds at least one transaction, not {limit}")
    df = transactions.dropna(subset=list(keys))

    def keep_latest(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        ranked_df = input_df.withColumn(
            "recency", F.row_number().over(_latest_first_window(*partition_keys))
        )
        return ranked_df.filter(F.col("recency") <= limit)

    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        limit > pushdown_threshold
        or (input_bytes or estimate_size_bytes(df)) > SINGLE_PASS_BYTES
    ):
        if hot_keys := HotKeys.find(df, keys):
            is_hot = hot_keys.is_hot()
            salted_df = hot_keys.scatter(df.filter(is_hot), F.spark_partition_id())
            candidates_df = keep_latest(salted_df, *keys, "_salt").drop(
                "_salt", "recency"
            )
            df = df.filter(~is_hot).unionByName(candidates_df)
    return keep_latest(df, *keys)


def _latest_first_window(*partition_keys: str) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy(
        F.desc_nulls_first("txn_date"), F.desc("txn_id")
    )


def get_numbered_steps(
    transactions: DataFrame, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return histories as flat rows, with ``step_no`` starting at 0 for the oldest retained row."""
    full_window = _latest_first_window("client_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step_no = F.max("recency").over(full_window) - F.col("recency")
    return (
        get_latest_rows(transactions, max_length)
        .withColumn("step_no", step_no)
        .drop("recency")
    )


def standard_record_fields() -> list[ColumnLike]:
    """Return the normalized transaction fields stored in a history."""
    normalized = normalization_expressions()
    return [
        "txn_date",
        *[
            normalized[name].alias(name)
            for name in ("description", "amount", "send_flag")
        ],
    ]


def aggregate_histories(
    transactions: DataFrame,
    fields: Sequence[ColumnLike] | None = None,
    min_transactions: int = MIN_TRANSACTIONS,
    max_length: int = MAX_LENGTH,
    carry: Sequence[str] = ("target",),
) -> DataFrame:
    """Aggregate to one row per client with at least ``min_transactions`` rows, in a single shuffle.

    The ``transactions`` column holds the ``fields`` of the latest ``max_length`` rows, oldest first, and
    ``seq_length`` is its size. ``last_date`` and the ``carry`` columns come from the latest row.
    Request only the fields you need, so that the others are neither read nor shuffled.
    """
    record = F.struct(*(standard_record_fields() if fields is None else fields))
    last_row = F.when(
        F.col("recency") == 1, F.struct(F.col("txn_date").alias("last_date"), *carry)
    )
    entry = F.struct("recency", record.alias("record"), last_row.alias("last"))
    histories = (
        get_latest_rows(transactions, max(max_length, min_transactions))
        .groupBy("client_id")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("entries"))
        .filter(F.array_size("entries") >= min_transactions)
        .select(
            "client_id",
            take_last("entries", max_length)["record"].alias("transactions"),
            F.least(F.array_size("entries"), F.lit(max_length)).alias("seq_length"),
            F.element_at("entries", -1)["last"].alias("last"),
        )
        .select("client_id", "transactions", "seq_length", "last.*")
    )
    return (
        histories.withColumn("target", nan_to_null("target"))
        if "target" in carry
        else histories
    )


def summarize_load(
    transactions: DataFrame, fields: Sequence[str], max_length: int = MAX_LENGTH
) -> DataFrame:
    """Aggregate an incremental load into ``rows_seen`` and the latest ``entries`` per client.

    Entries start with their sort key, so two arrays can be merged by concatenating and sorting.
    """
    df = transactions.filter(F.col("client_id").isNotNull())
    entry = F.struct(
        F.isnull("txn_date").alias("undated"), "txn_date", "txn_id", *fields
    )
    entries = (
        get_latest_rows(df, max_length)
        .groupBy("client_id")
        .agg(F.collect_list(entry).alias("entries"))
    )
    counts = df.groupBy("client_id").agg(F.count("*").alias("rows_seen"))
    return entries.join(counts.hint("merge"), "client_id")


def merge_load(
    state_df: DataFrame,
    load_df: DataFrame,
    load_id: str,
    min_transactions: int = MIN_TRANSACTIONS,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Merge ``load_df`` with ``state_df`` and return the updated state of the clients in the load.

    Late-arriving rows are inserted in date order. ``active_since`` is the load in which the client reached
    ``min_transactions`` rows, and ``changed_in`` is the last load that changed its entries.
    """
    joined_df = load_df.alias("new").join(
        state_df.alias("old").hint("merge"), "client_id", "left"
    )
    merged_entries = F.sort_array(
        F.concat(coalesce_to_empty_array(F.col("old.entries")), "new.entries")
    )
    merged_df = joined_df.select(
        "client_id",
        (F.coalesce("old.rows_seen", F.lit(0)) + F.col("new.rows_seen")).alias(
            "rows_seen"
        ),
        merged_entries.alias("entries"),
        F.col("old.entries.txn_id").alias("earlier_ids"),
        "old.active_since",
        "old.changed_in",
    ).withColumn("entries", take_last("entries", max_length))
    is_active = F.col("rows_seen") >= min_transactions
    is_unchanged = F.col("entries.txn_id").eqNullSafe(F.col("earlier_ids"))
    return merged_df.withColumns(
        {
            "active_since": F.coalesce("active_since", F.when(is_active, load_id)),
            "changed_in": F.when(is_unchanged, F.col("changed_in")).otherwise(load_id),
        }
    ).drop("earlier_ids")
