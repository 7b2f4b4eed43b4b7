"""Point-in-time join of each application to its client's prior transactions.

Joining applications to transactions by client would produce a per-client Cartesian product.
Instead, a client's transactions are collected into pages of bounded size, and each application
is joined to the single page that contains its whole history. To handle skew, clients are
classified by their row counts in both tables:

* A *non-skewed* client has one page, which costs one shuffle.
* A *long-history* client has many transactions but few applications. Only the latest rows before
  each application can be in a history; those are selected map-side, and then fit on one page.
* A *busy* client has many applications. These and the transactions are numbered on a common
  timeline that is distributed across tasks, then split into pages with 50% overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.columns import integer_divide
from duecast.functions.dates import epoch_micros
from duecast.functions.sequences import take_last
from duecast.operators.histories import MAX_LENGTH, get_latest_rows
from duecast.operators.joins import HotKeys, Lookup
from duecast.operators.ordering import running_sum, with_running_aggregates
from duecast.runtime import estimate_size_bytes, materialize, repartition_by_keys

# A client is skewed if transactions exceed PAGE_ROWS, or transactions times applications exceed MAX_PAGE_COST.
PAGE_ROWS = 50_000
MAX_PAGE_COST = 1_000_000
# Skewed clients with more applications than this are busy; the rest are long-history clients.
BUSY_CLIENT_THRESHOLD = 40

_CLIENT_KEY = ["client_id"]
_PAGE_KEY = ["client_id", "_page"]


def with_prior_transactions(
    applications_df: DataFrame,
    transactions_df: DataFrame,
    fields: Sequence[str] = (),
    max_length: int = MAX_LENGTH,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add ``transactions``: the client's latest transactions dated strictly before ``applied_at``.

    The array is sorted oldest first and contains ``txn_date``, ``txn_id`` and ``fields``. It is empty,
    not null, when nothing matches. A null client or date on either side never matches.
    """
    valid_txns_df = transactions_df.select(
        "client_id", "txn_date", "txn_id", *fields
    ).dropna(subset=["client_id", "txn_date"])
    keyed_apps_df = applications_df
    keyed_txns_df = valid_txns_df
    join_keys = _CLIENT_KEY

    skewed_clients = _find_skewed_clients(applications_df, valid_txns_df, page_rows)
    if skewed_clients.rows:
        has_few_apps = F.col("_requests") <= BUSY_CLIENT_THRESHOLD
        long_history_clients = _collect_application_times(
            applications_df,
            skewed_clients.part(skewed_clients.table.filter(has_few_apps)),
        )
        busy_clients = skewed_clients.part(skewed_clients.table.filter(~has_few_apps))
        keyed_txns_df = skewed_clients.join(valid_txns_df, _CLIENT_KEY, "anti")
        if long_history_clients.rows:
            keyed_txns_df = keyed_txns_df.unionByName(
                _prune_unreachable_rows(valid_txns_df, long_history_clients, max_length)
            )
        if long_history_clients.rows < skewed_clients.rows:
            keyed_apps_df, keyed_txns_df, join_keys = _add_busy_clients(
                applications_df, valid_txns_df, keyed_txns_df, busy_clients, max_length
            )

    txn_struct = F.struct("txn_date", "txn_id", *fields)
    pages_df = (
        repartition_by_keys(keyed_txns_df, join_keys)
        .groupBy(join_keys)
        .agg(F.sort_array(F.collect_list(txn_struct)).alias("page"))
    )
    prior_txns = F.filter("page", lambda txn: txn["txn_date"] < F.col("applied_at"))
    return (
        repartition_by_keys(keyed_apps_df, join_keys)
        .join(pages_df.hint("merge"), join_keys, "left")
        .select(*applications_df.columns, prior_txns.alias("transactions"))
        .withColumn("transactions", take_last("transactions", max_length))
    )


def _find_skewed_clients(
    applications_df: DataFrame, transactions_df: DataFrame, page_rows: int
) -> Lookup:
    """Return the clients that exceed the single-page limits, with their application counts."""
    activity_df = transactions_df.select("client_id").unionByName(
        applications_df.select("client_id", "application_id"), allowMissingColumns=True
    )
    counts_df = activity_df.groupBy("client_id").agg(
        F.expr("count_if(application_id IS NULL) AS rows"),
        F.expr("count(application_id) AS _requests"),
    )
    is_skewed = f"rows > {page_rows} OR _requests > {MAX_PAGE_COST} / (rows + 1)"
    return Lookup.build(counts_df.filter(is_skewed).select("client_id", "_requests"))


def _collect_application_times(applications_df: DataFrame, clients: Lookup) -> Lookup:
    """Collect each client's distinct application times into a small, possibly empty ``_times`` array."""
    matched_df = clients.join(
        applications_df.select("client_id", "applied_at"), _CLIENT_KEY, "semi"
    )
    client_times_df = matched_df.unionByName(
        clients.table.select("client_id"), allowMissingColumns=True
    )
    return Lookup.build(
        client_times_df.groupBy("client_id").agg(
            F.collect_set("applied_at").alias("_times")
        )
    )


def _prune_unreachable_rows(
    transactions_df: DataFrame, long_history_clients: Lookup, max_length: int
) -> DataFrame:
    """Return the long-history clients' transactions, pruning rows that cannot appear in a history.

    A transaction that is not among the latest ``max_length`` before the next application is also
    too old for any later application.
    """
    next_application = F.expr(
        "array_min(filter(_times, applied -> applied > txn_date))"
    )
    matched_df = long_history_clients.join(
        transactions_df, _CLIENT_KEY, "inner"
    ).withColumn("_next", next_application)
    reachable_df = get_latest_rows(
        matched_df.drop("_times"),
        max_length,
        ["client_id", "_next"],
        estimate_size_bytes(transactions_df),
    )
    return reachable_df.select(transactions_df.columns)


def _add_busy_clients(
    applications_df: DataFrame,
    valid_txns_df: DataFrame,
    other_txns_df: DataFrame,
    busy_clients: Lookup,
    max_length: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Paginate busy clients and return all applications and transactions keyed by page, plus the join keys."""
    busy_apps_df, busy_txns_df = _paginate_timelines(
        busy_clients.join(applications_df, _CLIENT_KEY, "semi"),
        busy_clients.join(valid_txns_df, _CLIENT_KEY, "semi"),
        max_length,
    )
    default_page = F.lit(0).cast("long")
    other_apps_df = busy_clients.join(applications_df, _CLIENT_KEY, "anti").withColumn(
        "_page", default_page
    )
    keyed_apps_df = materialize(other_apps_df.unionByName(busy_apps_df))
    keyed_txns_df = other_txns_df.withColumn("_page", default_page).unionByName(
        busy_txns_df
    )
    if hot_keys := HotKeys.find(keyed_apps_df, _PAGE_KEY):
        # Salt the hot keys: a page that very many applications join to is replicated once per salt value.
        return (
            hot_keys.scatter(keyed_apps_df, F.xxhash64("application_id")),
            hot_keys.replicate(keyed_txns_df),
            [*_PAGE_KEY, "_salt"],
        )
    return keyed_apps_df, keyed_txns_df, _PAGE_KEY


def _paginate_timelines(
    applications_df: DataFrame, transactions_df: DataFrame, max_length: int
) -> tuple[DataFrame, DataFrame]:
    """Split each client's transactions into blocks of ``max_length``; page ``p`` holds blocks ``p - 1`` and ``p``."""
    # No application falls between transactions with the same timestamp, so only the last ``max_length``
    # rows per timestamp can be in any history. This bounds the number of ties on the timeline.
    reachable_df = get_latest_rows(
        transactions_df, max_length, ["client_id", "txn_date"]
    ).drop("recency")
    app_events_df = applications_df.select("client_id", F.struct("*").alias("_request"))
    timeline_df = materialize(
        reachable_df.unionByName(app_events_df, allowMissingColumns=True)
    )

    is_transaction = F.col("txn_date").isNotNull()
    event_time = epoch_micros(F.coalesce("txn_date", "_request.applied_at"))
    order_by = [event_time, is_transaction, "txn_id", F.col("_request.application_id")]
    numbered_df = with_running_aggregates(
        timeline_df,
        order_by,
        {"_seen": running_sum(is_transaction.cast("int"))},
        by=_CLIENT_KEY,
    )

    application_page = integer_divide("_seen", max_length)
    block = integer_divide(F.col("_seen") - 1, max_length)
    return (
        numbered_df.filter(~is_transaction).select(
            "_request.*", application_page.alias("_page")
        ),
        numbered_df.filter(is_transaction).select(
            *transactions_df.columns,
            F.explode(F.array(block, block + 1)).alias("_page"),
        ),
    )
