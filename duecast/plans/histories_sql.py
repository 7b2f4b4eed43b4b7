"""DuckDB reference SQL for the ``histories`` queries."""

from duecast.plans.common_sql import (
    ACTIVE_CLIENTS,
    HISTORY_IDS,
    HISTORY_ROWS,
    PRIOR_ROWS,
    days_between,
    decile_edges,
    nan_to_null,
)

PREPARE_CLIENT_HISTORIES = f"""
    WITH lists AS (
        SELECT client_id, list({{
            txn_date: txn_date, description: lower(coalesce(description, '')),
            amount: {nan_to_null("amount")}, send_flag: coalesce(send_flag, 'unknown')
        }} ORDER BY recency DESC) AS transactions
        FROM ({HISTORY_ROWS}) GROUP BY client_id)
    SELECT client_id, transactions, seq_length, target, last_date
    FROM lists JOIN ({ACTIVE_CLIENTS}) USING (client_id)"""

_BUCKETED_CLIENTS = f"""
    WITH clients AS ({ACTIVE_CLIENTS}),
    edges AS ({decile_edges("SELECT seq_length AS v FROM clients")}),
    bucketed AS (
        SELECT *, (SELECT count(*) FROM edges
                   WHERE edge_no BETWEEN 1 AND 9 AND lower_value < seq_length)::INTEGER AS bucket
        FROM clients)"""

BUCKET_HISTORY_LENGTHS = f"""{_BUCKETED_CLIENTS}
    SELECT client_id, seq_length, bucket, low.edge AS lower_edge, high.edge AS upper_edge
    FROM bucketed
    JOIN edges low ON low.edge_no = bucket JOIN edges high ON high.edge_no = bucket + 1"""

DEFAULT_RATE_BY_HISTORY_LENGTH = f"""{_BUCKETED_CLIENTS}
    SELECT bucket, count(*) AS client_count, min(seq_length) AS min_length,
           max(seq_length) AS max_length, count(*) FILTER (target IN (0, 1)) AS labelled,
           count(*) FILTER (target = 1) AS defaults, defaults / nullif(labelled, 0) AS default_rate
    FROM bucketed GROUP BY bucket"""

APPLICATION_HISTORIES = f"""
    WITH lists AS (
        SELECT application_id, list(txn_id ORDER BY recency DESC) AS txn_ids,
               list({days_between("txn_date", "applied_at")} ORDER BY recency DESC) AS days_before
        FROM ({PRIOR_ROWS}) GROUP BY application_id)
    SELECT application_id, client_id, coalesce(len(txn_ids), 0)::INTEGER AS seq_length,
           coalesce(txn_ids, []) AS txn_ids, coalesce(days_before, [])::INTEGER[] AS days_before
    FROM loan_applications LEFT JOIN lists USING (application_id)"""

REFRESH_CLIENT_HISTORIES = f"""
    WITH first_load AS (SELECT * FROM bank_txns WHERE loaded_at < '2024-07-01'),
    earlier AS (WITH bank_txns AS (SELECT * FROM first_load) {HISTORY_IDS}),
    rebuilt AS ({HISTORY_IDS})
    SELECT client_id, rebuilt.txn_ids, seq_length, target,
           CASE WHEN earlier.txn_ids IS NULL THEN 'inserted'
                WHEN earlier.txn_ids = rebuilt.txn_ids THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM rebuilt JOIN ({ACTIVE_CLIENTS}) USING (client_id) LEFT JOIN earlier USING (client_id)"""

MERGE_LATEST_MONTH = f"""
    SELECT client_id, rows_seen, txn_ids, last_date, target
    FROM ({ACTIVE_CLIENTS}) JOIN ({HISTORY_IDS}) USING (client_id)
    WHERE client_id IN (
        SELECT client_id FROM bank_txns
        WHERE loaded_at >= (SELECT date_trunc('month', max(loaded_at)) FROM bank_txns))"""
