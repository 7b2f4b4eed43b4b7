"""DuckDB SQL equivalents of the queries in ``transactions``."""

from duecast.plans.common_sql import RANKED_TRANSACTIONS, finite_or_null, nan_to_null

NORMALIZE_TRANSACTIONS = f"""
    SELECT txn_id, client_id, txn_date, lower(coalesce(description, '')) AS description,
           {nan_to_null("amount")} AS amount, coalesce(send_flag, 'unknown') AS send_flag,
           {nan_to_null("target")} AS target
    FROM bank_txns"""

FILTER_ACTIVE_CLIENTS = f"""
    SELECT txn_id, client_id, txn_date, description, amount, send_flag, target
    FROM ({RANKED_TRANSACTIONS}) WHERE rows_seen >= 9"""

LAST_N_TRANSACTIONS = f"""
    SELECT client_id, (least(rows_seen, 550) - recency)::INTEGER AS step_no, txn_id, txn_date, amount
    FROM ({RANKED_TRANSACTIONS}) WHERE recency <= 550"""

LATEST_TARGET = f"""
    SELECT client_id, txn_id AS last_txn_id, txn_date AS last_date, {nan_to_null("target")} AS target
    FROM ({RANKED_TRANSACTIONS}) WHERE recency = 1"""


def _build_quality_report_sql(table: str, float_columns: list[str]) -> str:
    replace_exprs = ", ".join(
        f"{nan_to_null(name)} AS {name}" for name in float_columns
    )
    return f"""(
    WITH rows AS (SELECT * REPLACE ({replace_exprs}) FROM {table}),
    filled AS (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM rows) ON COLUMNS(*)
        INTO NAME column_name VALUE filled_count),
    sized AS (SELECT *, (SELECT count(*) FROM rows) AS total_rows FROM filled)
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           total_rows - filled_count AS missing_count,
           100 * missing_count / nullif(total_rows, 0) AS missing_pct,
           total_rows, (count(*) OVER ())::INTEGER AS total_columns,
           total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM rows)) AS duplicate_rows
    FROM sized JOIN (DESCRIBE {table}) USING (column_name))"""


_APPLICATION_FLOAT_COLUMNS = [
    "requested_amount",
    "monthly_income",
    "filing_fee",
    "target",
]

QUALITY_REPORT = " UNION ALL ".join(
    [
        _build_quality_report_sql("bank_txns", ["amount", "target"]),
        _build_quality_report_sql("loan_applications", _APPLICATION_FLOAT_COLUMNS),
    ]
)

COLUMN_STATS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS value_count,
           avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
           max(v) AS max_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
           quantile_cont(v, 0.75) AS q75
    FROM (SELECT {finite_or_null(column)} AS v FROM {table})"""
    for table, columns in (
        ("bank_txns", ["amount", "target"]),
        ("loan_applications", ["term_months", *_APPLICATION_FLOAT_COLUMNS]),
    )
    for column in columns
)
