"""DuckDB reference SQL for the ``sampling`` queries that do not involve randomness."""

from duecast.plans.common_sql import (
    ACTIVE_CLIENTS,
    days_between,
    nan_to_null,
    split_name,
)

SPLIT_BY_DATE = """
    SELECT txn_id, txn_date,
           CASE WHEN epoch_us(txn_date) < (SELECT median(epoch_us(txn_date)) FROM bank_txns)
                THEN 'before' ELSE 'after' END AS side
    FROM bank_txns WHERE txn_date IS NOT NULL"""

SPLIT_TEMPORAL = f"""
    SELECT txn_id, txn_date, {split_name("txn_date NULLS LAST, txn_id")} AS split FROM bank_txns"""

CLASS_DISTRIBUTION = f"""
    WITH dealt AS (
        SELECT {split_name("applied_at NULLS LAST, application_id")} AS split,
               {nan_to_null("target")} AS target
        FROM loan_applications)
    SELECT 'class' AS scope, split, target, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
    FROM dealt GROUP BY split, target
    UNION ALL SELECT 'split', split, NULL, count(*), count(*) / sum(count(*)) OVER ()
    FROM dealt GROUP BY split
    UNION ALL SELECT 'all', NULL, NULL, count(*), 1 FROM dealt HAVING count(*) > 0"""

TEMPORAL_WEIGHTS = f"""
    WITH aged AS (
        SELECT txn_id, {days_between("txn_date", "max(txn_date) OVER ()")} AS age_days,
               exp(-age_days / 365) + 0.5 AS raw
        FROM bank_txns)
    SELECT txn_id, age_days, raw * count(*) OVER () / sum(raw) OVER () AS weight FROM aged"""

_CLASS_WEIGHT = """count(target) OVER () / nullif(
    count(DISTINCT target) OVER () * count(target) OVER (PARTITION BY target), 0)"""

CLASS_WEIGHTS = f"""
    SELECT application_id, target, {_CLASS_WEIGHT} AS weight
    FROM (SELECT application_id, {nan_to_null("target")} AS target FROM loan_applications)"""


def _recency_and_class_weights_sql(source_sql: str, date_column: str) -> str:
    return f"""
    SELECT *, count(*) OVER () AS n, raw / avg(raw) OVER () AS recency_weight,
           {_CLASS_WEIGHT} AS class_weight
    FROM (
        SELECT *, exp(-{days_between(date_column, f"max({date_column}) OVER ()")} / 365) + 0.5 AS raw
        FROM ({source_sql}) WHERE {date_column} IS NOT NULL AND NOT isnan(target))"""


COMBINED_WEIGHTS = f"""
    SELECT application_id, recency_weight, class_weight,
           n * (0.7 * recency_weight + 0.3 * class_weight) AS weight
    FROM ({_recency_and_class_weights_sql("FROM loan_applications", "applied_at")})"""

SAMPLE_WEIGHTS = f"""
    SELECT client_id, unnest(['temporal', 'balanced', 'combined']) AS method,
           (n * unnest([recency_weight, class_weight, 0.7 * recency_weight + 0.3 * class_weight])
           )::FLOAT AS weight
    FROM ({_recency_and_class_weights_sql(ACTIVE_CLIENTS, "last_date")})"""
