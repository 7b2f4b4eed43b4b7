"""DuckDB reference SQL for the ``features`` queries."""

from duecast.plans.common_sql import (
    PRIOR_ROWS,
    category_codes,
    days_between,
    decile_edges,
    encoded_applications,
    finite_or_null,
)

_AGE = days_between("txn_date", "(SELECT max(txn_date) FROM bank_txns)")
_AGE_AT_GIVEN_DATE = days_between("txn_date", "TIMESTAMP '2024-07-01'")
_EARLIER_APPLICATIONS = (
    "(SELECT * FROM loan_applications WHERE applied_at < '2024-01-01')"
)

AMOUNT_EDGES = f"""
    WITH amounts AS (SELECT {finite_or_null("amount")} AS v FROM bank_txns)
    SELECT edge_no, edge FROM ({decile_edges("FROM amounts")})"""

RECENCY_EDGES = f"""
    WITH ages AS (SELECT {_AGE} AS latest, {_AGE_AT_GIVEN_DATE} AS given FROM bank_txns)
    SELECT 'latest' AS basis, edge_no, edge FROM ({decile_edges("SELECT latest AS v FROM ages")})
    UNION ALL SELECT 'given', edge_no, edge FROM ({decile_edges("SELECT given AS v FROM ages")})"""


def _bucket(feature: str) -> str:
    return f"""
    CASE WHEN rows.{feature} IS NOT NULL THEN (
        SELECT count(*) FROM ({decile_edges(f"SELECT {feature} AS v FROM rows")})
        WHERE edge_no BETWEEN 1 AND 9 AND lower_value < rows.{feature}
    )::INTEGER END AS {feature}_bucket"""


BUCKET_TRANSACTIONS = f"""
    WITH rows AS (SELECT txn_id, {finite_or_null("amount")} AS amount, {_AGE} AS age FROM bank_txns)
    SELECT txn_id, {_bucket("amount")}, {_bucket("age")} FROM rows"""

OFFER_FEATURES = f"""
    WITH sizes AS (SELECT application_id, count(*) AS size FROM ({PRIOR_ROWS}) GROUP BY ALL),
    sized AS (
        SELECT application_id, applied_at, coalesce(size, 0) AS v
        FROM loan_applications LEFT JOIN sizes USING (application_id)),
    edges AS ({decile_edges("FROM sized")})
    SELECT application_id, coalesce(month(applied_at) - 1, 0)::INTEGER AS offer_month,
           least(v // 50, 10)::INTEGER AS history_bucket,
           (SELECT count(*) FROM edges WHERE lower_value < v)::INTEGER AS edge_bucket
    FROM sized"""

FIT_CATEGORIES = category_codes()

ENCODE_CATEGORIES = f"""
    SELECT application_id, list_transform(found, lambda code: coalesce(code, 0)) AS codes,
           (3 - list_count(found))::INTEGER AS unseen_count
    FROM ({encoded_applications(category_codes(_EARLIER_APPLICATIONS))})"""

_STDDEV = "CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END"

FIT_NORMALIZER = f"""
    WITH steps AS (SELECT unnest(steps) AS step FROM prepared_examples),
    cells AS (SELECT unnest(step) AS v, generate_subscripts(step, 1) - 1 AS dim FROM steps)
    SELECT dim::INTEGER AS dim_no, count(*) AS step_count, avg(v) AS mean_value,
           {_STDDEV} AS std_value
    FROM cells GROUP BY dim"""

NORMALIZE_STEPS = f"""
    WITH scaled AS (
        SELECT *, (SELECT list(fitted ORDER BY dim_no) FROM ({FIT_NORMALIZER}) fitted) AS scales
        FROM prepared_examples)
    SELECT example_id, list_transform(steps, lambda step: list_transform(
        step, lambda v, dim: (v - scales[dim].mean_value) / scales[dim].std_value)) AS steps
    FROM scaled"""


def _standardize_sql(column: str) -> str:
    from_clause = (
        f"FROM (SELECT {finite_or_null(column)} AS v FROM {_EARLIER_APPLICATIONS})"
    )
    return f"({finite_or_null(column)} - (SELECT avg(v) {from_clause})) / (SELECT {_STDDEV} {from_clause})"


NORMALIZE_APPLICATIONS = f"""
    SELECT application_id, {_standardize_sql("requested_amount")} AS requested_amount_z,
           {_standardize_sql("term_months")} AS term_months_z,
           {_standardize_sql("monthly_income")} AS monthly_income_z,
           {_standardize_sql("filing_fee")} AS filing_fee_z
    FROM loan_applications"""
