"""DuckDB SQL fragments shared by the reference queries of several modules."""

WHITE_SPACE = r"\t-\r\x85\pZ"
WHITE_SPACE_AND_SEPARATORS = rf"{WHITE_SPACE}\x1c-\x1f"
ZERO_TEXT_VECTOR = "list_transform(range(50), lambda i: 0.0::DOUBLE)"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def days_between(start: str, end: str) -> str:
    elapsed_micros = f"(epoch_us({end}) - epoch_us({start}))"
    micros_per_day = 86_400_000_000
    return f"({elapsed_micros} // {micros_per_day} - ({elapsed_micros} % {micros_per_day} < 0)::BIGINT)"


def words(text: str, blanks: str = WHITE_SPACE) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{blanks}]+')"


def decile_edges(values_sql: str) -> str:
    """Build a query for the 11 decile edges of a subquery's ``v`` column.

    An edge is strictly below a fitted value if and only if ``lower_value`` is.
    """
    return f"""
    SELECT edge_no::INTEGER AS edge_no, lower_value,
           lower_value + (upper_value - lower_value) * tenths / 10 AS edge
    FROM (
        SELECT edge_no, edge_no * (len(sorted) - 1) AS place, place % 10 AS tenths,
               sorted[place // 10 + 1] AS lower_value, sorted[(place + 9) // 10 + 1] AS upper_value
        FROM (
            SELECT unnest(range(11)) AS edge_no, sorted
            FROM (SELECT list(v ORDER BY v) AS sorted FROM ({values_sql}) WHERE v IS NOT NULL)
            WHERE sorted IS NOT NULL))"""


def text_vectors(
    word_vectors_sql: str = "SELECT token, vector, 1 AS idf FROM word_vectors",
    blanks: str = WHITE_SPACE,
) -> str:
    """Build a query for the ``txn_id``, ``known_tokens`` and ``vector`` of each distinct transaction."""
    return f"""
    WITH texts AS (SELECT DISTINCT txn_id, description FROM bank_txns),
    uses AS (SELECT txn_id, unnest({words("lower(description)", blanks)}) AS token FROM texts),
    cells AS (
        SELECT txn_id, idf, unnest(vector)::DOUBLE AS value, generate_subscripts(vector, 1) AS dim
        FROM uses JOIN ({word_vectors_sql}) USING (token)),
    means AS (
        SELECT txn_id, dim, count(*) AS known, sum(idf * value) / sum(idf) AS value
        FROM cells GROUP BY ALL),
    vectors AS (SELECT txn_id, known, list(value ORDER BY dim) AS vector FROM means GROUP BY ALL)
    SELECT txn_id, coalesce(known, 0)::INTEGER AS known_tokens,
           coalesce(vector, {ZERO_TEXT_VECTOR}) AS vector
    FROM texts LEFT JOIN vectors USING (txn_id)"""


def category_codes(applications_table: str = "loan_applications") -> str:
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name} AS category, application_id FROM {applications_table}"
        for name in ("product", "home_region", "employer")
    )
    return f"""
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY min(application_id)) - 1 AS code,
           category
    FROM ({unpivot_sql}) GROUP BY column_name, category"""


def encoded_applications(codes_sql: str) -> str:
    """Build a query for ``application_id`` and ``found``, a list of its three category codes (null if unseen)."""
    lookups_sql = ", ".join(
        f"(SELECT code FROM codes WHERE column_name = '{name}'"
        f" AND category IS NOT DISTINCT FROM {name})"
        for name in ("product", "home_region", "employer")
    )
    return f"WITH codes AS ({codes_sql}) SELECT application_id, [{lookups_sql}] AS found FROM loan_applications"


def split_name(order_by: str) -> str:
    row_number = f"row_number() OVER (ORDER BY {order_by})"
    row_count = "count(*) OVER ()"
    return f"""
    CASE WHEN {row_number} <= {row_count} * 3 // 5 THEN 'train'
         WHEN {row_number} <= {row_count} * 3 // 5 + {row_count} // 5 THEN 'val' ELSE 'test' END"""


RANKED_TRANSACTIONS = """
    SELECT *, count(*) OVER (PARTITION BY client_id) AS rows_seen,
           row_number() OVER (
               PARTITION BY client_id ORDER BY txn_date DESC NULLS FIRST, txn_id DESC) AS recency
    FROM bank_txns WHERE client_id IS NOT NULL"""

HISTORY_ROWS = (
    f"SELECT * FROM ({RANKED_TRANSACTIONS}) WHERE rows_seen >= 9 AND recency <= 550"
)

ACTIVE_CLIENTS = f"""
    SELECT client_id, rows_seen, least(rows_seen, 550)::INTEGER AS seq_length,
           txn_date AS last_date, {nan_to_null("target")} AS target
    FROM ({HISTORY_ROWS}) WHERE recency = 1"""

HISTORY_IDS = f"""
    SELECT client_id, list(txn_id ORDER BY recency DESC) AS txn_ids
    FROM ({HISTORY_ROWS}) GROUP BY client_id"""

PRIOR_ROWS = """
    SELECT application_id, applied_at, txn_id, txn_date,
           row_number() OVER (
               PARTITION BY application_id ORDER BY txn_date DESC, txn_id DESC) AS recency
    FROM loan_applications JOIN bank_txns USING (client_id)
    WHERE txn_date < applied_at QUALIFY recency <= 550"""
