"""DuckDB SQL equivalents of the queries in ``text``."""

from duecast.plans.common_sql import (
    HISTORY_ROWS,
    WHITE_SPACE,
    WHITE_SPACE_AND_SEPARATORS,
    text_vectors,
    words,
)

_TOKENS = words("lower(description)")


def _clean_tokens_sql(delimiters: str) -> str:
    return words(
        f"regexp_replace(lower(description), '[^а-яa-z0-9{delimiters}]', '', 'g')",
        delimiters,
    )


def _vocabulary_sql(delimiters: str) -> str:
    return f"""
    WITH documents AS (SELECT row_number() OVER () AS document, description FROM bank_txns),
    uses AS (SELECT document, unnest({words("lower(description)", delimiters)}) AS token FROM documents)
    SELECT token, count(*) AS occurrences, count(DISTINCT document) AS doc_count,
           ln((1 + (SELECT count(*) FROM bank_txns)) / (1 + count(DISTINCT document))) + 1 AS idf
    FROM uses GROUP BY token ORDER BY occurrences DESC, token LIMIT 40000"""


CLEAN_DESCRIPTIONS = f"""
    SELECT txn_id, coalesce(array_to_string({_clean_tokens_sql(WHITE_SPACE_AND_SEPARATORS)}, ' '), '') AS clean_text
    FROM bank_txns"""

FIT_TFIDF = _vocabulary_sql(WHITE_SPACE_AND_SEPARATORS)

TFIDF_DESCRIPTIONS = f"""
    WITH uses AS (
        SELECT txn_id, unnest({_TOKENS}) AS token
        FROM (SELECT DISTINCT txn_id, description FROM bank_txns)),
    terms AS (
        SELECT txn_id, token, count(*)::INTEGER AS term_count, sum(idf) AS weight
        FROM uses JOIN ({_vocabulary_sql(WHITE_SPACE)}) USING (token) GROUP BY txn_id, token)
    SELECT txn_id, token, term_count,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY txn_id)) AS tfidf
    FROM terms"""

EMBED_DESCRIPTIONS = f"""
    SELECT txn_id, known_tokens, vector::FLOAT[] AS embedding
    FROM bank_txns JOIN ({text_vectors(blanks=WHITE_SPACE_AND_SEPARATORS)}) USING (txn_id)"""

WEIGHTED_WORDS = f"SELECT token, vector, idf FROM word_vectors JOIN ({_vocabulary_sql(WHITE_SPACE)}) USING (token)"

EMBED_DESCRIPTIONS_TFIDF = f"""
    SELECT txn_id, vector::FLOAT[] AS embedding
    FROM bank_txns JOIN ({text_vectors(WEIGHTED_WORDS)}) USING (txn_id)"""

ENTITY_EMBED = f"""
    WITH flags AS (SELECT * FROM entity_vectors WHERE feature = 'send_flag'),
    channels AS (SELECT * FROM entity_vectors WHERE feature = 'channel'),
    coded AS (
        SELECT txn_id, coalesce(flags.code, 0) AS flag_code, coalesce(channels.code, 0) AS channel_code
        FROM bank_txns
        LEFT JOIN flags ON flags.category = coalesce(send_flag, 'unknown')
        LEFT JOIN channels ON channels.category = channel)
    SELECT txn_id, flag_code, channel_code,
           texts.vector::FLOAT[] || flags.vector || channels.vector AS embedding
    FROM coded JOIN ({text_vectors()}) texts USING (txn_id)
    JOIN flags ON flags.code = flag_code JOIN channels ON channels.code = channel_code"""

_HISTORY_VECTORS = f"""
    SELECT client_id, count(*)::INTEGER AS seq_length, list(vector ORDER BY recency DESC) AS steps
    FROM ({HISTORY_ROWS}) JOIN ({text_vectors()}) USING (txn_id) GROUP BY client_id"""

EMBED_SEQUENCES = f"""
    SELECT client_id, seq_length, steps::FLOAT[][] AS steps FROM ({_HISTORY_VECTORS})"""

POOL_HISTORY = f"""
    WITH turned AS (
        SELECT *, list_transform(
            range(1, 51), lambda dim: list_transform(steps, lambda step: step[dim])) AS dims
        FROM ({_HISTORY_VECTORS}))
    SELECT client_id, seq_length, (
        list_transform(dims, lambda dim: list_max(dim))
        || list_transform(dims, lambda dim: list_avg(dim)))::FLOAT[] AS pooled
    FROM turned"""

VOCABULARY_COVERAGE = f"""
    WITH documents AS (
        SELECT row_number() OVER () AS document, description,
               date_trunc('month', txn_date)::DATE AS txn_month
        FROM bank_txns),
    variants AS (
        SELECT 'lowered' AS variant, *, {_TOKENS} AS tokens FROM documents
        UNION ALL SELECT 'cleaned', *, {_clean_tokens_sql(WHITE_SPACE)} FROM documents),
    uses AS (
        SELECT variant, txn_month, document, unnest(list_append(tokens, NULL)) AS token
        FROM variants)
    SELECT variant, txn_month, count(DISTINCT document) AS row_count, count(token) AS token_count,
           count(vector) AS known_count,
           count(DISTINCT token) FILTER (vector IS NULL) AS unknown_distinct,
           row_count - count(DISTINCT document) FILTER (vector IS NOT NULL) AS zero_rows
    FROM uses LEFT JOIN word_vectors USING (token) GROUP BY variant, txn_month"""
