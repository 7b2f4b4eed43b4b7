"""Naive DuckDB SQL reference implementations of the corpus queries with deterministic results."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
        FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        QUALIFY place <= greatest(n - 4, 0)),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
    WITH
    texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_TERMS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item, unnest([words[place : place + 12] FOR place IN range(1, greatest(len(words) - 11, 2))]) AS run
        FROM items WHERE len(words) > 0),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    ahead AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
        FROM placed),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS place
        FROM (SELECT *, words[: width] AS run FROM ahead, (SELECT DISTINCT len(run) AS width FROM windows))
        JOIN windows USING (run))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""
