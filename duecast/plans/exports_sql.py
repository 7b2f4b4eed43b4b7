"""DuckDB reference SQL for the ``exports`` queries."""

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'
INTEGER = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"

RECORDS = f"""
    WITH lines AS (
        SELECT file_name, line_no, line_text,
               CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
                   regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
                   lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               ) END AS fields
        FROM export_lines WHERE ends_with(file_name, '.csv')),
    headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 0),
    records AS (
        SELECT file_name, line_text, names, coalesce(len(fields) <= len(names), false) AS well_formed,
               list_transform(fields, lambda f:
                   CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN f END) AS texts
        FROM lines JOIN headers USING (file_name) WHERE line_no > 0 AND line_text <> '')"""

INFER_EXPORT_SCHEMAS = f"""{RECORDS},
    header_columns AS (
        SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
        FROM headers),
    cells AS (
        SELECT header_columns.*, well_formed, texts[place] AS text
        FROM header_columns LEFT JOIN (FROM records WHERE well_formed) USING (file_name))
    SELECT file_name, column_name, (place - 1)::INTEGER AS column_pos,
           CASE WHEN bool_and(regexp_full_match(text, '{INTEGER}'))
                     AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '{DECIMAL_PATTERN}([eE][+-]?[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(well_formed) AS row_count, count(well_formed) - count(text) AS missing_count
    FROM cells GROUP BY file_name, column_name, place"""
