"""DuckDB reference SQL for the queries in ``files``."""

_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)"""

_NULL_MARKERS = """
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
"""

# Assumes that every quote character belongs to a quoted field. Stray quotes and carriage returns
# are covered by tests on hand-written files.
_FILES_CTE = rf"""
WITH parsed AS (
    SELECT file_id, dataset, length(regexp_replace(csv_text, '[^"]', '', 'g')) % 2 = 1 AS is_open,
        [
            [
                if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)
            ]
            FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        ] AS lines
    FROM review_files
),
judged AS (
    SELECT file_id, dataset, lines[1] AS header, lines[2:] AS records, CASE
        WHEN is_open THEN 'open_quote'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'extra_fields'
    END AS defect
    FROM parsed
),
checked AS (
    SELECT *, coalesce(defect, if(header = expected, 'ok', 'other_header')) AS status
    FROM judged LEFT JOIN (
        SELECT dataset, arg_min(header, file_id) AS expected
        FROM judged WHERE defect IS NULL GROUP BY ALL
    ) USING (dataset)
),
records AS (
    SELECT * EXCLUDE (record), [if(f IN ({_NULL_MARKERS}), NULL, f) FOR f IN record] AS fields
    FROM (SELECT file_id, dataset, header, defect, status, unnest(records) AS record FROM checked)
),
header_columns AS (
    SELECT DISTINCT dataset, (generate_subscripts(header, 1) - 1)::INT AS column_index,
        unnest(header) AS column_name
    FROM checked WHERE status = 'ok'
),
cells AS (
    SELECT c.*, file_id, fields[column_index + 1] AS value
    FROM header_columns c LEFT JOIN records r ON c.dataset = r.dataset AND status = 'ok'
)
"""

_COLUMN_ROLES_CTE = f"""
{_FILES_CTE},
profiles AS (
    SELECT dataset, column_index AS i, lower(column_name) AS name,
        median(coalesce(length(value), 3)) AS median_length, count(DISTINCT value) AS n_values
    FROM cells GROUP BY ALL
),
roles AS (
    SELECT dataset, fallback,
        coalesce(
            min(i) FILTER (name IN ('text', 'review', 'content', 'opinion')),
            if(fallback = 'position', 0, first(i ORDER BY median_length DESC, i))
        ) AS text_index,
        coalesce(
            min(i) FILTER (name IN ('label', 'class', 'target', 'deceptive', 'truthful')),
            min(i) FILTER (if(fallback = 'position', i = 1, n_values <= 5))
        ) AS label_index
    FROM profiles, (VALUES ('profile'), ('position')) AS kinds(fallback) GROUP BY dataset, fallback
)
"""

LOAD_REVIEW_FILES = f"""
{_FILES_CTE}
SELECT file_id, fields[1] AS deceptive, fields[2] AS hotel, fields[3] AS polarity,
    fields[4] AS source, fields[5] AS text
FROM records
WHERE dataset = 'main' AND defect IS NULL
    AND header = ['deceptive', 'hotel', 'polarity', 'source', 'text']
"""

VALIDATE_REVIEW_FILES = f"""
{_FILES_CTE}
SELECT file_id, dataset, status, if(status = 'ok', len(records), NULL) AS n_records,
    if(status = 'ok', len([r FOR r IN records IF len(r) < len(header)]), NULL) AS n_short
FROM checked
"""

INFER_COLUMN_TYPES = rf"""
{_FILES_CTE}
SELECT dataset, column_index, column_name, CASE
    WHEN count(value) = 0 THEN 'double'
    WHEN bool_and(regexp_full_match(value, ' *[+-]?\d+ *'))
        AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
        THEN 'double'
    WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string'
END AS column_type, count(file_id) AS n_rows, count(file_id) - count(value) AS n_missing
FROM cells GROUP BY dataset, column_index, column_name
"""

RESOLVE_COLUMNS = f"""
{_COLUMN_ROLES_CTE}
SELECT roles.dataset, fallback, t.column_name AS text_column, l.column_name AS label_column, CASE
    WHEN label_index IS NULL THEN 'no_label'
    WHEN label_index = text_index THEN 'same_column'
    ELSE 'ok'
END AS status
FROM roles
JOIN header_columns t ON t.dataset = roles.dataset AND t.column_index = text_index
LEFT JOIN header_columns l ON l.dataset = roles.dataset AND l.column_index = label_index
"""

NORMALIZE_LABELS = f"""
{_COLUMN_ROLES_CTE},
counts AS (
    SELECT dataset, fields[label_index + 1] AS raw_label, count(*) AS n_rows
    FROM records JOIN roles USING (dataset)
    WHERE status = 'ok' AND fallback = 'profile' AND text_index <> label_index
        AND fields[text_index + 1] IS NOT NULL AND fields[label_index + 1] IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, raw_label,
    if(mapped, if(lower(raw_label) IN ('deceptive', 'fake'), '1', '0'), lower(raw_label)) AS label,
    mapped, n_rows
FROM counts JOIN (
    SELECT dataset, bool_and(lower(raw_label) IN ('deceptive', 'truthful'))
        OR bool_and(lower(raw_label) IN ('fake', 'real')) AS mapped
    FROM counts GROUP BY dataset
) USING (dataset)
"""
