"""DuckDB SQL equivalents for the corpus query columns that can be reproduced exactly."""

# Count metrics returned by quality_verdicts.
QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, first, second, third) AS n
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS i, unnest(words) AS first,
            unnest(words[2:]) AS second, unnest(words[3:]) AS third
        FROM texts
    )
    WHERE third IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM windows WHERE n > 1)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(lines.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

# Base phrase positions returned by license_scan.
LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, i, CASE
        WHEN [a, b, c, d] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN [a, b, c, d] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN [a, b, c] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS name
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS i, unnest(words) AS a, unnest(words[2:]) AS b,
            unnest(words[3:]) AS c, unnest(words[4:]) AS d
        FROM texts
    )
    WHERE name IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(i) AS n_base, min(i) AS first_word,
    max(i) AS last_word, coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
