"""DuckDB reference SQL for the ``corpus`` queries whose results do not depend on random sampling."""

from staysift.queries.shared_sql import strip_whitespace

_PARTNER_COLUMNS = "row_no lodging party headline verdict stars body thread"

_PARTNER_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {index} AS column_index, {name}::VARCHAR AS value "
    "FROM partner_reviews"
    for index, name in enumerate(_PARTNER_COLUMNS.split())
)

PROFILE_COLUMNS = f"""
WITH profile AS (
    SELECT column_name, column_index, median(coalesce(length(value), 3))::DOUBLE AS median_length,
        if(count(DISTINCT value) <= 5, count(DISTINCT value), NULL)::INT AS few_values
    FROM ({_PARTNER_CELLS}) GROUP BY column_name, column_index
)
SELECT *, row_number() OVER (ORDER BY median_length DESC, column_index) = 1 AS is_text,
    few_values IS NOT NULL AND count(few_values) OVER (ORDER BY column_index) = 1 AS is_label
FROM profile
"""

CLEANING_LOSSES = f"""
SELECT source, count(*) AS n_rows, count(text || deceptive) AS n_pair,
    count(*) FILTER (is_complete) AS n_complete,
    count(*) FILTER (is_complete AND bare <> text) AS n_stripped,
    count(*) FILTER (is_complete AND bare = '') AS n_empty,
    count(*) FILTER (bare <> '') AS n_scorable
FROM (
    SELECT *, {strip_whitespace("text")} AS bare,
        (deceptive || hotel || polarity || source || text) IS NOT NULL AS is_complete
    FROM hotel_reviews
) GROUP BY source
"""

SPLIT_BY_SETTINGS = """
WITH classes AS (
    SELECT kind AS label, count(*) AS k, (sum(count(*)) OVER ())::BIGINT AS n
    FROM moderated_reviews WHERE remark IS NOT NULL AND kind IS NOT NULL GROUP BY kind
),
shares AS (
    SELECT run_name, label, k, n - ceil(coalesce(test_size, 0.2::DOUBLE) * n)::BIGINT AS t,
        k * t // n AS places, k * t % n AS remainder
    FROM classes, run_settings
    WHERE coalesce(test_size, 0.2) > 0 AND coalesce(test_size, 0.2) < 1
),
quotas AS (
    SELECT *, places + (
        row_number() OVER (PARTITION BY run_name ORDER BY remainder DESC, label)
        <= t - sum(places) OVER (PARTITION BY run_name)
    )::INT AS n_train
    FROM shares
)
SELECT run_name, label, n_train, k - n_train AS n_test FROM quotas
"""
