"""DuckDB reference SQL for the ``drift`` queries.

The p-values cannot be computed in SQL, so the queries ending in ``_STATISTICS`` omit them.
"""

from staysift.queries.shared_sql import (
    BASELINE_END,
    SUBMISSIONS,
    replicate_baseline,
    categorical_drift,
    unpivot_feed,
    histogram,
    numeric_drift,
    psi_terms,
    with_predictions,
    terms,
    tokens,
    value_counts,
    truncate_to_week,
    weights,
)

_NUMERIC_VALUES = unpivot_feed(
    "nights price rating typing_seconds form_version", "DOUBLE"
)

_CATEGORICAL_VALUES = unpivot_feed("hotel channel market verified", "VARCHAR")

_NUMERIC_SAMPLES = f"(SELECT *, 0 AS part FROM {_NUMERIC_VALUES})"

_CATEGORICAL_SAMPLES = f"(SELECT *, 0 AS part FROM {_CATEGORICAL_VALUES})"

_HOTEL_NUMERIC_SAMPLES = (
    f"(SELECT *, hotel AS part FROM {_NUMERIC_VALUES} WHERE hotel IS NOT NULL)"
)

_HOTEL_CATEGORICAL_SAMPLES = (
    f"(SELECT *, hotel AS part FROM {_CATEGORICAL_VALUES} WHERE hotel IS NOT NULL)"
)

_PERIOD_COLUMNS = f"submitted_at < {BASELINE_END} AS is_baseline, {truncate_to_week('submitted_at')} AS week_start"

BASELINE_HISTOGRAM = f"SELECT * EXCLUDE (part) FROM {histogram(_NUMERIC_SAMPLES)}"

PSI_NUMERIC = (
    f"SELECT * EXCLUDE (part, ks_statistic) FROM {numeric_drift(_NUMERIC_SAMPLES)}"
)

PSI_EXPLICIT_EDGES = f"""
WITH counts AS (
    SELECT 0 AS part, 'price' AS column_name, bin, lo::DOUBLE AS lower_edge,
        hi::DOUBLE AS upper_edge, count(*) FILTER (submitted_at < {BASELINE_END}) AS n_baseline,
        count(*) FILTER (submitted_at >= {BASELINE_END}) AS n_current
    FROM (VALUES (0, 0, 50), (1, 50, 100), (2, 100, 150), (3, 150, 250), (4, 250, 500))
        AS bands(bin, lo, hi)
    LEFT JOIN review_feed ON price >= lo AND (price < hi OR price = 500 AND hi = 500) GROUP BY ALL
)
SELECT bin, lower_edge, upper_edge, n_baseline, n_current, psi_term, sum(psi_term) OVER () AS psi
FROM {psi_terms("counts")}
"""

CATEGORY_SHARES = f"""
SELECT column_name, value AS category, n_baseline, n_current, baseline_share, current_share
FROM {psi_terms(value_counts(_CATEGORICAL_SAMPLES))} WHERE value IS NOT NULL
"""

PSI_CATEGORICAL = f"SELECT * EXCLUDE (part, top_category) FROM {categorical_drift(_CATEGORICAL_SAMPLES)}"

KS_TEST_STATISTICS = f"""
SELECT column_name, n_baseline, n_current, ks_statistic FROM {numeric_drift(_NUMERIC_SAMPLES)}
"""

DRIFT_BY_WINDOW_STATISTICS = f"""
SELECT part AS week_start, column_name, 'numeric' AS kind, n_baseline, n_current, n_out_of_range,
    psi, ks_statistic
FROM {numeric_drift(replicate_baseline(_NUMERIC_VALUES, "week_start"))}
UNION ALL
SELECT part, column_name, 'categorical', n_baseline, n_current, NULL, psi, NULL
FROM {categorical_drift(replicate_baseline(_CATEGORICAL_VALUES, "week_start"))}
"""

DRIFT_WEEK_OVER_WEEK = f"""
WITH weekly AS MATERIALIZED (
    SELECT week_start + shift AS part, column_name, shift = 7 AS is_baseline, value
    FROM {_NUMERIC_VALUES}, (VALUES (0), (7)) AS shifts(shift)
)
SELECT part AS week_start, * EXCLUDE (part) FROM {numeric_drift("weekly")}
WHERE part IN (SELECT part FROM weekly GROUP BY part HAVING count(DISTINCT is_baseline) = 2)
"""

PSI_BY_HOTEL = f"""
SELECT part AS hotel, column_name, n_baseline, n_current, n_out_of_range, psi
FROM {numeric_drift(_HOTEL_NUMERIC_SAMPLES)} WHERE column_name IN ('price', 'rating')
UNION ALL
SELECT part, column_name, n_baseline, n_current, NULL, psi
FROM {categorical_drift(_HOTEL_CATEGORICAL_SAMPLES)} WHERE column_name = 'channel'
"""

KS_TEST_BY_HOTEL_STATISTICS = f"""
SELECT part AS hotel, n_baseline, n_current, ks_statistic FROM {numeric_drift(_HOTEL_NUMERIC_SAMPLES)}
WHERE column_name = 'typing_seconds' AND n_baseline > 0 AND n_current > 0
"""

SCORE_DRIFT = f"""
WITH s AS MATERIALIZED (
    SELECT 'p' AS column_name, round(p, 3) AS value, prediction, {_PERIOD_COLUMNS}
    FROM {with_predictions(SUBMISSIONS)}
),
verdicts AS (SELECT * REPLACE (prediction AS value) FROM s)
SELECT part AS week_start, n.n_baseline, n.n_current, flagged_share, n_out_of_range,
    n.psi AS score_psi, ks_statistic, c.psi AS verdict_psi
FROM {numeric_drift(replicate_baseline("s", "week_start"))} n
JOIN {categorical_drift(replicate_baseline("verdicts", "week_start"))} c USING (part)
JOIN (SELECT week_start AS part, avg(prediction) AS flagged_share FROM s GROUP BY ALL) USING (part)
"""

TRAINING_SERVING_DRIFT = f"""
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (
        SELECT text, channel, false AS is_baseline FROM review_feed WHERE channel IS NOT NULL
        UNION ALL SELECT text, NULL, true FROM hotel_reviews
    ) WHERE text IS NOT NULL
),
sizes AS (
    SELECT channel, is_baseline, unnest(['n_chars', 'n_tokens']) AS column_name,
        unnest([length(text), coalesce(n_tokens, 0)])::DOUBLE AS value
    FROM texts
    LEFT JOIN (SELECT id, count(*) AS n_tokens FROM {tokens("texts")} GROUP BY id) USING (id)
)
SELECT part AS channel, column_name AS feature, * EXCLUDE (part, column_name)
FROM {numeric_drift(replicate_baseline("sizes", "channel"))}
"""

TOKEN_DRIFT = f"""
WITH texts AS MATERIALIZED (SELECT text, {_PERIOD_COLUMNS}, row_number() OVER () AS id FROM review_feed),
words AS (
    SELECT week_start, is_baseline, 'text' AS column_name, token AS value
    FROM texts JOIN {tokens("texts")} USING (id)
)
SELECT part AS week_start, n_current AS n_tokens, n_new, psi, top_category AS top_token
FROM {categorical_drift(replicate_baseline("words", "week_start"))} WHERE n_baseline > 0
"""

FEATURE_DRIFT = f"""
WITH texts AS MATERIALIZED (
    SELECT DISTINCT submission_id AS id, text, {_PERIOD_COLUMNS}
    FROM review_feed WHERE text IS NOT NULL AND submitted_at IS NOT NULL
),
sizes AS (
    SELECT count(*) FILTER (is_baseline) AS n, count(*) FILTER (NOT is_baseline) AS m FROM texts
),
at_least AS (
    SELECT term, sum(is_baseline::INT) OVER down AS b, sum((NOT is_baseline)::INT) OVER down AS c
    FROM {weights("texts")} JOIN texts USING (id)
    WINDOW down AS (PARTITION BY term ORDER BY round(weight, 6) DESC)
)
SELECT term, coalesce(max(b), 0)::BIGINT AS df_baseline, coalesce(max(c), 0)::BIGINT AS df_current,
    if(n > 0 AND m > 0, coalesce(max(abs(b / n - c / m)), 0), NULL) AS ks_statistic
FROM stored_terms LEFT JOIN at_least USING (term), sizes
WHERE model_name = 'live' GROUP BY term, n, m
"""

VOCABULARY_COVERAGE = f"""
SELECT {truncate_to_week("submitted_at")} AS week_start, count(DISTINCT id) AS n_submissions,
    coalesce(sum(occurrences), 0)::BIGINT AS n_occurrences,
    coalesce(sum(occurrences) FILTER (idf IS NOT NULL), 0)::BIGINT AS n_known,
    n_known / nullif(n_occurrences, 0) AS coverage,
    count(DISTINCT term) FILTER (idf IS NULL) AS n_unknown_terms,
    n_submissions - count(DISTINCT id) FILTER (idf IS NOT NULL) AS n_zero_vectors
FROM {SUBMISSIONS} LEFT JOIN {terms(SUBMISSIONS)} USING (id)
LEFT JOIN (SELECT * FROM stored_terms WHERE model_name = 'live') USING (term)
WHERE submitted_at IS NOT NULL GROUP BY week_start
"""
