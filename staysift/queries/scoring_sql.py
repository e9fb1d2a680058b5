"""DuckDB reference SQL for the queries in ``scoring``."""

from staysift.queries.shared_sql import (
    SUBMISSIONS,
    with_predictions,
    truncate_to_week,
    weights,
)

SCORE_TABLE = f"""
SELECT submission_id, prediction,
    if(prediction = 1, 'Deceptive / Fake', 'Truthful / Real') AS verdict,
    round(1 - p, 3) AS p_truthful, round(p, 3) AS p_deceptive
FROM {with_predictions(SUBMISSIONS)}
"""

PREDICT_MULTICLASS = f"""
WITH kinds AS (
    SELECT generate_subscripts(classes, 1) AS k, unnest(classes) AS label,
        unnest(intercepts) AS intercept
    FROM stored_models WHERE model_name = 'kinds'
),
scores AS (
    SELECT id, k, label, intercept + coalesce(sum(weight * coefs[k]), 0) AS score
    FROM {SUBMISSIONS} LEFT JOIN {weights(SUBMISSIONS, "model_name = 'kinds'")} USING (id), kinds
    GROUP BY id, k, label, intercept
)
SELECT id AS submission_id, label,
    exp(score) / sum(exp(score)) OVER (PARTITION BY id) AS probability,
    row_number() OVER (PARTITION BY id ORDER BY score DESC, k) = 1 AS is_predicted
FROM scores
"""

MODEL_AGREEMENT = f"""
WITH s AS MATERIALIZED {with_predictions(SUBMISSIONS, "model_name IN ('live', 'candidate')")}
SELECT live_prediction, candidate_prediction, count(gap) AS n_rows, avg(gap) AS mean_gap,
    max(gap) AS max_gap
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(live_prediction, candidate_prediction)
LEFT JOIN (
    SELECT a.prediction AS live_prediction, b.prediction AS candidate_prediction,
        abs(a.p - b.p) AS gap
    FROM s a JOIN s b USING (id) WHERE a.model_name = 'live' AND b.model_name = 'candidate'
) USING (live_prediction, candidate_prediction) GROUP BY ALL
"""

SCORE_BY_RELEASE = f"""
SELECT submission_id, model_name, prediction, p AS p_deceptive
FROM {SUBMISSIONS} LEFT JOIN (
    SELECT id, model_name, prediction, p
    FROM {with_predictions(SUBMISSIONS, "len(classes) = 2 AND released_at IS NOT NULL")}
    JOIN stored_models USING (model_name) WHERE released_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY released_at DESC, model_name) = 1
) USING (id)
"""

SCORE_UPSERT_LATEST = f"""
SELECT post_id, submission_id, hotel, prediction, p AS p_deceptive
FROM {with_predictions(SUBMISSIONS)}
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC
) = 1
"""

HOTEL_FLAGGED_SHARE = f"""
SELECT hotel, {truncate_to_week("submitted_at")} AS week_start, count(*) AS n_scored,
    sum(prediction)::BIGINT AS n_flagged, avg(prediction) AS flagged_share, avg(p) AS mean_p,
    avg(rating) AS mean_rating, avg(rating) FILTER (prediction = 0) AS trusted_rating
FROM {with_predictions(SUBMISSIONS)} WHERE hotel IS NOT NULL AND submitted_at IS NOT NULL GROUP BY ALL
"""

HOTEL_FLAG_BURSTS = f"""
WITH weekly AS MATERIALIZED ({HOTEL_FLAGGED_SHARE}),
compared AS (
    SELECT w.*, sum(p.n_flagged) AS k, sum(p.n_scored) AS n
    FROM weekly w JOIN weekly p ON w.hotel = p.hotel
        AND p.week_start BETWEEN w.week_start - 56 AND w.week_start - 7
    GROUP BY ALL
),
cells AS (
    SELECT *, unnest([n_flagged, n_scored - n_flagged, k, n - k]) AS observed,
        unnest([n_scored * share, n_scored * (1 - share), n * share, n * (1 - share)]) AS expected
    FROM (SELECT *, (n_flagged + k) / (n_scored + n) AS share FROM compared)
)
SELECT hotel, week_start, n_flagged, n_scored, flagged_share, k / n AS usual_share,
    2 * sum(observed * ln(observed / expected)) AS surprise
FROM cells WHERE observed > 0 AND flagged_share > k / n GROUP BY ALL HAVING surprise >= 10.83
"""

TOP_SUSPECTS_PER_HOTEL = f"""
SELECT hotel,
    (row_number() OVER (PARTITION BY hotel ORDER BY round(p, 6) DESC, id))::INT AS suspect_rank,
    submission_id, post_id, round(p, 6) AS p_deceptive
FROM {with_predictions(SUBMISSIONS)} WHERE hotel IS NOT NULL AND prediction = 1
QUALIFY suspect_rank <= 10
"""

EXPLAIN_VERDICTS = f"""
SELECT id AS submission_id,
    (row_number() OVER (PARTITION BY id ORDER BY contribution DESC, term))::INT AS term_rank,
    term, contribution
FROM (SELECT id, term, round(weight * coefs[1], 9) AS contribution FROM {weights(SUBMISSIONS)})
WHERE contribution > 0 AND id IN (SELECT id FROM {with_predictions(SUBMISSIONS)} WHERE prediction = 1)
QUALIFY term_rank <= 3
"""
