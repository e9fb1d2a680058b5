"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from staysift.queries.files_sql import LOAD_REVIEW_FILES
from staysift.queries.scoring_sql import SCORE_TABLE, SCORE_UPSERT_LATEST
from staysift.queries.shared_sql import (
    LABELLED_AUDITS,
    HOLDOUT,
    SUBMISSIONS,
    replicate_baseline,
    categorical_drift,
    classification_report,
    unpivot_feed,
    numeric_drift,
    with_predictions,
    strip_whitespace,
    truncate_to_week,
)

SCORE_STREAM = (
    f"SELECT s.* FROM review_feed JOIN ({SCORE_TABLE}) s USING (submission_id)"
)

STREAM_FILE_INGEST = f"""
SELECT file_id, {strip_whitespace("text")} AS text, deceptive AS label
FROM ({LOAD_REVIEW_FILES}) WHERE (deceptive || hotel || polarity || source || text) IS NOT NULL
"""

STREAM_HOTEL_VERDICTS = f"""
SELECT hotel, count(*) AS n_posts, sum(prediction)::BIGINT AS n_flagged,
    avg(prediction) AS flagged_share
FROM ({SCORE_UPSERT_LATEST}) WHERE hotel IS NOT NULL GROUP BY hotel
"""

STREAM_CLASS_REPORT = f"""
SELECT * EXCLUDE (part) FROM {classification_report("(SELECT DISTINCT *, 0 AS part FROM review_audits)")}
"""

STREAM_EVALUATE_AUDITS = f"""
SELECT audit_id, submission_id, label AS actual, prediction
FROM {LABELLED_AUDITS} JOIN {with_predictions(SUBMISSIONS)} USING (post_id)
WHERE received_at BETWEEN decided_at - INTERVAL 14 DAY AND decided_at
"""

STREAM_PSI_NUMERIC = f"""
WITH prices AS (
    SELECT * FROM {unpivot_feed("price", "DOUBLE")}
    WHERE value IS NOT NULL AND (is_baseline OR received_at <= submitted_at + INTERVAL 48 HOUR)
)
SELECT part AS day_start, n_current, n_out_of_range, psi
FROM {numeric_drift(replicate_baseline("prices", "submitted_at::DATE"))}
"""

_CATEGORIES = unpivot_feed("channel market verified", "VARCHAR")

STREAM_PSI_CATEGORICAL = f"""
SELECT part AS week_start, column_name, n_current, n_new, psi
FROM {categorical_drift(replicate_baseline(_CATEGORIES, "week_start"))} WHERE n_current > 0
"""

STREAM_SCORE_DRIFT = f"""
WITH s AS MATERIALIZED (
    SELECT 'p' AS column_name, round(p, 3) AS value, prediction, false AS is_baseline,
        {truncate_to_week("f.submitted_at")} AS week_start
    FROM review_feed f JOIN {with_predictions(SUBMISSIONS)} USING (submission_id)
    WHERE f.submitted_at IS NOT NULL
    UNION ALL SELECT 'p', round(p, 3), prediction, true, NULL FROM {with_predictions(HOLDOUT)}
)
SELECT part AS week_start, n_current, flagged_share, n_out_of_range, psi
FROM {numeric_drift(replicate_baseline("s", "week_start"))}
JOIN (SELECT week_start AS part, avg(prediction) AS flagged_share FROM s GROUP BY ALL) USING (part)
"""

# Exact KS statistics, used as the reference for the streaming approximation.
WEEKLY_KS_STATISTICS = f"""
SELECT part AS week_start, column_name, n_current, ks_statistic
FROM {numeric_drift(replicate_baseline(unpivot_feed("price typing_seconds", "DOUBLE"), "week_start"))}
WHERE n_current > 0
"""
