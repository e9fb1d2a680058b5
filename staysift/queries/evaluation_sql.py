"""DuckDB reference SQL that computes the exact results of the ``evaluation`` queries."""

from staysift.queries.shared_sql import (
    CONFUSION_COUNTS,
    BINARY_REVIEWS,
    LABELLED_AUDITS,
    HOLDOUT,
    SUBMISSIONS,
    classification_report,
    numeric_drift,
    ratio,
    with_predictions,
    truncate_to_week,
)

_BINARY_MODEL_FILTER = "len(classes) = 2"

_AUDITS = "(SELECT DISTINCT * FROM review_audits WHERE actual || predicted IS NOT NULL)"

_ACCURACY = ratio("tp + tn", "tp + fp + fn + tn")

_PRECISION_RECALL_F1 = f"""
    {ratio("tp", "tp + fp")} AS "precision", {ratio("tp", "tp + fn")} AS recall,
    {ratio("2 * tp", "2 * tp + fp + fn")} AS f1
"""

_LABEL_PAIRS = "(SELECT model_name AS part, label::TEXT AS actual, prediction::TEXT AS predicted FROM s)"

EVALUATE_SPLIT = f"""
WITH s AS {with_predictions(HOLDOUT)} SELECT * EXCLUDE (part) FROM {classification_report(_LABEL_PAIRS)}
"""

REGISTER_BEST_MODEL = f"""
WITH s AS {with_predictions(HOLDOUT, _BINARY_MODEL_FILTER)}
SELECT model_name, tp, fp, fn, tn, {_ACCURACY} AS accuracy, f1 AS macro_f1,
    row_number() OVER (ORDER BY tp + tn DESC, model_name) = 1 AS is_best
FROM (SELECT model_name, {CONFUSION_COUNTS} FROM s GROUP BY model_name)
JOIN {classification_report(_LABEL_PAIRS)} ON part = model_name AND scope = 'macro'
"""

CONFUSION_MATRIX = f"""
WITH classes AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS number
    FROM (SELECT DISTINCT unnest([actual, predicted]) AS label FROM {_AUDITS})
)
SELECT a.label AS actual, p.label AS predicted, a.number AS actual_index,
    p.number AS predicted_index, count(audit_id) AS n_rows
FROM classes a CROSS JOIN classes p
LEFT JOIN {_AUDITS} x ON x.actual = a.label AND x.predicted = p.label GROUP BY ALL
"""

CLASS_REPORT = f"""
SELECT part AS screener, * EXCLUDE (part)
FROM {classification_report(f"(SELECT *, screener AS part FROM {_AUDITS})")}
"""

_WEEKLY_LABEL_PAIRS = f"""(
    SELECT *, struct_pack(screener, week_start := {truncate_to_week("decided_at")}) AS part
    FROM {_AUDITS} WHERE screener IS NOT NULL AND decided_at IS NOT NULL
)"""

WEEKLY_REPORT_SUMMARY = f"""
SELECT part.screener AS screener, part.week_start AS week_start, max(support) AS n_audits,
    (count(*) FILTER (scope = 'class'))::INT AS n_classes,
    max(f1) FILTER (scope = 'accuracy') AS accuracy, max(f1) FILTER (scope = 'macro') AS macro_f1,
    max(f1) FILTER (scope = 'weighted') AS weighted_f1
FROM {classification_report(_WEEKLY_LABEL_PAIRS)} GROUP BY ALL
"""

EVALUATE_BY_SLICE = f"""
SELECT *, {_ACCURACY} AS accuracy, {_PRECISION_RECALL_F1}
FROM (
    SELECT slice_column, slice_value, {CONFUSION_COUNTS}
    FROM (
        SELECT label, prediction, unnest(['hotel', 'polarity', 'source']) AS slice_column,
            unnest([hotel, polarity, source]) AS slice_value
        FROM {with_predictions(BINARY_REVIEWS)}
    ) WHERE slice_value IS NOT NULL GROUP BY slice_column, slice_value
)
"""

THRESHOLD_SWEEP = f"""
SELECT *, {_PRECISION_RECALL_F1}
FROM (
    SELECT threshold_pct, {CONFUSION_COUNTS}
    FROM (
        SELECT pct::INT AS threshold_pct, label, (p > pct / 100)::INT AS prediction
        FROM range(1, 100) AS thresholds(pct) LEFT JOIN {with_predictions(HOLDOUT)} ON true
    ) GROUP BY threshold_pct
)
"""

SCORE_SEPARATION = f"""
WITH s AS MATERIALIZED (
    SELECT model_name AS part, 'p' AS column_name, label = 0 AS is_baseline, round(p, 6) AS value
    FROM {with_predictions(HOLDOUT, _BINARY_MODEL_FILTER)}
)
SELECT part AS model_name, n_current AS n_deceptive, n_baseline AS n_truthful,
    avg(value) FILTER (NOT is_baseline) AS mean_deceptive,
    avg(value) FILTER (is_baseline) AS mean_truthful, ks_statistic
FROM s JOIN {numeric_drift("s")} USING (part) GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH s AS MATERIALIZED (
    SELECT model_name, id, label, round(p, 9) AS p FROM {with_predictions(HOLDOUT, _BINARY_MODEL_FILTER)}
),
deceptive AS (
    SELECT model_name, avg((sign(a.p - b.p) + 1) / 2) FILTER (b.label = 0) AS wins,
        avg(b.label) FILTER (b.p >= a.p) AS hits
    FROM s a JOIN s b USING (model_name) WHERE a.label = 1 GROUP BY model_name, a.id
)
SELECT * FROM (
    SELECT model_name, sum(label)::BIGINT AS n_deceptive, sum(1 - label)::BIGINT AS n_truthful
    FROM s GROUP BY ALL
) LEFT JOIN (
    SELECT model_name, avg(wins) AS roc_auc, avg(hits) AS average_precision
    FROM deceptive GROUP BY ALL
) USING (model_name)
"""

SCORE_CALIBRATION = f"""
SELECT model_name, least(floor(p * 10), 9)::INT AS bin, count(*) AS n_rows, avg(p) AS mean_p,
    avg(label) AS deceptive_share, avg((p - label) ^ 2) AS brier
FROM {with_predictions(HOLDOUT, _BINARY_MODEL_FILTER)} GROUP BY ALL
"""

# As-of join: each audit gets its post's latest submission received by decision time, or null.
SUBMISSIONS_AS_OF_AUDIT = f"""
SELECT a.*, f.submission_id
FROM {LABELLED_AUDITS} a LEFT JOIN review_feed f ON a.post_id = f.post_id AND received_at <= decided_at
QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY received_at DESC, submission_id DESC) = 1
"""

EVALUATE_ON_AUDITS = f"""
SELECT *, {_ACCURACY} AS accuracy
FROM (
    SELECT {truncate_to_week("decided_at")} AS week_start, count(*) - count(prediction) AS n_unmatched,
        {CONFUSION_COUNTS}
    FROM ({SUBMISSIONS_AS_OF_AUDIT}) LEFT JOIN {with_predictions(SUBMISSIONS)} USING (submission_id)
    GROUP BY week_start
)
"""

WORST_ERRORS = f"""
SELECT review_id, label,
    (row_number() OVER (PARTITION BY label ORDER BY confidence DESC, review_id))::INT AS error_rank,
    confidence, text
FROM (SELECT *, round(greatest(p, 1 - p), 6) AS confidence FROM {with_predictions(BINARY_REVIEWS)})
WHERE prediction <> label QUALIFY error_rank <= 100
"""
