"""Shared DuckDB SQL fragments for the reference queries that compute expected results.

They favour simplicity over scalability and share no code with the Spark implementation. Every
function returns a parenthesised subquery or a scalar expression.
"""

WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"

BASELINE_END = "TIMESTAMP '2025-02-03'"

HAS_CONTENT = f"regexp_matches(text, '[^{WHITE_SPACE}]')"

ALL_TOKENS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')"

SUBMISSIONS = (
    f"(SELECT DISTINCT *, submission_id AS id FROM review_feed WHERE {HAS_CONTENT})"
)

HOLDOUT = "(SELECT *, holdout_id AS id FROM holdout_reviews)"

BINARY_REVIEWS = """(
    SELECT *, review_id AS id, (lower(deceptive) = 'deceptive')::INT AS label
    FROM hotel_reviews WHERE text IS NOT NULL AND lower(deceptive) IN ('deceptive', 'truthful')
)"""

LABELLED_AUDITS = """(
    SELECT DISTINCT audit_id, post_id, decided_at, (lower(actual) = 'deceptive')::INT AS label
    FROM review_audits WHERE decided_at IS NOT NULL AND lower(actual) IN ('deceptive', 'truthful')
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def truncate_to_week(timestamp: str) -> str:
    return f"date_trunc('week', {timestamp})::DATE"


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def tokens(texts: str) -> str:
    """Tokenize texts into ``id``, ``position`` and ``token`` rows, excluding stop words.

    Each input text must have a unique ``id``.
    """
    return f"""(
        SELECT * FROM (
            SELECT id, generate_subscripts(words, 1) AS position, unnest(words) AS token
            FROM (SELECT id, {ALL_TOKENS} AS words FROM {texts})
        ) WHERE token NOT IN (SELECT word FROM stop_words)
    )"""


def terms(texts: str, ngram_min: str = "1", ngram_max: str = "2") -> str:
    """Count n-grams per text, returning ``id``, ``term``, ``n_words`` and ``occurrences``."""
    return f"""(
        SELECT id, term, n::INT AS n_words, count(*) AS occurrences
        FROM (
            SELECT id, n, string_agg(token, ' ') OVER run AS term, count(*) OVER run AS found
            FROM {tokens(texts)}, (SELECT unnest(generate_series({ngram_min}, {ngram_max})) AS n)
            WINDOW run AS (
                PARTITION BY id, n ORDER BY position ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING
            )
        ) WHERE found = n GROUP BY ALL
    )"""


def weights(texts: str, model_filter: str = "model_name = 'live'") -> str:
    """Compute L2-normalized TF-IDF weights for each stored model matching ``model_filter``.

    The output columns are ``model_name``, ``id``, ``term``, ``coefs`` and ``weight``.
    """
    ngram_max = f"(SELECT max(ngram_max) FROM stored_models WHERE {model_filter})"
    return f"""(
        SELECT model_name, id, term, coefs, occurrences * idf
            / sqrt(sum((occurrences * idf) ^ 2) OVER (PARTITION BY model_name, id)) AS weight
        FROM {terms(texts, "1", ngram_max)}
        JOIN stored_terms USING (term) JOIN stored_models USING (model_name)
        WHERE {model_filter} AND n_words BETWEEN ngram_min AND ngram_max
    )"""


def with_predictions(texts: str, model_filter: str = "model_name = 'live'") -> str:
    """Score each text once per matching model, adding ``model_name``, ``prediction`` and ``p``."""
    return f"""(
        SELECT *, (score > 0)::INT AS prediction, 1 / (1 + exp(-score)) AS p
        FROM (
            SELECT t.*, model_name, intercepts[1] + coalesce(evidence, 0) AS score
            FROM {texts} t CROSS JOIN (SELECT * FROM stored_models WHERE {model_filter})
            LEFT JOIN (
                SELECT model_name, id, sum(weight * coefs[1]) AS evidence
                FROM {weights(texts, model_filter)} GROUP BY ALL
            ) USING (model_name, id)
        )
    )"""


def classification_report(predictions: str) -> str:
    """Build a classification report per ``part`` from ``actual`` and ``predicted`` labels."""
    return f"""(
        WITH calls AS (SELECT * FROM {predictions} WHERE actual IS NOT NULL AND predicted IS NOT NULL),
        sums AS (
            SELECT part, label,
                count(*) FILTER (actual = label AND predicted = label) AS correct,
                count(*) FILTER (actual = label) AS support,
                count(*) FILTER (predicted = label) AS called
            FROM (SELECT DISTINCT part, unnest([actual, predicted]) AS label FROM calls)
            JOIN calls USING (part) GROUP BY ALL
        ),
        classes AS (
            SELECT *, {ratio("correct", "called")} AS p, {ratio("correct", "support")} AS r,
                {ratio("2 * correct", "called + support")} AS f
            FROM sums
        )
        SELECT part, 'class' AS scope, label, p AS "precision", r AS recall, f AS f1, support
        FROM classes
        UNION ALL
        SELECT part, 'macro', 'all', avg(p), avg(r), avg(f), sum(support)::BIGINT
        FROM classes GROUP BY part
        UNION ALL
        SELECT part, 'weighted', 'all', sum(p * support) / sum(support),
            sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)::BIGINT
        FROM classes GROUP BY part
        UNION ALL
        SELECT part, 'accuracy', 'all', sum(correct) / sum(support), sum(correct) / sum(support),
            sum(correct) / sum(support), sum(support)::BIGINT
        FROM classes GROUP BY part
    )"""


def unpivot_feed(columns: str, sql_type: str) -> str:
    """Unpivot the feed into ``column_name`` and ``value``, setting non-finite doubles to null."""
    union_sql = " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {name}::{sql_type} AS raw FROM review_feed"
        for name in columns.split()
    )
    value_expr = (
        "CASE WHEN isfinite(raw) THEN raw END" if sql_type == "DOUBLE" else "raw"
    )
    return f"""(
        SELECT * EXCLUDE (text), {value_expr} AS value, submitted_at < {BASELINE_END} AS is_baseline,
            {truncate_to_week("submitted_at")} AS week_start
        FROM ({union_sql}) WHERE submitted_at IS NOT NULL
    )"""


def replicate_baseline(source: str, group_key: str) -> str:
    """Return samples with the baseline replicated for each group that has current rows.

    *Samples* are rows of ``part`` (the group key), ``column_name``, ``is_baseline`` and ``value``.
    """
    return f"""(
        WITH given AS MATERIALIZED (SELECT * FROM {source})
        SELECT {group_key} AS part, column_name, is_baseline, value FROM given WHERE NOT is_baseline
        UNION ALL
        SELECT parts.part, column_name, is_baseline, value FROM given
        JOIN (SELECT DISTINCT {group_key} AS part, column_name FROM given WHERE NOT is_baseline) parts
        USING (column_name) WHERE is_baseline
    )"""


def value_counts(samples: str) -> str:
    """Return the ``n_baseline`` and ``n_current`` counts for each ``value`` in the samples."""
    return f"""(
        SELECT part, column_name, value, count(value) FILTER (is_baseline) AS n_baseline,
            count(value) FILTER (NOT is_baseline) AS n_current
        FROM {samples} GROUP BY ALL
    )"""


def histogram(samples: str) -> str:
    """Return the edges, ``n_baseline`` and ``n_current`` for each of ten equal-width bins."""
    return f"""(
        WITH pooled AS MATERIALIZED (SELECT * FROM {samples}),
        extremes AS (
            SELECT part, column_name, if(min(value) = max(value), 0.5, 0) AS margin,
                min(value) - margin AS lo, max(value) + margin AS hi
            FROM pooled WHERE is_baseline AND value IS NOT NULL GROUP BY part, column_name
        ),
        bins AS (
            SELECT part, column_name, bin::INT AS bin, lo + bin * ((hi - lo) / 10) AS lower_edge,
                if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
            FROM extremes, range(10) AS numbers(bin)
        )
        SELECT part, column_name, bin, lower_edge, upper_edge,
            count(*) FILTER (is_inside AND is_baseline) AS n_baseline,
            count(*) FILTER (is_inside AND NOT is_baseline) AS n_current
        FROM (
            SELECT *, value >= lower_edge
                AND (value < upper_edge OR bin = 9 AND value = upper_edge) AS is_inside
            FROM bins JOIN pooled USING (part, column_name)
        ) GROUP BY ALL
    )"""


def psi_terms(counts: str) -> str:
    """Add baseline and current shares and the PSI contribution to bin or category counts."""
    return f"""(
        SELECT *, if(baseline_share = 0, 1e-8, baseline_share) AS b,
            if(current_share = 0, 1e-8, current_share) AS c, (b - c) * ln(b / c) AS psi_term
        FROM (
            SELECT *, n_baseline / nullif(sum(n_baseline) OVER whole, 0) AS baseline_share,
                n_current / nullif(sum(n_current) OVER whole, 0) AS current_share
            FROM {counts} WINDOW whole AS (PARTITION BY part, column_name)
        )
    )"""


def categorical_drift(samples: str) -> str:
    """Compute categorical drift metrics per ``part`` and column.

    The output has the sample sizes, ``n_categories``, ``n_new``, ``psi`` and ``top_category``.
    """
    return f"""(
        SELECT part, column_name, sum(t.n_baseline)::BIGINT AS n_baseline,
            sum(t.n_current)::BIGINT AS n_current, count(value) AS n_categories,
            count(value) FILTER (t.n_baseline = 0) AS n_new, sum(psi_term) AS psi,
            first(value ORDER BY psi_term DESC, value) AS top_category
        FROM {psi_terms(value_counts(samples))} t GROUP BY part, column_name
    )"""


def numeric_drift(samples: str) -> str:
    """Compute numeric drift metrics per ``part`` and column.

    The output has the sample sizes, ``n_out_of_range``, ``psi`` and ``ks_statistic``.
    """
    return f"""(
        WITH both_samples AS MATERIALIZED (SELECT * FROM {samples}),
        gaps AS (
            SELECT *, abs(
                sum(n_baseline) OVER so_far / nullif(sum(n_baseline) OVER whole, 0)
                - sum(n_current) OVER so_far / nullif(sum(n_current) OVER whole, 0)
            ) AS gap
            FROM {value_counts("both_samples")}
            WINDOW whole AS (PARTITION BY part, column_name),
                so_far AS (PARTITION BY part, column_name ORDER BY value)
        )
        SELECT part, column_name, n_baseline, n_current,
            n_current - coalesce(n_inside, 0) AS n_out_of_range, psi, ks_statistic
        FROM (
            SELECT part, column_name, sum(n_baseline)::BIGINT AS n_baseline,
                sum(n_current)::BIGINT AS n_current, max(gap) AS ks_statistic
            FROM gaps GROUP BY ALL
        ) LEFT JOIN (
            SELECT part, column_name, sum(n_current)::BIGINT AS n_inside, sum(psi_term) AS psi
            FROM {psi_terms(histogram("both_samples"))} GROUP BY ALL
        ) USING (part, column_name)
    )"""
