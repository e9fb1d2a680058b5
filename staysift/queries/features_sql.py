"""DuckDB reference SQL for the exact results of the queries in ``features``."""

from staysift.queries.shared_sql import ALL_TOKENS, terms, weights

_REVIEWS = "(SELECT review_id AS id, text FROM hotel_reviews WHERE text IS NOT NULL)"

_LABELLED = "(SELECT review_id AS id, text FROM hotel_reviews WHERE text || deceptive IS NOT NULL)"

_FEED_TEXTS = "(SELECT DISTINCT submission_id AS id, text FROM review_feed)"

_FROM_PHRASE_SETTINGS = "FROM run_settings WHERE run_name = 'phrases'"

_PHRASE_TERMS = terms(
    _REVIEWS,
    f"(SELECT coalesce(ngram_min, 1) {_FROM_PHRASE_SETTINGS})",
    f"(SELECT coalesce(ngram_max, 2) {_FROM_PHRASE_SETTINGS})",
)

REVIEW_TOKENS = f"""
SELECT review_id, coalesce(array_to_string(words, ' '), '') AS tokens, len(words)::INT AS n_tokens,
    coalesce(array_to_string(kept, ' '), '') AS kept_tokens, len(kept)::INT AS n_kept
FROM (
    SELECT *, [w FOR w IN words IF NOT list_contains(stop_list, w)] AS kept
    FROM (SELECT id AS review_id, {ALL_TOKENS} AS words FROM {_REVIEWS}),
        (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
)
"""

REVIEW_NGRAMS = (
    f"SELECT id AS review_id, term, n_words, occurrences FROM {_PHRASE_TERMS}"
)

FIT_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total, df,
    ln((1 + (SELECT count(*) FROM {_LABELLED})) / (1 + df)) + 1 AS idf
FROM (
    SELECT term, sum(occurrences)::BIGINT AS total, count(*) AS df
    FROM {terms(_LABELLED)} GROUP BY term ORDER BY total DESC, term LIMIT 20000
)
"""

TFIDF_FEATURES = f"""
SELECT id AS review_id, term, occurrences,
    occurrences * idf / sqrt(sum((occurrences * idf) ^ 2) OVER (PARTITION BY id)) AS weight
FROM {terms(_LABELLED)} JOIN ({FIT_VOCABULARY}) USING (term)
"""

TFIDF_WITH_STORED_MODEL = f"""
SELECT id AS submission_id, term_index, weight
FROM {weights(_FEED_TEXTS)} JOIN (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index
    FROM stored_terms WHERE model_name = 'live'
) USING (term)
"""
