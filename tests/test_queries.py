"""Check every built-in query on the review tables against a SQL or brute-force reference."""

import math
import shutil
from collections import Counter

import numpy as np
import pytest

from staysift.frames import create_local_dataframe
from staysift.operators import joins
from staysift.operators.splitting import allocate_holdout_counts
from staysift.queries import corpus, drift, drift_sql, evaluation, features, training
from staysift.queries import shared_sql as sql
from staysift.queries.catalog import all_queries
from staysift.queries.evaluation_sql import SUBMISSIONS_AS_OF_AUDIT
from staysift.queries.files_sql import LOAD_REVIEW_FILES
from staysift.sources.warehouse import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

COMPLETE_REVIEWS_SQL = f"""
    SELECT review_id, {sql.strip_whitespace("text")} AS text, deceptive AS label
    FROM hotel_reviews WHERE COLUMNS(*) IS NOT NULL
"""

COMPLETE_MODERATED_SQL = f"""
    SELECT {sql.strip_whitespace("remark")} AS text, kind AS label
    FROM moderated_reviews WHERE COLUMNS(*) IS NOT NULL
"""

DELIVERED_PAIRS_SQL = f"""
    SELECT if(is_pair, if(word = 'deceptive', '1', '0'), word) AS label
    FROM (
        SELECT lower(deceptive) AS word,
            bool_and(lower(deceptive) IN ('deceptive', 'truthful')) OVER () AS is_pair
        FROM ({LOAD_REVIEW_FILES}) WHERE text || deceptive IS NOT NULL
    )
"""

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def fetch_columns(root, query):
    return [column.to_pylist() for column in run_sql(root, query).columns]


def compute_reference_optimum(root, query, **feature_settings):
    (stop_words,) = fetch_columns(root, "SELECT word FROM stop_words")
    return brute_force.ExactLogisticRegression(
        *fetch_columns(root, query), stop_words=stop_words, **feature_settings
    )


@pytest.fixture(scope="module")
def binary_optimum(tables):
    return compute_reference_optimum(
        tables, f"SELECT text, label FROM {sql.BINARY_REVIEWS}"
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name, capsys):
    actual_df = QUERIES_WITH_SQL[name](spark, tables)
    assert_same_rows(
        actual_df, run_sql(tables, get_reference_sql(QUERIES_WITH_SQL[name]))
    )
    actual_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    ("query", "statistics"),
    [
        (drift.ks_test, drift_sql.KS_TEST_STATISTICS),
        (drift.ks_test_by_hotel, drift_sql.KS_TEST_BY_HOTEL_STATISTICS),
        (drift.drift_by_window, drift_sql.DRIFT_BY_WINDOW_STATISTICS),
    ],
    ids=["overall", "by hotel", "by week"],
)
def test_ks_tests_have_exact_statistics_and_p_values(
    spark, small_tables, query, statistics
):
    actual = query(spark, small_tables).toArrow()
    assert_same_rows(actual.drop_columns("p_value"), run_sql(small_tables, statistics))
    assert actual["p_value"].is_null().equals(actual["ks_statistic"].is_null())
    ks_results = actual.select(
        ["ks_statistic", "n_baseline", "n_current", "p_value"]
    ).drop_null()
    for *ks_args, p_value in collect_sorted_rows(ks_results):
        expected = brute_force.exact_ks_p_value(*ks_args)
        assert p_value == pytest.approx(expected, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize(
    ("query", "kept_rows"),
    [
        (
            corpus.prepare_corpus,
            f"SELECT id, text, label::TEXT FROM {sql.BINARY_REVIEWS}",
        ),
        (corpus.preprocess_corpus, COMPLETE_REVIEWS_SQL),
        (corpus.preprocess_by_position, COMPLETE_MODERATED_SQL),
        (
            corpus.prepare_by_profile,
            "SELECT row_no, body, if(lower(verdict) = 'fake', '1', '0') FROM partner_reviews "
            "WHERE body || verdict IS NOT NULL",
        ),
    ],
    ids=["prepare", "preprocess", "by position", "by profile"],
)
def test_splits_keep_valid_rows_and_match_stratified_holdout_counts(
    spark, tables, query, kept_rows
):
    actual = collect_sorted_rows(query(spark, tables))
    expected = collect_sorted_rows(run_sql(tables, kept_rows))
    assert [row[:-1] for row in actual] == expected
    holdout_counts = Counter(row[-2] for row in actual if row[-1] == "test")
    assert holdout_counts == allocate_holdout_counts(
        Counter(row[-1] for row in expected), 0.2
    )


def test_single_class_is_split_without_stratification(spark, tables):
    actual = collect_sorted_rows(corpus.split_single_class(spark, tables))
    (ids,) = fetch_columns(
        tables, f"SELECT id FROM {sql.BINARY_REVIEWS} WHERE label = 0 ORDER BY id"
    )
    n_test = math.ceil(len(ids) / 5)
    split_sizes = len(ids) - n_test, n_test
    assert [row[0] for row in actual] == ids
    assert sum(row[1] == "test" for row in actual) == n_test
    assert {row[1:] for row in actual} == {
        ("train", *split_sizes),
        ("test", *split_sizes),
    }


def test_raw_evaluation_matches_reference_on_test_split(spark, tables):
    test_rows = corpus.prepare_corpus(spark, tables).where("split = 'test'").collect()
    predictions_sql = f"""(
        SELECT 0 AS part, label::TEXT AS actual, prediction::TEXT AS predicted
        FROM {sql.with_predictions(sql.BINARY_REVIEWS)} WHERE id IN {[row.review_id for row in test_rows]}
    )"""
    expected = run_sql(
        tables,
        f"SELECT * EXCLUDE (part) FROM {sql.classification_report(predictions_sql)}",
    )
    assert_same_rows(evaluation.evaluate_raw(spark, tables), expected)


def test_binary_weights_match_reference_optimum(spark, tables, binary_optimum):
    actual = {
        term: coef
        for term, coef, _ in collect_sorted_rows(training.fit_binary(spark, tables))
    }
    assert actual.pop("(intercept)") == pytest.approx(
        binary_optimum.intercepts[0], abs=1e-3
    )
    assert list(actual) == binary_optimum.features.terms
    np.testing.assert_allclose(
        list(actual.values()), binary_optimum.coefs[:, 0], atol=1e-3
    )


def test_softmax_weights_match_reference_optimum(spark, tables):
    train_sql = (
        "SELECT remark, kind FROM moderated_reviews WHERE remark || kind IS NOT NULL"
    )
    optimum = compute_reference_optimum(tables, train_sql)
    actual = collect_sorted_rows(training.fit_multinomial(spark, tables))
    terms = ["(intercept)", *optimum.features.terms]
    keys = [
        (label, term, i) for i, label in enumerate(optimum.classes) for term in terms
    ]
    assert [row[:3] for row in actual] == keys
    expected = np.vstack([optimum.intercepts, optimum.coefs]).T.ravel()
    np.testing.assert_allclose([row[3] for row in actual], expected, atol=1e-3)


def test_partner_review_probabilities_match_reference_optimum(
    spark, tables, binary_optimum
):
    ids, labels, texts = fetch_columns(
        tables,
        "SELECT row_no, (lower(verdict) = 'fake')::INT, body FROM partner_reviews "
        "WHERE body IS NOT NULL AND lower(verdict) IN ('fake', 'real') ORDER BY row_no",
    )
    actual = collect_sorted_rows(training.cross_source_evaluation(spark, tables))
    assert [row[:2] for row in actual] == list(zip(ids, labels))
    expected = binary_optimum.probabilities(texts)[:, 1]
    np.testing.assert_allclose([row[2] for row in actual], expected, rtol=1e-3)
    assert np.mean([row[1] == row[3] for row in actual]) >= 0.75


def test_baseline_is_fit_on_training_split_only(spark, tables):
    actual = collect_sorted_rows(training.train_baseline(spark, tables))
    train_ids = [row[0] for row in actual if row[2] == "train"]
    reviews_sql = f"SELECT text, label::TEXT FROM {sql.BINARY_REVIEWS}"
    optimum = compute_reference_optimum(
        tables, f"{reviews_sql} WHERE id IN {train_ids}"
    )
    expected = optimum.of_labels(*fetch_columns(tables, f"{reviews_sql} ORDER BY id"))
    np.testing.assert_allclose([row[4] for row in actual], expected, rtol=1e-3)
    assert np.mean([row[1] == row[3] for row in actual if row[2] == "test"]) >= 0.8


def test_runs_record_effective_settings_and_optimal_loss(spark, tables):
    train_rows = (
        corpus.preprocess_corpus(spark, tables).where("split = 'train'").collect()
    )
    train_ids = [row.review_id for row in train_rows]
    train_sql = f"SELECT text, label FROM ({COMPLETE_REVIEWS_SQL}) WHERE review_id IN {train_ids}"
    runs = {
        run.run_name: run for run in training.train_recorded(spark, tables).collect()
    }
    assert (
        runs.keys() == {"tiny", "unigrams"}
        and runs["tiny"].run_id != runs["unigrams"].run_id
    )
    for run in runs.values():
        ngram_range = {"shortest": run.ngram_min, "longest": run.ngram_max}
        optimum = compute_reference_optimum(
            tables, train_sql, max_features=run.max_features, **ngram_range
        )
        loss = -np.log(optimum.of_labels(*fetch_columns(tables, train_sql))).mean()
        sizes = len(train_ids), 2, len(optimum.features.terms)
        assert run[-4:] == pytest.approx((*sizes, loss), rel=1e-4)


def test_compared_runs_are_evaluated_on_test_split(spark, tables, binary_optimum):
    runs = {run.run_name: run for run in training.compare_runs(spark, tables).collect()}
    assert runs.pop("mistyped")[1:] == ("invalid", None, None, None, None)
    ranked_runs = sorted(runs.values(), key=lambda run: (-run.accuracy, run.run_name))
    assert [run.run_rank for run in ranked_runs] == [1, 2, 3, 4]
    p = binary_optimum.of_labels(
        *fetch_columns(tables, "SELECT text, label FROM holdout_reviews")
    )
    assert runs["standard"].log_loss == pytest.approx(-np.log(p).mean(), rel=1e-3)
    assert np.mean(p > 0.501) <= runs["standard"].accuracy <= np.mean(p > 0.499)


def test_retraining_fits_on_earlier_audits_and_evaluates_on_later_audits(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    examples_sql = f"({SUBMISSIONS_AS_OF_AUDIT}) JOIN {sql.with_predictions(sql.SUBMISSIONS)} USING (submission_id)"
    train_sql, test_sql = (
        f"{examples_sql} WHERE decided_at {op} '2025-04-01'" for op in ("<", ">=")
    )
    optimum = compute_reference_optimum(tables, f"SELECT text, label FROM {train_sql}")
    *test_columns, p_live = fetch_columns(
        tables, f"SELECT text, label, abs(1 - label - p) FROM {test_sql}"
    )
    expected = [
        (n_terms, len(p), -np.log(p).mean(), np.mean(p > 0.5))
        for n_terms, p in [
            (20_000, np.array(p_live)),
            (len(optimum.features.terms), optimum.of_labels(*test_columns)),
        ]
    ]
    actual = collect_sorted_rows(training.retrain_on_audits(spark, tables))
    assert [row[0] for row in actual] == ["live", "retrained"]
    assert [row[1:] for row in actual] == [
        pytest.approx(row, rel=1e-4) for row in expected
    ]


def test_weekly_retraining_decisions_are_consistent_with_metrics(spark, tables):
    first_week, *later_weeks = sorted(
        training.retrain_on_drift(spark, tables).collect()
    )
    assert (first_week.action, first_week.next_model, first_week.score_shift) == (
        "steady",
        "live",
        None,
    )
    serving_model = "live"
    for week in later_weeks:
        assert week.model_name == serving_model
        has_drifted = max(week.score_shift, week.wording_shift) > week.shift_limit
        assert week.action in (("promoted", "rejected") if has_drifted else ("steady",))
        if week.action in ("promoted", "rejected"):
            assert (week.action == "promoted") == (
                week.candidate_log_loss < week.serving_log_loss
            )
        assert (week.next_model != serving_model) == (week.action == "promoted")
        serving_model = week.next_model
    assert any(week.action != "steady" for week in later_weeks)
    (week_starts,) = fetch_columns(
        tables,
        f"SELECT DISTINCT {sql.truncate_to_week('received_at')} FROM review_feed",
    )
    assert [week.week_start for week in (first_week, *later_weeks)] == sorted(
        week_starts
    )


def test_each_hotel_fold_is_scored_by_model_fit_on_other_folds(spark, small_tables):
    reviews_sql = f"SELECT id, hotel, text, label FROM {sql.BINARY_REVIEWS} WHERE hotel IS NOT NULL"
    rows = collect_sorted_rows(run_sql(small_tables, reviews_sql))
    review_counts = Counter(hotel for _, hotel, _, _ in rows)
    hotels = sorted(review_counts, key=lambda hotel: (-review_counts[hotel], hotel))
    expected = []
    for fold in range(min(5, len(hotels))):
        ids, _, texts, labels = zip(*(row for row in rows if row[1] in hotels[fold::5]))
        train_sql = (
            f"SELECT text, label FROM ({reviews_sql}) WHERE id NOT IN {list(ids)}"
        )
        probabilities = compute_reference_optimum(
            small_tables, train_sql
        ).probabilities(texts)[:, 1]
        expected += [
            (i, fold, label, p, int(p > 0.5))
            for i, label, p in zip(ids, labels, probabilities)
        ]
    actual = collect_sorted_rows(training.cross_validate_by_hotel(spark, small_tables))
    assert actual == [pytest.approx(row, rel=1e-3) for row in sorted(expected)]


def test_per_source_losses_match_reference_fit_on_all_sources(
    spark, small_tables, tmp_path
):
    for name in ("hotel_reviews", "partner_reviews", "holdout_reviews", "stop_words"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    # Synthetic CSV files: string labels, numeric labels, no records, and no label column.
    contents = {
        "words": "Class,Review\nFAKE,a dream\nreal,a room\nreal ,padded\nfake,NA\n",
        "numbers": "text,label\na dream,1\n",
        "bare": "text,label\n",
        "alone": "text\na dream\n",
    }
    files = [
        (i, name, f"{i}.csv", None, text)
        for i, (name, text) in enumerate(contents.items())
    ]
    create_local_dataframe(spark, files, SCHEMAS["review_files"]).write.parquet(
        f"{tmp_path}/review_files.parquet"
    )

    train_sql_by_source = {
        "files/words": "SELECT * FROM (VALUES ('a dream', 1), ('a room', 0))",
        "hotel_reviews": f"SELECT text, label FROM {sql.BINARY_REVIEWS}",
        "partner_reviews": "SELECT body, (lower(verdict) = 'fake')::INT FROM partner_reviews "
        "WHERE body || verdict IS NOT NULL",
    }
    optimum = compute_reference_optimum(
        small_tables, " UNION ALL ".join(train_sql_by_source.values())
    )
    actual = {
        name: row
        for name, *row in training.train_on_all_sources(spark, str(tmp_path)).collect()
    }
    assert (actual.pop("files/bare"), actual.pop("files/numbers")) == (
        [0, 0, 0, None],
        [1, 0, 0, None],
    )
    assert actual["files/words"][0] == 4
    for name, source_sql in (
        train_sql_by_source
        | {"holdout_reviews": "SELECT text, label FROM holdout_reviews"}
    ).items():
        texts, labels = fetch_columns(small_tables, source_sql)
        loss = -np.log(optimum.of_labels(texts, labels)).mean()
        assert actual.pop(name)[1:] == pytest.approx(
            [len(labels), sum(labels), loss], rel=1e-3
        )
    assert not actual


def test_drift_between_samples_uses_per_column_bins(spark, small_tables):
    actual = {
        row.column_name: row
        for row in drift.drift_between_samples(spark, small_tables).collect()
    }
    assert Counter(row.kind for row in actual.values()) == {
        "numeric": 5,
        "categorical": 3,
    }
    for name, bins in {
        "price": drift.PRICE_BANDS,
        "typing_seconds": 20,
        "nights": 10,
    }.items():
        values_sql = (
            f"SELECT {name} FROM review_feed WHERE isfinite({name}) AND verified = "
        )
        (baseline,), (current,) = (
            fetch_columns(small_tables, values_sql + verified)
            for verified in ("true", "false")
        )
        baseline_counts, edges = np.histogram(baseline, bins)
        current_counts = np.histogram(current, edges)[0]
        ks_args = (
            brute_force.ks_statistic(baseline, current),
            len(baseline),
            len(current),
        )
        metrics = (
            brute_force.psi(baseline_counts, current_counts),
            ks_args[0],
            brute_force.exact_ks_p_value(*ks_args),
        )
        assert actual[name][2:] == pytest.approx(
            (*ks_args[1:], len(current) - current_counts.sum(), *metrics)
        )


@pytest.mark.parametrize(
    ("query", "labelled", "least_accuracy"),
    [
        (training.staged_run, COMPLETE_REVIEWS_SQL, 0.8),
        (training.train_evaluate_multiclass, COMPLETE_MODERATED_SQL, 0.65),
        (training.train_evaluate_from_files, DELIVERED_PAIRS_SQL, 0.65),
    ],
    ids=["staged", "multiclass", "from files"],
)
def test_end_to_end_runs_meet_minimum_holdout_accuracy(
    spark, tables, query, labelled, least_accuracy
):
    report = query(spark, tables).collect()
    (labels,) = fetch_columns(tables, f"SELECT label FROM ({labelled})")
    support_by_label = {
        row.label: row.support for row in report if row.scope == "class"
    }
    assert support_by_label == allocate_holdout_counts(Counter(labels), 0.2)
    assert next(row.f1 for row in report if row.scope == "accuracy") >= least_accuracy


def test_approximate_vocabulary_retains_term_frequency_coverage(spark, tables):
    texts_sql = "(SELECT text, row_number() OVER () AS id FROM review_feed)"
    totals_sql = f"SELECT term, sum(occurrences)::BIGINT FROM {sql.terms(texts_sql)} GROUP BY term"
    exact_counts = Counter(dict(collect_sorted_rows(run_sql(tables, totals_sql))))
    approx_counts = dict(collect_sorted_rows(features.vocabulary_approx(spark, tables)))
    assert len(approx_counts) == 20_000
    error_bound = exact_counts.total() / 1e6
    assert all(
        0 <= exact_counts[term] - total <= error_bound
        for term, total in approx_counts.items()
    )
    assert sum(exact_counts[term] for term in approx_counts) >= 0.99 * sum(
        n for _, n in exact_counts.most_common(20_000)
    )


def test_approximate_profile_is_within_error_bounds(spark, tables):
    profile = corpus.profile_columns_approx(spark, tables).collect()
    assert len(profile) == 9
    for column in profile:
        (values,) = fetch_columns(
            tables, f"SELECT {column.column_name}::TEXT FROM review_feed"
        )
        n_distinct = len(set(values) - {None})
        lengths = np.array([3 if value is None else len(value) for value in values])
        assert column.n_distinct == pytest.approx(n_distinct, rel=0.05, abs=1)
        assert np.mean(lengths <= column.median_length) >= 0.49
        assert np.mean(lengths >= column.median_length) >= 0.49
        assert column.is_text == (column.column_name == "text")
        assert column.is_label_candidate == (n_distinct <= 5)
