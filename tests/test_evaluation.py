import math
from datetime import date, datetime, timedelta

import pytest

from staysift.frames import create_local_dataframe
from staysift.operators import evaluation, probabilities, submissions
from tests.support import (
    ARRIVALS_SCHEMA,
    AUDITS_SCHEMA,
    collect_sorted_rows,
    make_toy_model,
)


def counted(spark, actual, predicted):
    predictions_df = create_local_dataframe(
        spark, zip(actual, predicted), "actual string, predicted string"
    )
    return evaluation.count_label_pairs(predictions_df)


def test_confusion_matrix_zero_fills_class_found_only_in_predictions(spark):
    matrix_df = evaluation.confusion_matrix(
        counted(spark, [*"000111", None], [*"001112", "9"])
    )
    assert [row[-1] for row in collect_sorted_rows(matrix_df)] == [
        2,
        1,
        0,
        0,
        2,
        1,
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(evaluation.pivot_confusion_matrix(matrix_df)) == [
        ("0", 2, 1, 0),
        ("1", 0, 2, 1),
        ("2", 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(evaluation.confusion_matrix(counted(spark, [], []))) == []
    )


def test_macro_averages_include_class_found_only_in_predictions(spark):
    report_df = evaluation.build_classification_report(
        counted(spark, "000111", "001112")
    )
    expected = [
        ("accuracy", "all", 2 / 3, 2 / 3, 2 / 3, 6),
        ("class", "0", 1, 2 / 3, 0.8, 3),
        ("class", "1", 2 / 3, 2 / 3, 2 / 3, 3),
        ("class", "2", 0, 0, 0, 0),
        ("macro", "all", 5 / 9, 4 / 9, 22 / 45, 6),
        ("weighted", "all", 5 / 6, 2 / 3, 11 / 15, 6),
    ]
    assert collect_sorted_rows(report_df) == [pytest.approx(row) for row in expected]


def test_macro_f1_excludes_absent_class(spark):
    predictions_df = create_local_dataframe(
        spark, [(1, 1), (1, 1), (0, None)], "label int, prediction int"
    )
    metrics = evaluation.compute_binary_metrics(predictions_df, []).first()
    assert (metrics.n_unscored, metrics.tp, metrics.accuracy, metrics.macro_f1) == (
        1,
        2,
        1.0,
        1.0,
    )


def test_probability_equal_to_threshold_is_not_flagged(spark):
    values = [pct / 100 for pct in range(101)] + [0.005, 0.285, 0.995]
    scored_df = create_local_dataframe(
        spark, [(1, p) for p in values], "label int, p_deceptive double"
    )
    actual = collect_sorted_rows(
        probabilities.sweep_thresholds(scored_df).select("threshold_pct", "tp")
    )
    assert actual == [
        (pct, sum(p > pct / 100 for p in values)) for pct in range(1, 100)
    ]
    assert probabilities.sweep_thresholds(scored_df.limit(0)).count() == 99


def test_model_agreement_keeps_empty_cells(spark):
    scored_df = create_local_dataframe(
        spark, [(0.0, 800.0), (-800.0, 800.0)], "old double, new double"
    )
    assert collect_sorted_rows(
        probabilities.compute_model_agreement(scored_df, "old", "new")
    ) == [
        (0, 0, 0, None, None),
        (0, 1, 2, 0.75, 1.0),
        (1, 0, 0, None, None),
        (1, 1, 0, None, None),
    ]


def test_ranking_metrics_count_ties_as_half_and_require_both_labels(spark):
    rows = [
        ("m", 1, 0.9),
        ("m", 0, 0.5),
        ("m", 1, 0.5),
        ("m", 0, 0.1),
        ("one label", 0, 0.5),
    ]
    scored_df = create_local_dataframe(
        spark, rows, "name string, label int, p_deceptive double"
    )
    assert collect_sorted_rows(
        probabilities.compute_ranking_metrics(scored_df, ["name"])
    ) == [
        ("m", 2, 2, 3.5 / 4, pytest.approx((1 + 2 / 3) / 2)),
        ("one label", 0, 1, None, None),
    ]


def test_flag_spike_requires_statistically_significant_increase(spark):
    weekly_counts_by_hotel = {
        "burst": [(0, 0, 10), (1, 10, 10)],
        "too few": [(0, 0, 2), (1, 2, 2)],
        "a fall": [(0, 10, 10), (1, 0, 10)],
        "long ago": [(0, 0, 10), (3, 10, 10)],
    }
    rows = [
        (
            hotel,
            date(2025, 1, 6) + timedelta(weeks=week),
            n_flagged,
            n_scored,
            n_flagged / n_scored,
        )
        for hotel, counts in weekly_counts_by_hotel.items()
        for week, n_flagged, n_scored in counts
    ]
    schema = "hotel string, week_start date, n_flagged long, n_scored long, flagged_share double"
    spikes_df = submissions.detect_flag_spikes(
        create_local_dataframe(spark, rows, schema), "hotel", 2, 10.0
    )
    expected_g_statistic = pytest.approx(40 * math.log(2))
    assert collect_sorted_rows(spikes_df) == [
        ("burst", date(2025, 1, 13), 10, 10, 1.0, 0.0, expected_g_statistic)
    ]


def test_model_metrics_are_null_for_empty_input(spark):
    empty_df = create_local_dataframe(spark, [], "text string, label int")
    assert collect_sorted_rows(
        evaluation.compute_model_metrics(empty_df, make_toy_model())
    ) == [(0, None, None)]


def test_audit_joins_to_latest_submission_as_of_audit_time(spark):
    def make_timestamp(day):
        return datetime(2025, 1, day)

    feed = [
        (10, 1, make_timestamp(2), "first"),
        (10, 1, make_timestamp(2), "first"),
        (7, 1, make_timestamp(4), "tie, smaller id"),
        (8, 1, make_timestamp(4), "tie, greater id"),
        (11, 1, make_timestamp(6), " "),
    ]
    audits = [
        (1, 1, "truthful", make_timestamp(1)),
        (2, 1, "Deceptive", make_timestamp(2)),
        (2, 1, "Deceptive", make_timestamp(2)),
        (3, 1, "truthful", make_timestamp(5)),
        (4, 1, "deceptive", make_timestamp(5)),
        (5, 1, "truthful", make_timestamp(7)),
        (6, 99, "truthful", make_timestamp(7)),
        (7, 1, "off_topic", make_timestamp(5)),
        (8, 1, "truthful", None),
    ]
    input_dfs = create_local_dataframe(
        spark, audits, AUDITS_SCHEMA
    ), create_local_dataframe(spark, feed, ARRIVALS_SCHEMA)
    joined_df = submissions.join_audits_to_texts(*input_dfs)
    assert collect_sorted_rows(joined_df.select("audit_id", "label", "text")) == [
        (1, 0, None),
        (2, 1, "first"),
        (3, 0, "tie, greater id"),
        (4, 1, "tie, greater id"),
        (5, 0, None),
        (6, 0, None),
    ]
