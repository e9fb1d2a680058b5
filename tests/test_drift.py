import math
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from staysift.errors import InvalidSettingsError, UnusableDataError
from staysift.frames import create_local_dataframe
from staysift.model import Analyzer
from staysift.operators import drift, psi
from staysift.operators.categorical import categorical_psi
from staysift.operators.samples import build_categorical_samples, build_numeric_samples
from tests import brute_force
from tests.support import collect_sorted_rows, make_toy_model

NAN, INF = float("nan"), float("inf")


def create_baseline_and_current_dfs(spark, cases, sql_type):
    """Create baseline and current DataFrames of ``case`` and ``x`` from {case: (baseline, current, ...)}."""
    return [
        create_local_dataframe(
            spark,
            [
                (name, value)
                for name, case in cases.items()
                for value in case[sample_index]
            ],
            f"case string, x {sql_type}",
        )
        for sample_index in (0, 1)
    ]


def test_numeric_psi_matches_known_values(spark):
    cases = {
        "shift": ([0, 1, 2, 3, 4], [0, 0, 1, 4], 0, 0.526427),
        "outliers": ([0, 1, 2, 3, 4], [-5, 1, 3, 99], 2, 0.040547),
        "constant": ([5, 5, 5], [5, 6], 1, 0),
        "nothing in range": ([0, 1, 2, 3, 4], [9, 10], 2, None),
        "not finite": ([0, 4, NAN, INF, None], [0, 4, -INF], 0, 0),
        "no baseline": ([], [1, 2], 2, None),
        "no current": ([1, 2], [], 0, None),
        "no values": ([None], [NAN], 0, None),
    }
    samples = build_numeric_samples(
        *create_baseline_and_current_dfs(spark, cases, "double"), ["x"], on=["case"]
    )
    actual = collect_sorted_rows(
        psi.numeric_psi(samples, bins=2).select("case", "n_out_of_range", "psi")
    )
    assert actual == [
        pytest.approx((name, *cases[name][2:]), abs=1e-6) for name in sorted(cases)
    ]


def test_binning_of_edge_values_matches_numpy(spark):
    values = [i / 100 for i in range(11)]
    samples = build_numeric_samples(
        *create_baseline_and_current_dfs(spark, {"": (values, values[3:])}, "double"),
        ["x"],
    )
    histogram = psi.build_histograms(samples).first()
    counts, edges = np.histogram(values)
    assert (histogram.edges, histogram.baseline_counts) == (
        edges.tolist(),
        counts.tolist(),
    )
    assert histogram.current_counts == np.histogram(values[3:], edges)[0].tolist()


def test_explicit_bin_edges_are_applied_and_validated(spark):
    samples = build_numeric_samples(
        *create_baseline_and_current_dfs(
            spark, {"": ([0, 1, 2, 3, 4, 9], [0, 0, 1, 4])}, "int"
        ),
        ["x"],
    )
    assert psi.numeric_psi(samples, [0, 1, 4]).first().psi == pytest.approx(
        0.415888, abs=1e-6
    )
    for bins in (0, [1], [2, 1]):
        with pytest.raises(InvalidSettingsError):
            psi.numeric_psi(samples, bins)


def test_categorical_psi_matches_known_values(spark):
    cases = {
        "new category": ("aabb", "abbc", 3, 1, 4.431883),
        "null ignored": ([*"aabb", None], "aaab", 2, 0, 0.274653),
        "disjoint": ("a", "b", 2, 1, 36.841361),
        "no baseline": ([None], "ab", 2, 2, None),
        "no current": ("ab", [], 2, 0, None),
    }
    samples = build_categorical_samples(
        *create_baseline_and_current_dfs(spark, cases, "string"), ["x"], on=["case"]
    )
    actual = collect_sorted_rows(
        categorical_psi(samples).select("case", "n_categories", "n_new", "psi")
    )
    assert actual == [
        pytest.approx((name, *cases[name][2:]), abs=1e-6) for name in sorted(cases)
    ]


def test_grouped_drift_against_shared_baseline_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    baseline = rng.normal(size=300).round(1).tolist()
    values_by_week = {
        i: rng.normal(i / 9 - 1, 1, i * i + 1).round(i % 3).tolist() for i in range(18)
    }
    values_by_week |= {18: baseline * 2, 19: [], 20: [-99.0], 21: [99.0]}
    current_rows = [
        (week, x, str(x)) for week, values in values_by_week.items() for x in values
    ]
    current_rows += [(week, None, None) for week in values_by_week]
    report_df = drift.compute_column_drift(
        create_local_dataframe(
            spark, [(x, str(x)) for x in baseline], "x double, word string"
        ),
        create_local_dataframe(spark, current_rows, "week int, x double, word string"),
        ["x", "word"],
        by=["week"],
    )
    actual = {(row.week, row.kind): row for row in report_df.collect()}
    assert len(actual) == 2 * len(values_by_week)
    counts, edges = np.histogram(baseline)
    for week, values in values_by_week.items():
        numeric = actual[week, "numeric"]
        categorical = actual[week, "categorical"]
        assert (numeric.n_baseline, numeric.n_current) == (300, len(values))
        assert numeric.ks_statistic == pytest.approx(
            brute_force.ks_statistic(baseline, values)
        )
        assert numeric.psi == pytest.approx(
            brute_force.psi(counts, np.histogram(values, edges)[0])
        )
        baseline_counts, current_counts = Counter(map(str, baseline)), Counter(
            map(str, values)
        )
        aligned_counts = (
            [counter[word] for word in baseline_counts | current_counts]
            for counter in (baseline_counts, current_counts)
        )
        assert categorical.psi == pytest.approx(brute_force.psi(*aligned_counts))
    assert actual[18, "categorical"].psi == actual[18, "numeric"].psi == 0


def test_column_kind_is_inferred_from_data_type(spark):
    schema = "amount decimal(5, 1), flag boolean, day date, tags array<string>"
    df = create_local_dataframe(
        spark, [(Decimal("1.5"), True, date(2025, 1, 1), [])], schema
    )
    kinds = [
        drift.infer_column_kind(df, df, name) for name in ("amount", "flag", "day")
    ]
    assert kinds == ["numeric", "categorical", "categorical"]
    for current_df, name in [
        (df, "tags"),
        (df.selectExpr("'1.5' AS amount"), "amount"),
    ]:
        with pytest.raises(UnusableDataError):
            drift.infer_column_kind(df, current_df, name)


def test_period_is_compared_only_if_previous_period_has_rows(spark):
    rows = [
        (date(2025, 1, 6), 1.0),
        (date(2025, 1, 13), None),
        (date(2025, 1, 27), 2.0),
    ]
    df = create_local_dataframe(spark, rows, "week date, x double")
    actual = collect_sorted_rows(
        drift.compute_period_over_period_drift(df, ["x"], "week", days=7)
    )
    assert actual == [(date(2025, 1, 13), "x", 1, 0, 0, None, None)]


def test_top_drift_token_can_be_new_changed_or_missing(spark):
    baseline = "aa " * 40 + "bb " * 30 + "cc dd " * 10 + "ee"
    weekly_texts = [
        baseline,
        "bb " * 30 + "cc dd " * 10 + "ee",
        "aa " * 40 + "bb " * 30 + "ee",
        "aa " * 40 + "bb " * 30 + "cc " * 10,
        baseline + " zz" * 5,
        baseline + " ee" * 50,
    ]
    drift_df = drift.token_drift(
        create_local_dataframe(spark, [(baseline,)], "text string"),
        create_local_dataframe(
            spark, enumerate([*weekly_texts, "", None]), "week int, text string"
        ),
        Analyzer(()),
        ["week"],
    )
    expected_tokens = ["aa", "aa", "cc", "dd", "zz", "ee"]
    assert collect_sorted_rows(drift_df.select("week", "top_token")) == list(
        enumerate(expected_tokens)
    )


def test_feature_drift_counts_absent_terms_as_zero_weights(spark):
    rows = [
        ("amazing", True),
        ("", True),
        ("amazing room", False),
        ("room", False),
        ("zz", False),
    ]
    texts_df = create_local_dataframe(spark, rows, "text string, is_baseline boolean")
    vocabulary = make_toy_model().vocabulary
    normalized_weight = math.sqrt(0.5)
    assert collect_sorted_rows(drift.compute_feature_drift(texts_df, vocabulary)) == [
        (
            "amazing",
            1,
            1,
            pytest.approx(brute_force.ks_statistic([1, 0], [normalized_weight, 0, 0])),
        ),
        ("amazing stay", 0, 0, 0),
        (
            "room",
            0,
            2,
            pytest.approx(brute_force.ks_statistic([0, 0], [normalized_weight, 1, 0])),
        ),
        ("stay", 0, 0, 0),
    ]
    baseline_only_drift_df = drift.compute_feature_drift(
        texts_df.where("is_baseline"), vocabulary
    )
    assert [row[-1] for row in collect_sorted_rows(baseline_only_drift_df)] == [
        None
    ] * 4
