"""Test queries against hand-computed results on small or regularly structured tables."""

import math
from datetime import datetime

import pytest

from staysift.errors import UnusableDataError
from staysift.frames import create_local_dataframe
from staysift.operators import isotonic
from staysift.queries import corpus, drift, evaluation, scoring
from staysift.sources.models import save_model
from staysift.sources.stored import VersionedFolder
from staysift.sources.warehouse import SCHEMAS
from tests.support import collect_sorted_rows, make_toy_model

# The toy model's probabilities for "amazing", an out-of-vocabulary text, and "room".
HIGH, MIDDLE, LOW = (1 / (1 + math.exp(-score)) for score in (1.75, -0.25, -2.25))

REVIEWS = [
    (1, "deceptive", "Grand", "positive", "web", " amazing "),
    (2, "truthful", "Grand", "positive", "web", "amazing"),
    (3, "Deceptive", "Inn", None, "web", "room"),
    (4, "deceptive", "Inn", "negative", "web", " "),
    (5, "truthful", None, "negative", None, "room"),
    (6, None, "Inn", "negative", None, "amazing"),
    (7, "truthful", "Inn", "negative", None, None),
]

HOLDOUT = [
    ("amazing", 1),
    ("amazing", 1),
    ("amazing", 0),
    ("", 0),
    ("room", 1),
    ("room", 0),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("worked"))
    save_model(spark, make_toy_model("live"), model_path)
    version_dir = VersionedFolder(spark, model_path).latest().folder
    columns_ddl = (
        "deceptive string, hotel string, polarity string, source string, text string"
    )
    feed_rows = enumerate(["amazing", "room", "amazing zzz stay", "amazing stay", " "])
    holdout_rows = [(i, *row) for i, row in enumerate(HOLDOUT)]
    for name, rows, schema in [
        ("hotel_reviews", REVIEWS, f"review_id bigint, {columns_ddl}"),
        ("holdout_reviews", holdout_rows, SCHEMAS["holdout_reviews"]),
        ("review_feed", list(feed_rows) * 2, "submission_id bigint, text string"),
    ]:
        create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{version_dir}/{name}.parquet"
        )
    return version_dir


def approx_rows(rows):
    return [pytest.approx(row, abs=1e-5) for row in rows]


def test_cleaning_losses(spark, root):
    actual = collect_sorted_rows(corpus.cleaning_losses(spark, root))
    assert actual == [(None, 3, 1, 0, 0, 0, 2), ("web", 4, 4, 3, 2, 1, 3)]


def test_evaluate_by_slice(spark, root):
    assert collect_sorted_rows(
        evaluation.evaluate_by_slice(spark, root)
    ) == approx_rows(
        [
            ("hotel", "Grand", 1, 1, 0, 0, 1 / 2, 1 / 2, 1, 2 / 3),
            ("hotel", "Inn", 0, 0, 2, 0, 0, 0, 0, 0),
            ("polarity", "negative", 0, 0, 1, 1, 1 / 2, 0, 0, 0),
            ("polarity", "positive", 1, 1, 0, 0, 1 / 2, 1 / 2, 1, 2 / 3),
            ("source", "web", 1, 1, 2, 0, 1 / 4, 1 / 2, 1 / 3, 2 / 5),
        ]
    )


def test_worst_errors(spark, root):
    expected = [
        (2, 0, 1, HIGH, "amazing"),
        (3, 1, 1, 1 - LOW, "room"),
        (4, 1, 2, 1 - MIDDLE, " "),
    ]
    assert collect_sorted_rows(evaluation.worst_errors(spark, root)) == approx_rows(
        expected
    )


def test_score_separation(spark, root):
    expected = [("live", 3, 3, (2 * HIGH + LOW) / 3, (HIGH + MIDDLE + LOW) / 3, 1 / 3)]
    assert collect_sorted_rows(evaluation.score_separation(spark, root)) == approx_rows(
        expected
    )


def test_score_calibration(spark, root):
    assert collect_sorted_rows(
        evaluation.score_calibration(spark, root)
    ) == approx_rows(
        [
            ("live", 0, 2, LOW, 1 / 2, (LOW**2 + (1 - LOW) ** 2) / 2),
            ("live", 4, 1, MIDDLE, 0, MIDDLE**2),
            ("live", 8, 3, HIGH, 2 / 3, (HIGH**2 + 2 * (1 - HIGH) ** 2) / 3),
        ]
    )


def test_calibration_pools_non_monotonic_points_and_interpolates_unseen_scores(
    spark, root
):
    def get_raw_and_calibrated(score):
        raw_probability = 1 / (1 + math.exp(0.25 - score))
        return raw_probability, 1 / 3 + (raw_probability - MIDDLE) / (HIGH - MIDDLE) / 3

    expected = [
        (0, HIGH, 2 / 3),
        (1, LOW, 1 / 3),
        (2, *get_raw_and_calibrated(2**0.5)),
        (3, *get_raw_and_calibrated(3**0.5)),
    ]
    assert collect_sorted_rows(scoring.correct_confidence(spark, root)) == approx_rows(
        expected
    )


def test_isotonic_mapping_weights_by_row_count_and_keeps_only_segment_endpoints(spark):
    rows = [
        (0.1, 0),
        (0.2, 1),
        (0.3, 1),
        (0.4, 0),
        *[(0.5, 0)] * 5,
        (0.6, 1),
        (0.7, 1),
        (0.8, 1),
    ]
    mapping_df = isotonic.fit_isotonic_mapping(
        create_local_dataframe(spark, rows, "p_deceptive double, label int")
    )
    expected = [(0.1, 0.0), (0.2, 0.25), (0.5, 0.25), (0.6, 1.0), (0.8, 1.0)]
    assert collect_sorted_rows(mapping_df) == approx_rows(expected)


def test_calibrate_scores_rejects_empty_holdout(spark, tmp_path):
    empty_df = create_local_dataframe(
        spark, [], "submission_id int, text string, label int"
    )
    with pytest.raises(UnusableDataError, match="held-out"):
        scoring.jobs.calibrate_scores(
            empty_df, empty_df, make_toy_model(), str(tmp_path)
        )


def test_split_assigns_remainder_train_row_to_lexicographically_smallest_label(
    spark, tmp_path
):
    rows = [(i, f"a long review number {i}", (2, 10)[i % 2]) for i in range(14)]
    reviews_df = create_local_dataframe(
        spark, rows, "row_no bigint, body string, stars int"
    )
    reviews_df.write.parquet(f"{tmp_path}/partner_reviews.parquet")
    prepared_df = corpus.prepare_by_profile(spark, str(tmp_path))
    assert collect_sorted_rows(
        prepared_df.where("split = 'train'").groupBy("label").count()
    ) == [("10", 6), ("2", 5)]


def test_ks_p_value_matches_kolmogorov_distribution_for_large_samples(spark, tmp_path):
    n, shift = 40_000, 400
    timestamps = [f"TIMESTAMP_NTZ'{datetime(2025, month, 10)}'" for month in (1, 3)]
    spark.range(2 * n).selectExpr(
        f"if(id < {n}, {timestamps[0]}, {timestamps[1]}) AS submitted_at",
        f"double(if(id < {n}, id, id - {n} + {shift})) AS price",
    ).write.parquet(f"{tmp_path}/review_feed.parquet")
    actual = drift.ks_test(spark, str(tmp_path)).where("column_name = 'price'").first()
    scaled_statistic = shift / n * math.sqrt(n / 2) + 1 / (6 * math.sqrt(n / 2))
    assert actual[1:4] == (n, n, pytest.approx(shift / n))
    assert actual.p_value == pytest.approx(
        2 * math.exp(-2 * scaled_statistic**2), rel=1e-3
    )
