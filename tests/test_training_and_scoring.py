import math
import random
from datetime import datetime

import numpy as np
import pytest

from staysift import model as model_module
from staysift.errors import MissingInputError, SizeLimitExceededError, UnusableDataError
from staysift.frames import create_local_dataframe
from staysift.operators import regression, scoring
from staysift.operators.training import MAX_CLASSES, train
from staysift.queries.evaluation import register_best_model
from staysift.settings import TrainSettings
from staysift.sources import models as model_store
from staysift.sources.models import load_model, save_model
from staysift.sources.warehouse import SCHEMAS
from tests import brute_force
from tests.support import collect_sorted_rows, make_toy_model


def create_texts_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id int, text string")


def test_train_and_predict_match_worked_example_with_zero_term_text(spark):
    texts = ["Great hotel, great staff!", "A great hotel.", "The dirty room", "It is a"]
    corpus_df = create_local_dataframe(
        spark, zip(texts, [1, 1, 0, 0]), "text string, label int"
    )
    model = train(corpus_df, ["the", "it", "is"])
    coefs = dict(zip(model.vocabulary.terms.to_pylist(), model.coefs[:, 0]))
    assert model.classes == ("0", "1")
    assert model.intercepts == pytest.approx([-0.249954], abs=1e-5)
    assert (coefs["great"], coefs["dirty room"]) == pytest.approx(
        (0.468967, -0.204119), abs=1e-5
    )
    actual = collect_sorted_rows(
        scoring.predict_binary(create_texts_df(spark, texts), model).select(
            "id", "p_deceptive"
        )
    )
    expected = [0.604311, 0.604311, 0.353544, 0.437835]
    assert [p for _, p in actual] == pytest.approx(expected, abs=1e-5)


def test_softmax_converges_to_optimum_and_sorts_classes_by_native_type(spark):
    rng = random.Random(3)
    labels = rng.choices([2, 10, 33], [6, 3, 1], k=80)
    texts = [
        " ".join(f"w{rng.randrange(k + 9)}" for _ in range(rng.randrange(9)))
        for k in labels
    ]
    model = train(
        create_local_dataframe(spark, zip(texts, labels), "text string, label int"), []
    )
    reference_model = brute_force.ExactLogisticRegression(texts, labels)
    assert model.classes == ("2", "10", "33")
    np.testing.assert_allclose(model.coefs, reference_model.coefs, atol=2e-4)
    np.testing.assert_allclose(model.intercepts, reference_model.intercepts, atol=2e-4)

    actual = collect_sorted_rows(
        scoring.classify(create_texts_df(spark, texts), model).drop("text")
    )
    expected = reference_model.probabilities(texts)
    np.testing.assert_allclose([row[1] for row in actual], expected, atol=1e-4)
    assert [row[2] for row in actual] == [model.classes[i] for i in expected.argmax(1)]


def test_train_rejects_single_class(spark):
    corpus_df = create_local_dataframe(
        spark, [("nice room", 1), ("bad room", 1)], "text string, label int"
    )
    with pytest.raises(UnusableDataError, match="two classes"):
        train(corpus_df, [])


def test_rejects_model_exceeding_broadcast_limit(monkeypatch):
    monkeypatch.setattr(model_module, "MAX_TERMS", 3)
    with pytest.raises(SizeLimitExceededError):
        make_toy_model()


def test_default_settings_stay_within_size_limit_at_max_classes():
    model_module.check_model_size(TrainSettings().max_features, MAX_CLASSES)


def test_size_limit_applies_per_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(model_module, "MAX_TERMS", 100)
    monkeypatch.setattr(model_store, "MAX_TERMS", 100)
    tables = {
        "stored_models": [(f"m{i}", ["0", "1"], [0.0], 1, 1, None) for i in range(101)],
        "stored_terms": [(f"m{i}", "amazing", 1.0, [i - 99.5]) for i in range(101)],
        "stop_words": [],
        "holdout_reviews": [(0, "amazing", 1)],
    }
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    registry = register_best_model(spark, str(tmp_path)).collect()
    assert (len(registry), [row.model_name for row in registry if row.is_best]) == (
        101,
        ["m100"],
    )


def test_convergence_tolerance_does_not_scale_with_row_count(spark, monkeypatch):
    def stub_minimize(objective, initial_point, preconditioner, tolerance, max_iter):
        assert tolerance == regression.GRADIENT_TOLERANCE
        return initial_point, 0.5

    monkeypatch.setattr(regression, "_sum", lambda *_: np.ones(2))
    monkeypatch.setattr(regression, "_minimize", stub_minimize)
    *_, convergence = regression.fit_logistic(spark.range(1), [10**9, 10**9], 1, 10)
    assert (convergence.gradient_norm, convergence.converged) == (0.5, False)


def test_failed_line_search_returns_last_accepted_point():
    def objective_without_descent(point):
        return (1.0, -np.ones((1, 1))) if point.any() else (0.0, np.ones((1, 1)))

    point, gradient_norm = regression._minimize(
        objective_without_descent, np.zeros((1, 1)), np.copy, 1e-3, 5
    )
    assert (point.item(), gradient_norm) == (0.0, 1.0)


def test_verdicts_skip_blank_texts_and_use_intercept_for_out_of_vocabulary_texts(spark):
    texts_df = create_texts_df(
        spark, ["AMAZING!", "the room", "zzz", " \u2003", "", None]
    )
    assert collect_sorted_rows(scoring.verdicts(texts_df, make_toy_model(), "id")) == [
        (0, 1, "Deceptive / Fake", 0.148, 0.852),
        (1, 0, "Truthful / Real", 0.905, 0.095),
        (2, 0, "Truthful / Real", 0.562, 0.438),
    ]


@pytest.mark.parametrize(
    "on_words",
    [
        make_toy_model(classes=("deceptive", "truthful"), sign=-1.0),
        make_toy_model(classes=("Fake", "Genuine"), sign=-1.0),
        make_toy_model(classes=("genuine", "paid")),
        make_toy_model(classes=("bad", "good"), sign=-1.0, deceptive_class="bad"),
    ],
)
def test_verdicts_match_for_string_and_numeric_labels(spark, on_words):
    texts_df = create_texts_df(spark, ["an amazing stay", "room"])
    assert collect_sorted_rows(
        scoring.verdicts(texts_df, on_words, "id")
    ) == collect_sorted_rows(scoring.verdicts(texts_df, make_toy_model(), "id"))


def test_verdicts_raise_when_deceptive_class_is_unknown(spark):
    with pytest.raises(UnusableDataError, match="name the deceptive class"):
        scoring.verdicts(
            create_texts_df(spark, ["room"]),
            make_toy_model(classes=("bad", "good")),
            "id",
        )


def test_zero_score_predicts_first_class(spark):
    zero_weight_model = make_toy_model(sign=0.0)
    texts_df = create_texts_df(spark, ["amazing"])
    assert scoring.classify(texts_df, zero_weight_model).first().predicted == "0"
    assert scoring.predict_binary(texts_df, zero_weight_model).first().prediction == 0


def test_reasons_return_top_positive_contributions_for_flagged_texts(spark):
    texts_df = create_texts_df(spark, ["amazing the stay", "amazing room room", None])
    normalized_weight = 1 / math.sqrt(3)
    assert collect_sorted_rows(
        texts_df.select("id", scoring.reasons(make_toy_model(), 3))
    ) == [
        (
            0,
            [
                {"term": "amazing", "contribution": round(2 * normalized_weight, 9)},
                {"term": "amazing stay", "contribution": round(normalized_weight, 9)},
            ],
        ),
        (1, []),
        (2, []),
    ]


def test_predict_by_release_uses_model_active_at_event_time(spark):
    first_release = datetime(2025, 3, 9, 2, 30)
    second_release = datetime(2025, 4, 1)
    models = [
        make_toy_model("never"),
        make_toy_model("old", released_at=first_release),
        make_toy_model("new b", released_at=second_release),
        make_toy_model("new a", sign=-1.0, released_at=second_release),
    ]
    event_times = [datetime(2025, 3, 9, 2, 29), first_release, second_release]
    rows = [(i, event_time, "amazing") for i, event_time in enumerate(event_times)]
    texts_df = create_local_dataframe(
        spark, rows, "id int, at timestamp_ntz, text string"
    )
    predictions_df = scoring.predict_by_release(texts_df, models, "at").select(
        "id", "model_name", "prediction"
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, None, None),
        (1, "old", 1),
        (2, "new a", 0),
    ]


def test_saved_model_round_trips_and_replaces_previous_model(spark, tmp_path):
    model_path = str(tmp_path / "new" / "model")
    with pytest.raises(MissingInputError, match="no saved model"):
        load_model(spark, model_path)
    saved = make_toy_model(
        "second", ("no", "yes"), released_at=datetime(2025, 3, 9, 2, 30)
    )
    save_model(spark, make_toy_model("first"), model_path)
    save_model(spark, saved, model_path)

    loaded = load_model(spark, model_path)
    for field in ("name", "classes", "analyzer", "released_at"):
        assert getattr(loaded, field) == getattr(saved, field)
    assert loaded.intercepts.tolist() == saved.intercepts.tolist()
    assert collect_sorted_rows(loaded.table(spark)) == collect_sorted_rows(
        saved.table(spark)
    )
    with pytest.raises(MissingInputError, match="no model named 'first'"):
        load_model(spark, model_path, "first")
