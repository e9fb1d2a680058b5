import random

import numpy as np
import pyarrow as pa
import pytest

from staysift.frames import create_local_dataframe
from staysift.llm.learning import labelled_sample
from staysift.llm.quality_classifier import (
    fit_temperature,
    fit_quality_model,
    score_quality,
)
from staysift.llm.toxicity import fit_toxicity_model, score_toxicity
from staysift.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from staysift.llm.word_vectors import fit_word_vectors, split_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows

# The low-quality and toxic texts in this module are synthetic test data.


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def make_low_quality_text(seed):
    text = prose(seed)
    return [text.upper(), text.replace(" ", "## "), (text[:40] + " ") * 20][seed % 3]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    insults = ["zork", "blug", "snarf"] if seed % 3 else ["idiot", "moron", "scum"]
    for insult in rng.choices(insults, k=4):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def assert_edge_case_rows_are_scored(scored_df):
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.features == row["a.b"] == "mine" for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1


def test_labelled_sample_is_bounded_deterministic_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, [*map(str, range(500)), "copy", "copy"])
    labels_df = labels(spark, [(i, i % 2) for i in range(500)])
    sample = collect_sorted_rows(labelled_sample(docs_df, labels_df, 30, seed=1))
    assert len(sample) == 30
    assert (
        collect_sorted_rows(
            labelled_sample(
                docs_df.repartition(7), labels_df.repartition(3), 30, seed=1
            )
        )
        == sample
    )
    edge_case_labels_df = labels(
        spark, [(0, None), (1, 7), (None, 1), (999, 1), (500, 0), (500, 0), (501, 1)]
    )
    assert collect_sorted_rows(
        labelled_sample(docs_df, edge_case_labels_df, 30, seed=1).drop("draw")
    ) == [("copy", 1)]


def test_words_with_same_context_get_same_vector(spark):
    texts = ["a cat sat", "a dog sat", "the sky fell", None] * 5
    embeddings = fit_word_vectors(documents(spark, texts).repartition(3))
    vectors = dict(zip(embeddings.vocabulary.to_pylist(), embeddings.vectors))
    assert vectors["cat"] @ vectors["dog"] == pytest.approx(1)
    assert vectors["cat"] @ vectors["sky"] < 0.5


def test_out_of_vocabulary_words_are_distinguished_by_context(spark):
    texts = ["a cat sat", "a dog sat", "the sky fell", "so so so"] * 5
    embeddings = fit_word_vectors(documents(spark, texts), vocabulary_size=1)
    assert embeddings.vocabulary.to_pylist() == ["so"]
    cat, dog, sky, unseen = embeddings.pool(
        split_tokens(pa.array([b"cat", b"dog", b"sky", b"owl"]))
    )
    assert cat @ dog == pytest.approx(1)
    assert cat @ sky < 0.5
    assert unseen @ unseen == pytest.approx(1)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)


def test_quality_model_generalises_to_holdout_texts(spark):
    docs_df = documents(
        spark, [prose(i) if i % 4 else make_low_quality_text(i) for i in range(400)]
    )
    model = fit_quality_model(
        docs_df, labels(spark, [(i, int(i % 4 > 0)) for i in range(300)])
    )
    holdout_rows = score_quality(docs_df.where("doc_id >= 300"), model).collect()
    assert all((row.score > 0.5) == (row.doc_id % 4 > 0) for row in holdout_rows)
    assert_edge_case_rows_are_scored(
        score_quality(create_edge_case_documents(spark), model)
    )


def test_toxicity_features_match_hand_computed_values():
    texts = pa.array(
        [b"You ST00PID id1ot!!! sooo stuuupid, 2024", b"you", b"idiot", b""]
    )
    obfuscated, _, single_insult, empty = (
        dict(zip(FEATURES, row)) for row in extract_dense_features(texts, Lexicon())
    )
    expected = {
        "insult_density": 2 / 6,
        "insult_variety": 2,
        "aimed": 2,
        "closeness": 1 / 3,
    }
    expected |= {
        "obfuscated": 4 / 6,
        "obfuscated_hits": 2,
        "exclamations": 3 / 40,
        "burst": 2,
    }
    assert {name: obfuscated[name] for name in expected} == pytest.approx(expected)
    assert (single_insult["closeness"], single_insult["burst"]) == (0, 1)
    assert not any(empty.values())


def test_toxicity_model_learns_words_outside_default_lexicon(spark):
    docs_df = documents(
        spark, [prose(i) if i % 4 else make_toxic_text(i) for i in range(500)]
    )
    model = fit_toxicity_model(
        docs_df, labels(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    )
    assert {"zork", "blug", "snarf"} <= set(model.lexicon.strong)
    holdout_rows = score_toxicity(docs_df.where("doc_id >= 400"), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in holdout_rows)
    assert_edge_case_rows_are_scored(
        score_toxicity(create_edge_case_documents(spark), model)
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_fit_handles_few_or_no_labels(spark, fit, score):
    docs_df = create_edge_case_documents(spark)
    empty_df = documents(spark, [])
    untrained_model = fit(empty_df, labels(spark, []))
    assert score(empty_df, untrained_model).isEmpty()
    assert {row.score for row in score(docs_df, untrained_model).collect()} == {0.5}
    single_class_model = fit(docs_df, labels(spark, [(1, 1), (5, 1)]))
    assert score(docs_df, single_class_model).first().score == pytest.approx(3 / 4)
    assert_edge_case_rows_are_scored(
        score(docs_df, fit(docs_df, labels(spark, [(1, 0), (4, 1), (5, 0), (6, 1)])))
    )
