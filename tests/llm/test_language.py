import re
from collections import Counter

import pytest

from staysift.llm.language import fit_profiles, identify_language
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)

TRAINING_ROWS = [
    (i, prose(i, lang=lang), lang, "web") for i in range(20) for lang in LANGUAGES
]


def get_top_ngrams(texts, top_k):
    padded_texts = [
        " " + "".join(f"{w} " for w in re.findall(r"[^\W\d_]+", t.lower()))
        for t in texts
    ]
    ngram_counts = Counter(
        t[i : i + n]
        for t in padded_texts
        for n in range(1, 5)
        for i in range(len(t) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:top_k]


def test_scores_match_out_of_place_distance(spark):
    profile_size = 150
    texts = [prose("new", 15, lang).title() for lang in LANGUAGES]
    profiles = fit_profiles(
        documents(spark, TRAINING_ROWS).repartition(3), profile_size
    )
    result_df = identify_language(
        documents(spark, texts), profiles, top_grams=80
    ).orderBy("doc_id")
    for row, lang in zip(result_df.collect(), LANGUAGES, strict=True):
        profile = get_top_ngrams(
            [text for _, text, label, _ in TRAINING_ROWS if label == lang], profile_size
        )
        ranked_ngrams = enumerate(get_top_ngrams([row.text], 80))
        distance = sum(
            abs(profile.index(g) - i) if g in profile else profile_size
            for i, g in ranked_ngrams
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / (80 * profile_size)),
        )


def test_unknown_scripts_get_a_prediction_but_are_rejected(spark):
    docs_df = documents(spark, ["这是一个虚构的句子", "𐐷𐐷 𐐸", prose("known", 30, "fi")])
    result_df = identify_language(
        docs_df, fit_profiles(documents(spark, TRAINING_ROWS))
    ).orderBy("doc_id")
    predictions = [(row.lang_pred, row.accepted) for row in result_df.collect()]
    assert predictions == [("en", False), ("en", False), ("fi", True)]


def test_edge_case_rows_without_letters_are_undetermined(spark):
    docs_df = create_edge_case_documents(spark)
    rows = identify_language(docs_df, fit_profiles(docs_df)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.accepted) == (("und", False), ("en", True))[
            has_letter
        ]
        assert (row.score > 0) == has_letter


def test_empty_training_set_accepts_documents_as_undetermined(spark):
    profiles = fit_profiles(documents(spark, []))
    assert identify_language(documents(spark, []), profiles).isEmpty()
    row = identify_language(documents(spark, ["words"]), profiles).first()
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, True)
