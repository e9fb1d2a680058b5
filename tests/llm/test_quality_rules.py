import numpy as np
import pytest

from staysift.llm.quality_rules import (
    apply_quality_rules,
    fit_references,
    jensen_shannon,
)
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (i, prose(i, 200, lang), lang, "web") for i in range(40) for lang in LANGUAGES
    ]
    uppercase_rows = [(i, prose(i).upper() + "!!" * 50, "en", "web") for i in range(15)]
    return fit_references(
        documents(spark, [*rows, *uppercase_rows, *EDGE_CASE_ROWS]), common_words=6
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[7, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0]))
    np.testing.assert_allclose(
        distances, [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5], atol=1e-12
    )


def test_text_counts_match_known_values(spark):
    texts = ["a b c x a b c", "é é é é", "one\n \none\n \none \n<😀> #", "b c", "a b c"]
    result_df = apply_quality_rules(documents(spark, texts), {}).orderBy("doc_id")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert list(map(tuple, result_df.select(count_columns).collect())) == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (4, 14, 3, 1, 0),
        (2, 2, 0, 0, 0),
        (3, 3, 0, 0, 0),
    ]


def test_keeps_prose_and_rejects_low_quality_text(spark, references):
    text = prose("new", 400)
    expected = {
        (text, "en"): True,
        (prose("short", 50), "en"): True,
        (prose("new", 400, "ru"), None): True,
        (prose("new", 400, "fi"), "unheard of"): True,
        (prose("short", 49), "en"): False,
        (text.upper(), "en"): False,
        (text.replace(" ", "$$ "), "en"): False,
        (" ".join(word for word in text.split() if len(word) > 4), "en"): False,
        (text, "fi"): False,
    }
    docs_df = documents(spark, [(0, *row, "web") for row in expected])
    assert {
        (r.text, r.lang): r.kept
        for r in apply_quality_rules(docs_df, references).collect()
    } == expected


def test_returns_one_result_per_edge_case_row(spark, references):
    rows = apply_quality_rules(create_edge_case_documents(spark), references).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.kept == (len(row.text or "") > 100) and row.score == "mine"
        assert (
            (row.class_distance is None)
            == (row.word_distance is None)
            == row.base_failed
        )


def test_applies_only_count_based_rules_without_references(spark):
    references = fit_references(documents(spark, []))
    assert references == {}
    assert apply_quality_rules(documents(spark, []), references).isEmpty()
    assert (
        apply_quality_rules(documents(spark, [prose(0).upper()]), references)
        .first()
        .kept
    )
