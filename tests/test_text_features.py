import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import create_local_dataframe
from staysift.functions import frequent, sparse, text
from staysift.model import Analyzer
from staysift.operators import features
from tests import brute_force
from tests.support import collect_sorted_rows

# Synthetic texts: unusual whitespace, combining marks, non-Latin scripts and texts without tokens.
EDGE_CASE_TEXTS = [
    "",
    " \u3000\x1c",
    "a b c",
    "the the the",
    "Don't stay: a 5-star café, room_12!",
    "cafe\u0301 au\u00a0lait 22m² 1½",
    "ШУМНО и грязно ホテル 😀😀 ΟΔΟΣ İstanbul",
    "go go go go\nthe GO",
]

STOP_WORDS = ("the", "don't", "\\", "au")


def create_texts_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id int, text string")


def test_tokens_are_runs_of_two_or_more_word_characters(spark):
    texts_df = create_texts_df(spark, ["Don't stay: a 5-star café, room_12!", "", None])
    assert collect_sorted_rows(texts_df.select("id", text.tokens("text"))) == [
        (0, ["don", "stay", "star", "café", "room_12"]),
        (1, []),
        (2, None),
    ]


def test_strip_and_blank_check_handle_all_unicode_whitespace(spark):
    spaces = [chr(code) for code in range(0x110000) if chr(code).isspace()]
    texts = [
        *spaces,
        *(f"{space}a b{space}" for space in spaces),
        "",
        "\u200b",
        "\ufeff",
    ]
    actual_df = create_texts_df(spark, texts).select(
        "id", text.strip_whitespace("text"), text.has_content("text")
    )
    assert collect_sorted_rows(actual_df) == [
        (i, t.strip(), bool(t.strip())) for i, t in enumerate(texts)
    ]


@pytest.mark.parametrize("lengths", [(1, 1), (1, 2), (2, 3), (4, 4)])
def test_term_counts_match_brute_force(spark, lengths):
    analyzer = Analyzer(STOP_WORDS, *lengths)
    texts_df = create_texts_df(spark, [*EDGE_CASE_TEXTS, None])
    actual_df = features.count_terms(texts_df, analyzer.terms()).drop("text")
    assert collect_sorted_rows(actual_df) == sorted(
        (i, term, count)
        for i, document in enumerate(EDGE_CASE_TEXTS)
        for term, count in brute_force.terms(document, STOP_WORDS, *lengths).items()
    )


def test_long_text_is_fully_tokenized_with_downstream_filter(spark):
    analyzer = Analyzer(())
    texts_df = create_texts_df(spark, ["lovely room " * 50_000 + "ending"])
    terms_df = texts_df.select(analyzer.terms().alias("terms"))
    actual_df = terms_df.where(F.size("terms") > 0).select(
        F.size("terms"), F.element_at("terms", -1)
    )
    assert collect_sorted_rows(actual_df) == [(200_001, "room ending")]


def test_vocabulary_ranks_by_total_and_breaks_ties_by_term(spark):
    analyzer = Analyzer(("the", "it", "is"))
    texts = ["Great hotel, great staff!", "A great hotel.", "The dirty room", "It is a"]
    for n_partitions in (1, 3):
        texts_df = create_texts_df(spark, texts).repartition(n_partitions)
        top_terms_df = features.find_frequent_terms(
            texts_df, analyzer.terms(), len(texts), 4
        )
        assert collect_sorted_rows(features.with_term_index(top_terms_df)) == [
            (0, "dirty", 1, 1, pytest.approx(1.916291)),
            (1, "great", 3, 2, pytest.approx(1.510826)),
            (2, "great hotel", 2, 2, pytest.approx(1.510826)),
            (3, "hotel", 2, 2, pytest.approx(1.510826)),
        ]


def test_tfidf_weights_match_brute_force(spark):
    analyzer = Analyzer(STOP_WORDS, 1, 3)
    texts_df = create_texts_df(spark, EDGE_CASE_TEXTS)
    vocabulary = features.build_vocabulary(texts_df, analyzer, len(EDGE_CASE_TEXTS), 20)
    expected = brute_force.ReferenceTfidf(EDGE_CASE_TEXTS, STOP_WORDS, 1, 3, 20)
    assert vocabulary.terms.to_pylist() == expected.terms
    actual = np.zeros((len(EDGE_CASE_TEXTS), len(vocabulary)))
    for entry in texts_df.select(
        "id", F.inline(features.tfidf_weights(vocabulary))
    ).collect():
        actual[entry.id, entry.term_index] = entry.weight
    np.testing.assert_allclose(actual, expected.matrix(EDGE_CASE_TEXTS), atol=1e-12)


def test_empty_vocabulary_raises(spark):
    analyzer = Analyzer(("the",))
    texts_df = create_texts_df(spark, ["the a", ""])
    with pytest.raises(UnusableDataError, match="vocabulary is empty"):
        features.build_vocabulary(texts_df, analyzer, 2, 10)


WORDS = st.sampled_from(["aa", "bb", "cc", "dd", "the"])
NOISE = st.sampled_from(["zz", "é", ""])


@settings(deadline=None, database=None)
@given(
    terms=st.sets(st.lists(WORDS, min_size=1, max_size=4).map(" ".join), min_size=1),
    texts=st.lists(st.none() | st.lists(WORDS | NOISE).map(" ".join), max_size=6),
    lengths=st.tuples(st.integers(1, 4), st.integers(1, 4)).map(sorted),
)
def test_term_lookup_finds_exactly_the_in_vocabulary_ngrams(terms, texts, lengths):
    terms = sorted(terms)
    index = sparse.build_term_index(
        pa.array(terms), np.ones(len(terms)), ["the"], *lengths
    )
    entries = sparse.compute_tfidf(index, pa.array(texts, pa.string()))
    assert list(zip(entries.row, entries.term, entries.occurrences)) == sorted(
        (row, terms.index(term), count)
        for row, document in enumerate(texts)
        for term, count in brute_force.terms(document or "", ["the"], *lengths).items()
        if term in terms
    )


def test_approximate_counts_are_within_error_bound_when_rare_terms_are_pruned(spark):
    rng = random.Random(5)
    documents = [
        [f"w{int(rng.paretovariate(0.3))}" for _ in range(40)] for _ in range(1_000)
    ]
    exact_counts = Counter(word for document in documents for word in document)
    assert len(exact_counts) > 1_000

    batches = [
        pa.record_batch({"terms": documents[i : i + 50]}) for i in range(0, 1_000, 50)
    ]
    (summary,) = frequent.summarize(batches, capacity=100)
    assert len(summary) == 100
    words_df = create_local_dataframe(
        spark, zip(documents), "words array<string>"
    ).repartition(3)
    merged_df = features.find_frequent_terms_approx(
        words_df, F.col("words"), 100, error=0.01
    )

    error_bound = 0.01 * exact_counts.total()
    for approx_counts in (
        dict(collect_sorted_rows(pa.table(summary))),
        dict(collect_sorted_rows(merged_df)),
    ):
        assert all(
            0 <= exact_counts[term] - total <= error_bound
            for term, total in approx_counts.items()
        )
        assert {
            term for term, total in exact_counts.items() if total > 2 * error_bound
        } <= set(approx_counts)
