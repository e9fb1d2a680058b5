import pytest

from staysift.errors import InvalidSettingsError
from staysift.llm.license_texts import TEMPLATES, LicenseTemplate
from staysift.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)


def matches(spark, texts, templates=TEMPLATES):
    rows = scan_licenses(documents(spark, texts), templates).orderBy("doc_id").collect()
    return [
        [(m.label, m.start, m.end, round(m.similarity, 3)) for m in row.matches]
        for row in rows
    ]


def test_base_phrases_match_every_exact_word_sequence(spark):
    texts = [
        "CC-BY-NC cc by nc",
        "x UNDER the\nMIT_license",
        "under the mit licenseé",
        "cc by x nc",
    ]
    assert matches(spark, texts) == [
        [("cc-by-nc", 0, 3, 1.0), ("cc-by-nc", 3, 6, 1.0)],
        [("mit", 1, 5, 1.0)],
        [],
        [],
    ]


def test_fuzzy_matching_merges_neighbouring_diagonals_to_tolerate_edits(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        ["a", *words[:10], "new", *words[10:20], *words[22:]],
        [*words[15:], *words[:15]],
        [*words[:15], *["gap"] * 40, *words[15:]],
        [*words, *words],
    ]
    actual = matches(
        spark,
        list(map(" ".join, texts)),
        [LicenseTemplate("own", " ".join(words), 0.7)],
    )
    assert actual == [
        [("own", 1, 30, 0.933)],
        [],
        [],
        [("own", 0, 30, 1.0), ("own", 30, 60, 1.0)],
    ]


def test_reports_only_best_match_among_similar_notices(spark):
    notices = [template for template in TEMPLATES if template.min_similarity < 1]
    actual = matches(
        spark, [f"{prose(0)} {notice.text} {prose(1)}" for notice in notices]
    )
    assert [{match[0] for match in doc_matches} for doc_matches in actual] == [
        {notice.label} for notice in notices
    ]


def test_returns_one_result_per_edge_case_row(spark):
    rows = scan_licenses(create_edge_case_documents(spark)).collect()
    assert sorted((row.n_words, len(row.matches)) for row in rows) == [
        *[(0, 0)] * 4,
        (3, 0),
        *[(120, 0)] * (len(EDGE_CASE_ROWS) - 6),
        (60_000, 0),
    ]
    assert (
        matches(spark, [(1, "cc by nc", None, None)] * 2)
        == [[("cc-by-nc", 0, 3, 1.0)]] * 2
    )
    assert matches(spark, []) == []
    with pytest.raises(InvalidSettingsError):
        matches(spark, [], [LicenseTemplate("short", "two words")])
