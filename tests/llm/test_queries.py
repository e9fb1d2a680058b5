"""Test the built-in queries on full tables against SQL, brute-force results and held-out labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from staysift.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support import assert_same_rows, run_sql


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def join_with_documents(result_df, folder):
    """Return (result row, document) pairs sorted by doc_id, asserting a one-to-one match."""
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    docs = sorted(table(folder, "documents"), key=lambda doc: doc["doc_id"])
    assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in docs]
    return list(zip(rows, docs))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS),
        (queries.license_scan, queries_sql.LICENSE_PHRASES),
    ],
    ids=["quality_verdicts", "license_scan"],
)
def test_exact_columns_match_reference_sql(spark, tables, query, sql):
    expected = run_sql(tables, sql)
    assert_same_rows(query(spark, tables).select(expected.column_names), expected)


def test_source_mix(spark, tables):
    pairs = join_with_documents(queries.source_mix(spark, tables), tables)
    source_sizes, sampled_sizes = Counter(), Counter()
    for row, doc in pairs:
        assert (
            row.size == len(brute_force.split_words(doc["text"]))
            and row.taken <= 3 * row.size
        )
        source_sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
    targets = brute_force.allocate_word_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([1, 2, 3])))
    )
    assert {row.source: row.target for row, _ in pairs} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(r.size for r, _ in pairs if r.source == source) / 2
        )


def test_personal_data(spark, tables):
    for row, doc in join_with_documents(queries.personal_data(spark, tables), tables):
        expected_spans = brute_force.pattern_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", doc["text"]) or not row.spans
        for secret_match in re.finditer("[0-9a-f]{40}", doc["text"]):
            assert f"secret:{secret_match.start()}:{secret_match.end()}" in row.spans


def test_simhash_groups(spark, tables):
    pairs = join_with_documents(queries.simhash_groups(spark, tables), tables)
    fingerprints = {doc["doc_id"]: brute_force.simhash(doc["text"]) for _, doc in pairs}
    groups = brute_force.components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    assert [tuple(row) for row, _ in pairs] == [
        (i, f"{fingerprints[i]:016x}", groups[i]) for i in fingerprints
    ]


def test_language_id(spark, tables):
    pairs = join_with_documents(queries.language_id(spark, tables), tables)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_labels(spark, tables, query, label):
    rows = [row for row, _ in join_with_documents(query(spark, tables), tables)]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    true_labels = {row["doc_id"]: row[label] for row in table(tables, "labels")}
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.92 * len(is_correct)


def test_benchmark_leaks(spark, tables):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(item["text"]) for item in table(tables, "benchmark")]
    pairs = join_with_documents(queries.benchmark_leaks(spark, tables), tables)
    expected = [
        any(map(normalize_text(doc["text"]).__contains__, items)) for _, doc in pairs
    ]
    assert any(expected) and [row.contaminated for row, _ in pairs] == expected


def test_repeated_passages(spark, tables):
    pairs = join_with_documents(queries.repeated_passages(spark, tables), tables)
    expected = brute_force.remove_repeated_spans([doc["text"] for _, doc in pairs], 100)
    for (row, doc), (deduplicated_bytes, n_spans) in zip(pairs, expected):
        size = len(doc["text"].encode())
        assert tuple(row)[1:] == (
            size,
            size - len(deduplicated_bytes),
            n_spans,
            sha256(deduplicated_bytes).hexdigest(),
        )
