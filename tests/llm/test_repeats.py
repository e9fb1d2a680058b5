import random

import numpy as np
import pytest

from staysift.llm import repeats, suffixes
from staysift.session import session_defaults
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    get_executed_plan,
    prose,
)


def run_repeat_removal(spark, rows, width):
    result_df = repeats.remove_duplicate_substrings(
        documents(spark, rows).repartition(5), width
    )
    return [(bytes(row.kept), len(row.spans)) for row in sorted(result_df.collect())]


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 20])
def test_radix_sort_marks_earliest_suffix_in_each_group(depth):
    data = (
        np.random.default_rng(depth)
        .choice([0, 255], 3_000, p=[0.9, 0.1])
        .astype(np.uint8)
    )
    starts = np.arange(len(data) - depth + 1)
    first_offsets = {}
    expected = [
        first_offsets.setdefault(data[i : i + depth].tobytes(), i) == i for i in starts
    ]
    assert (
        list(suffixes.is_first_occurrence(data, starts, depth, starts * 0)) == expected
    )


@pytest.mark.parametrize("width", [1, 4, 12, 100])
def test_substring_deduplication_matches_brute_force_on_random_texts(
    spark, monkeypatch, width
):
    monkeypatch.setattr(repeats, "CROWDING", ((4, 3), (30, 1)))
    rng = random.Random(width)
    passages = [prose(i, rng.randint(1, 3 + width // 3), "fi") for i in range(12)]
    parts = [*passages, "a" * width, "ab" * width, "é", "😀", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(150)]
    texts += rng.choices(texts, k=20)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 11,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, small_batch_conf):
        assert run_repeat_removal(
            spark, texts, width
        ) == brute_force.remove_repeated_spans(texts, width)


def test_duplicate_substring_must_reach_min_length_within_one_document(spark):
    texts = [
        "abcde",
        "fghij",
        "cdefg",
        "xabcdx",
        "yabcdey",
        "abcde",
        "abcdefghij",
        "zzzzzzz",
    ]
    assert run_repeat_removal(spark, texts, 5)[2:] == [
        (b"cdefg", 0),
        (b"xabcdx", 0),
        (b"yy", 1),
        (b"", 1),
        (b"", 1),
        (b"z", 1),
    ]


def test_reuses_text_shuffle_exchange(spark, tmp_path):
    documents(spark, [prose(0), prose(0) + "!"]).write.parquet(str(tmp_path / "docs"))
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = repeats.remove_duplicate_substrings(
            spark.read.parquet(str(tmp_path / "docs"))
        )
        result_df.collect()
    assert any(
        "ReusedExchange" in line and "text" in line
        for line in get_executed_plan(result_df).splitlines()
    )


def test_returns_one_result_per_edge_case_row(spark):
    rows = repeats.remove_duplicate_substrings(
        create_edge_case_documents(spark)
    ).collect()
    assert sorted(bytes(row.kept) for row in rows) == sorted(
        (r[1] or "").encode() for r in EDGE_CASE_ROWS
    )
    docs_df = documents(spark, [(i, "x" * 300_000, None, None) for i in (0, None)])
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in repeats.remove_duplicate_substrings(docs_df).collect()
    }
    assert spans == {None: [(1, 300_000)], 0: [(0, 300_000)]}
    assert run_repeat_removal(spark, [], 100) == []
