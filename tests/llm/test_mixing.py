import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError
from staysift.llm.mixing import apply_mix, plan_mix
from staysift.operators import joins
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    get_executed_plan,
)
from tests.support import collect_sorted_rows


def create_sized_documents(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [(i, "w " * size, "en", source) for i, (source, size) in enumerate(pairs)],
    )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(1)
    doc_counts = {"B": 600, "a": 3, "b": 90, "é": 200, "😀": 50, None: 120}
    sizes_by_source = {
        source: [rng.randint(1, 40) for _ in range(n)]
        for source, n in doc_counts.items()
    }
    docs_df = create_sized_documents(spark, sizes_by_source)
    plan_df = plan_mix(docs_df, [1, 2, 3], fan_in=8)
    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Arrow" not in get_executed_plan(plan_df)

    totals = {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    expected = brute_force.allocate_word_targets(
        totals, dict(zip(doc_counts, [1, 2, 3] * 2))
    )
    assert expected["a"] == 3 * totals["a"]
    rows = plan_df.collect()
    for source, target in expected.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {totals[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert all(abs(row.copies - target / totals[source]) < 1 for row in source_rows)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    repartitioned_plan_df = plan_mix(docs_df.repartition(5), [1, 2, 3], fan_in=8)
    assert collect_sorted_rows(
        repartitioned_plan_df.drop("key")
    ) == collect_sorted_rows(plan_df.drop("key"))


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = create_sized_documents(spark, {"web": [1, 5, 30] * 2_000})
    plan_df = plan_mix(docs_df, {"web": 1}, budget=0.3)
    for _, sampling_rate in plan_df.groupBy("size").agg(F.avg("copies")).collect():
        assert sampling_rate == pytest.approx(0.3, abs=0.035)


def test_mix_follows_plan_and_preserves_columns_for_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    plan_df = plan_mix(docs_df, {"web": 1, None: 1}, budget=0.015)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.copies == 0 for row in plan_rows if row.size == 0 or row.source == "books"
    )

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    planned_counts = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    mixed_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in mixed_rows) == planned_counts
    assert planned_counts[5] >= 2 and {row.key for row in mixed_rows} == {"mine"}


def test_empty_input_returns_empty_mix_and_invalid_weights_raise(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df, [1])).isEmpty()
    with pytest.raises(InvalidSettingsError):
        plan_mix(docs_df, [1, -1])
