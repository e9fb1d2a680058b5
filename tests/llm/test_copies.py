from collections import Counter

import pytest
from pyspark.sql import functions as F

from staysift.frames import create_local_dataframe
from staysift.llm import copies
from staysift.llm.mixing import apply_mix, plan_mix
from staysift.operators import joins
from tests.llm.support import get_executed_plan
from tests.support import collect_sorted_rows

QUOTAS_SCHEMA = "key bigint, n_rows bigint, copies bigint"


def get_max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "BLOCK_ROWS", 10)
    counts = [0, 1, 10, 11, 995]
    repeated_df = copies.repeat_rows(
        create_local_dataframe(spark, zip(counts), "times bigint"), "times", "number"
    )
    assert sorted(map(tuple, repeated_df.collect())) == [
        (n, i) for n in counts for i in range(n)
    ]
    assert get_max_partition_size(repeated_df) < 500


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_replicate_by_quota_is_independent_of_row_order(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (4, "e")]
    quotas_df = create_local_dataframe(
        spark, [(1, 1, 2), (2, 2, 3), (3, 1, 0)], QUOTAS_SCHEMA
    )
    input_dfs = (
        create_local_dataframe(spark, data, "id bigint, n string")
        for data in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        copies.replicate_by_quota(df, F.col("id"), quotas_df, "copy")
        for df in input_dfs
    )
    copy_counts = Counter((row.id, row.copy) for row in forward_df.collect())
    assert copy_counts == {(1, 0): 1, (1, 1): 1, (2, 0): 2, (2, 1): 1}
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_unique_rows_are_not_shuffled_for_small_quotas(spark):
    quotas_df = create_local_dataframe(spark, [(1, 1, 2)], QUOTAS_SCHEMA)
    replicated_df = copies.replicate_by_quota(
        spark.range(5), F.col("id"), quotas_df, "copy"
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(replicated_df)


def test_apply_mix_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "BLOCK_ROWS", 50)
    docs_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, [1], budget=2))
    assert mixed_df.count() == 18_000
    assert get_max_partition_size(mixed_df.where("doc_id IS NULL")) < 3_000
