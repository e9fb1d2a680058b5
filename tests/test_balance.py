"""Test the operators that mitigate data skew by spreading hot keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staysift.frames import create_local_dataframe
from staysift.operators import joins, regression, training
from staysift.operators.ordering import (
    RANGE,
    RunningAggregate,
    top_n_per_group,
    with_global_index,
    with_running_aggregates,
)
from tests import brute_force
from tests.support import collect_sorted_rows


def create_skewed_df(spark, n_rows=30_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(n_rows).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")


def get_max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_above_broadcast_threshold_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    skewed_df = create_skewed_df(spark).withColumn("key", F.nullif("key", F.lit(1)))
    lookup_df = spark.range(0, 1_000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert get_max_partition_size(joined_df.where("key = 0")) < 10_000


def test_running_aggregates_match_window_functions_and_split_hot_key(spark):
    skewed_df = create_skewed_df(spark).selectExpr(
        "*", "1e15 + id div 6 AS time", "hash(id) % 100 AS n"
    )
    aggregate = RunningAggregate("n", ["key"])
    result_df = with_running_aggregates(skewed_df, "time", aggregate)
    window = Window.partitionBy("key")
    expected_df = skewed_df.select(
        "id", F.sum("n").over(window.orderBy("time")), F.sum("n").over(window)
    )
    assert collect_sorted_rows(
        result_df.select("id", aggregate.so_far, aggregate.overall)
    ) == collect_sorted_rows(expected_df)
    assert (
        max(count for *_, count in result_df.groupBy("key", RANGE).count().collect())
        < 3_000
    )


def test_global_index_is_contiguous_across_partitions(spark):
    indexed_df = with_global_index(spark.range(500_000), [F.desc("id")], "position")
    assert indexed_df.where("position + id <> 499999").isEmpty()
    assert get_max_partition_size(indexed_df) < 500_000


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_n_per_group(create_skewed_df(spark), ["key"], ["id"], 10, "rank").explain()
    assert "row_number(), 10, Partial" in capsys.readouterr().out


def test_training_with_tree_aggregated_gradients_matches_exact_solver(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "ROWS_PER_SOLVER_TASK", 1)
    monkeypatch.setattr(regression, "FAN_IN", 3)
    rng = random.Random(1)
    texts = [f"w{rng.randrange(5)} w{rng.randrange(5)}" for _ in range(6)]
    labels = [0, 1] * 3
    corpus_df = create_local_dataframe(
        spark, zip(texts, labels), "text string, label int"
    ).repartition(8)
    model = training.train(corpus_df, [])
    np.testing.assert_allclose(
        model.coefs, brute_force.ExactLogisticRegression(texts, labels).coefs, atol=1e-3
    )
