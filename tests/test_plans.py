"""Check scans, shuffles and broadcasts in the physical plans used for large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from staysift.operators import joins, ordering, submissions
from staysift.operators.scoring import verdicts
from staysift.operators.submissions import join_audits_to_texts, deduplicate_submissions
from staysift.queries import evaluation, features
from staysift.sources.warehouse import Warehouse
from staysift.streaming.evaluation import find_new_pairs
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    make_toy_model,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def feed(spark, small_tables):
    return Warehouse(spark, small_tables).table("review_feed")


def test_filters_are_pushed_down_and_do_not_duplicate_scoring(feed):
    scored_df = verdicts(feed, make_toy_model(), "submission_id")
    assert "EqualTo(submission_id,5)" in get_executed_plan(
        scored_df.where("submission_id = 5")
    )
    assert get_executed_plan(scored_df.where("prediction = 1")).count("tfidf(") == 1


def test_repartitioned_feed_is_scanned_and_shuffled_once(feed, monkeypatch):
    monkeypatch.setattr(submissions, "leaves_slots_idle", lambda scan: True)
    repartitioned_df = deduplicate_submissions(feed)
    assert (
        get_executed_plan(repartitioned_df).count("FileScan")
        == get_executed_plan(repartitioned_df).count("Exchange")
        == 1
    )
    monkeypatch.setattr(submissions, "leaves_slots_idle", lambda scan: False)
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(
        deduplicate_submissions(feed)
    )


def test_only_candidate_duplicates_are_shuffled(spark, feed, small_tables, monkeypatch):
    monkeypatch.setattr(submissions, "leaves_slots_idle", lambda scan: False)
    duplicate_keys_df = feed.groupBy("submission_id").count().where("count > 1")
    flagged_df = joins.with_bloom_filter_flag(
        feed, duplicate_keys_df, "submission_id", "maybe"
    ).where("maybe")
    assert (
        flagged_df.count()
        == duplicate_keys_df.agg(F.sum("count")).first()[0]
        < feed.count() / 10
    )
    unshuffled_branch, _ = (
        get_executed_plan(deduplicate_submissions(feed))
        .split("Union")[1]
        .split("HashAggregate", 1)
    )
    assert (
        "FileScan" in unshuffled_branch
        and "Exchange hashpartitioning" not in unshuffled_branch
    )

    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    query = features.tfidf_with_stored_model
    assert_same_rows(
        query(spark, small_tables), run_sql(small_tables, get_reference_sql(query))
    )


def test_audited_texts_are_scanned_once_without_broadcast(
    spark, feed, small_tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    plans = []
    original_checkpoint = type(feed).checkpoint
    monkeypatch.setattr(
        type(feed),
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    plans.append(
        get_executed_plan(
            join_audits_to_texts(
                Warehouse(spark, small_tables).table("review_audits"), feed
            )
        )
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", "".join(plans))) == 1

    query = evaluation.evaluate_on_audits
    assert_same_rows(
        query(spark, small_tables), run_sql(small_tables, get_reference_sql(query))
    )


def test_hot_key_broadcast_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 25_000)
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    skewed_df = spark.range(1_000).selectExpr("bigint(sqrt(id)) AS key")
    lookup_df = spark.range(40).selectExpr("id AS key", "repeat('x', 10000) AS text")
    assert joins.join_lookup(skewed_df, lookup_df, ["key"]).count() == 1_000
    assert [
        collect_sorted_rows(df.select("key"))
        for df in broadcast_dfs
        if "text" in df.columns
    ] == [[(29,), (30,)]]


@pytest.mark.parametrize("limit", [1, 50, 5_000])
def test_top_n_reduces_partition_count_and_is_exact(spark, monkeypatch, limit):
    monkeypatch.setattr(ordering, "MAX_FINALISTS", 2 * limit)
    counts_df = spark.range(0, 3_000, 1, 20).selectExpr(
        "string(id) AS term", "300 div (id + 1) AS total"
    )
    actual_df = ordering.top_n_by_count(counts_df, "total", "term", limit)
    assert "RoundRobinPartitioning(2)" in get_executed_plan(actual_df)
    assert (
        actual_df.collect()
        == counts_df.orderBy(F.desc("total"), "term").limit(limit).collect()
    )


def test_pairs_for_skewed_post_are_distributed_across_partitions(spark):
    events_df = spark.range(2_000).selectExpr(
        "id % 2 = 0 AS is_audit",
        "id",
        "7L AS post_id",
        "TIMESTAMP_NTZ'2025-01-01' AS time",
        "1 AS call",
        "0L AS slot",
    )
    pairs_df = find_new_pairs(
        events_df.where("id >= 200"), events_df.where("id < 200"), days=14
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == pairs_df.distinct().count() == 1_000 * 1_000 - 100 * 100
    )
    assert max(partition_sizes) < sum(partition_sizes) / 3
