from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError, UnusableDataError
from staysift.frames import create_local_dataframe
from staysift.operators import cleaning, columns, splitting
from staysift.settings import SplitSettings, TrainSettings
from tests.support import collect_sorted_rows


def test_role_inference_uses_first_known_column_name_ignoring_case(spark):
    df = create_local_dataframe(
        spark, [], "Ref int, Opinion string, text string, Target int, label int"
    )
    assert columns.infer_roles_by_profile(df) == ("Opinion", "Target")
    assert columns.infer_roles_by_position(df) == ("Opinion", "Target")


def test_role_inference_falls_back_to_profile_or_position(spark):
    rows = [(i, i % 2, f"a long sentence {i}") for i in range(6)]
    df = create_local_dataframe(spark, rows, "n int, `is.odd` int, body string")
    assert columns.infer_roles_by_profile(df) == ("body", "is.odd")
    assert columns.infer_roles_by_position(df) == ("n", "is.odd")
    with pytest.raises(UnusableDataError, match="no label column"):
        columns.infer_roles_by_profile(df.drop("is.odd"))
    with pytest.raises(UnusableDataError, match="both the text and the label"):
        columns.infer_roles_by_position(df.toDF("label", "x", "y"))


def test_profile_gives_missing_values_length_three_and_excludes_them_from_distinct_count(
    spark,
):
    rows = [("😀", None, float("nan")), ("ab cd", None, 1.25)]
    df = create_local_dataframe(spark, rows, "words string, void string, number double")
    assert collect_sorted_rows(columns.profile_table(df)) == [
        (0, "words", 3.0, 2, False, True),
        (1, "void", 3.0, 0, False, False),
        (2, "number", 3.5, 1, True, False),
    ]


@pytest.mark.parametrize(
    ("labels", "sql_type", "expected"),
    [
        (["Deceptive", "TRUTHFUL"], "string", ["1", "0"]),
        (["fake", "Real"], "string", ["1", "0"]),
        (["truthful"], "string", ["0"]),
        (["Deceptive", "Real"], "string", ["deceptive", "real"]),
        (["fake ", "real"], "string", ["fake ", "real"]),
        ([1, 2, 3], "int", [1, 2, 3]),
    ],
)
def test_prepare_encodes_labels_only_within_one_pair(spark, labels, sql_type, expected):
    rows = [(i, " ", label) for i, label in enumerate(labels * 5)]
    incomplete_rows = [
        (98, None, "stray" if sql_type == "string" else 9),
        (99, "text", None),
    ]
    raw_df = create_local_dataframe(
        spark, rows + incomplete_rows, f"id int, text string, label {sql_type}"
    )
    actual = collect_sorted_rows(cleaning.prepare(raw_df, "id").drop("split"))
    assert actual == [(i, " ", label) for i, label in enumerate(expected * 5)]


def test_strict_cleaning_drops_rows_with_missing_values_and_keeps_blank_text(spark):
    rows = [
        (1, "\u00a0fine\n", "Real", 1.0),
        (2, "   ", "fake", 1.0),
        (3, "no price", "fake", None),
        (4, "not a price", "fake", float("nan")),
    ]
    raw_df = create_local_dataframe(
        spark, rows, "id int, body string, kind string, price double"
    )
    assert collect_sorted_rows(cleaning.clean_strictly(raw_df, ["id"])) == [
        (1, "fine", "Real"),
        (2, "", "fake"),
    ]


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ([5, 5], [1, 1]),
        ([11, 76], [2, 16]),
        ([58, 341], [12, 68]),
        ([571, 3409], [114, 682]),
        ([7], [2]),
        ([6, 6], [1, 2]),
    ],
)
def test_leftover_training_rows_are_allocated_by_largest_remainder(sizes, held_out):
    assert splitting.allocate_holdout_counts(dict(enumerate(sizes)), 0.2) == dict(
        enumerate(held_out)
    )


@settings(database=None)
@given(st.lists(st.integers(5, 10**12), min_size=1, max_size=6))
def test_holdout_counts_are_exact_and_proportional_at_any_size(sizes):
    holdout_counts = splitting.allocate_holdout_counts(dict(enumerate(sizes)), 0.2)
    n_rows = sum(sizes)
    n_test = sum(holdout_counts.values())
    assert n_test == -(-n_rows // 5)
    assert all(
        abs(holdout_counts[i] * n_rows - size * n_test) < n_rows
        for i, size in enumerate(sizes)
    )


@pytest.mark.parametrize("sizes", [[], [1], [1, 9], [2, 2], [3, 3, 3]])
def test_rejects_corpus_that_cannot_be_stratified(sizes):
    with pytest.raises(UnusableDataError):
        splitting.allocate_holdout_counts(dict(enumerate(sizes)), 0.2)


def test_split_is_exact_random_and_independent_of_partitioning(spark):
    corpus_df = spark.range(100_003).withColumn(
        "label", F.least(F.col("id") % 7, F.lit(2))
    )

    def collect_holdout_rows(df, seed):
        split_df = splitting.stratified_split(df, "id", SplitSettings(0.3, seed))
        return set(
            collect_sorted_rows(split_df.where("split = 'test'").select("id", "label"))
        )

    holdout_rows = collect_holdout_rows(corpus_df, 1)
    holdout_counts = splitting.allocate_holdout_counts(
        splitting.count_rows_per_class(corpus_df), 0.3
    )
    assert Counter(label for _, label in holdout_rows) == holdout_counts
    assert (
        collect_holdout_rows(
            corpus_df.repartition(5).sortWithinPartitions(F.desc("id")), 1
        )
        == holdout_rows
    )
    assert len(collect_holdout_rows(corpus_df, 2) & holdout_rows) / len(
        holdout_rows
    ) == pytest.approx(0.3, abs=0.02)
    assert sum(key < 50_000 for key, _ in holdout_rows) / len(
        holdout_rows
    ) == pytest.approx(0.5, abs=0.02)


def test_duplicate_rows_are_kept_spread_across_partitions_and_split(spark):
    text = F.when(F.col("id") < 20_000, "same").otherwise(F.col("id").cast("string"))
    raw_df = spark.range(30_000).select(text.alias("text"), F.lit("a").alias("label"))
    duplicates_df = cleaning.preprocess(raw_df).where("text = 'same'")
    rows = collect_sorted_rows(
        duplicates_df.select("row_id", "split", F.spark_partition_id())
    )
    assert len({row_id for row_id, _, _ in rows}) == len(rows) == 20_000
    assert sum(split_name == "test" for _, split_name, _ in rows) == pytest.approx(
        4_000, rel=0.05
    )
    assert len({partition_id for _, _, partition_id in rows}) > 1


def test_split_rejects_duplicate_ids(spark):
    corpus_df = spark.range(100).select(F.lit(1).alias("id"), F.lit("a").alias("label"))
    with pytest.raises(UnusableDataError, match="not unique"):
        splitting.stratified_split(corpus_df, "id")


def test_settings_use_defaults_for_nulls_and_reject_invalid_values():
    assert SplitSettings.of({"test_size": None, "random_state": 0}) == SplitSettings(
        0.2, 0
    )
    assert TrainSettings.of({"max_features": 100, "other": 1}) == TrainSettings(
        1, 2, 100, 1_000
    )
    for test_size in (0, 1, 20.0, float("nan")):
        with pytest.raises(InvalidSettingsError):
            SplitSettings(test_size)
    for values in ({"ngram_min": 3}, {"max_iter": 0}, {"max_features": -1}):
        with pytest.raises(InvalidSettingsError):
            TrainSettings.of(values)
