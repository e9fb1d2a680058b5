"""Queries that profile, clean and split labelled tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from staysift.frames import named
from staysift.operators import cleaning, columns, splitting
from staysift.operators.splitting import ROW_ID, TEST, TRAIN
from staysift.plans import splits
from staysift.plans.ingest import RawTable
from staysift.queries.inputs import (
    select_binary_reviews,
    load_moderated_examples,
    raw_reviews_source,
)
from staysift.session import new_scratch_path
from staysift.settings import SplitSettings
from staysift.sources.warehouse import Warehouse


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the partner's export, and which look like the text and the label."""
    profile = columns.profile_table(Warehouse(spark, root).table("partner_reviews"))
    return profile.select(
        "column_name",
        "column_index",
        "median_length",
        "few_values",
        "is_text",
        "is_label",
    )


def profile_columns_approx(spark: SparkSession, root: str) -> DataFrame:
    """Profile the feed's string and integer columns approximately, using sketches to reduce cost."""
    feed = Warehouse(spark, root).table("review_feed")
    column_names = (
        f.name
        for f in feed.schema
        if isinstance(f.dataType, (StringType, IntegralType))
    )
    return columns.approx_profile_table(feed.select(*map(named, column_names))).select(
        "column_name",
        "n_distinct",
        "median_length",
        "is_text",
        F.col("few_values").isNotNull().alias("is_label_candidate"),
    )


def cleaning_losses(spark: SparkSession, root: str) -> DataFrame:
    """Count the reviews that each cleaning rule retains or modifies, per source."""
    reviews = Warehouse(spark, root).table("hotel_reviews")
    return cleaning.compute_cleaning_stats(
        reviews, columns.infer_roles_by_position(reviews), ["source"]
    )


def prepare_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Return the labelled reviews with encoded labels and a reproducible stratified split."""
    return cleaning.prepare(Warehouse(spark, root).table("hotel_reviews"), "review_id")


def prepare_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Prepare and split the partner export, inferring column roles from its profile."""
    partner_reviews = Warehouse(spark, root).table("partner_reviews")
    return cleaning.prepare(partner_reviews, "row_no", labels_as_text=True)


def preprocess_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Drop incomplete labelled reviews, strip whitespace, then write the split and read it back."""
    return splits.preprocess(
        spark, raw_reviews_source(spark, root), new_scratch_path(spark, "split")
    )


def preprocess_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess the moderated reviews, which have no IDs or recognizable column names."""
    source = RawTable(Warehouse(spark, root).path("moderated_reviews"))
    return splits.preprocess(spark, source, new_scratch_path(spark, "split")).drop(
        ROW_ID
    )


def split_by_settings(spark: SparkSession, root: str) -> DataFrame:
    """Write one split of the moderated reviews per settings row and return the class counts."""
    warehouse = Warehouse(spark, root)
    output = new_scratch_path(spark, "splits")
    corpus = splitting.with_row_ids(load_moderated_examples(warehouse))
    locations = splits.split_for_runs(corpus, ROW_ID, warehouse.run_settings(), output)
    split_dfs = (
        splits.read_split(spark, location).withColumn("run_name", F.lit(name))
        for name, location in locations.items()
    )
    count_exprs = (
        F.count_if(F.col("split") == split).alias(f"n_{split}")
        for split in (TRAIN, TEST)
    )
    return (
        reduce(DataFrame.unionByName, split_dfs)
        .groupBy("run_name", "label")
        .agg(*count_exprs)
    )


def split_single_class(spark: SparkSession, root: str) -> DataFrame:
    """Split the truthful reviews without stratification and add the train and test row counts."""
    truthful_reviews = select_binary_reviews(
        Warehouse(spark, root).table("hotel_reviews")
    ).where("label = 0")
    settings = SplitSettings()
    class_counts = splitting.count_rows_per_class(truthful_reviews)
    n_test = sum(
        splitting.allocate_holdout_counts(class_counts, settings.test_size).values()
    )
    return splitting.stratified_split(
        truthful_reviews, "review_id", settings, class_counts
    ).select(
        "review_id",
        "split",
        F.lit(sum(class_counts.values()) - n_test).cast("bigint").alias("n_train"),
        F.lit(n_test).cast("bigint").alias("n_test"),
    )
