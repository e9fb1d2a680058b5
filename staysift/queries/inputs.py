"""Input helpers and constants shared by multiple queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.frames import materialize
from staysift.functions.labels import binary_label
from staysift.model import Model
from staysift.operators import datasets
from staysift.operators.cleaning import extract_labelled_pairs
from staysift.operators.columns import ColumnRoles, profile_datasets, resolve_roles
from staysift.operators.csv_parsing import parse_archive
from staysift.operators.samples import split_at_cutoff
from staysift.plans.ingest import RawTable
from staysift.session import new_scratch_path
from staysift.sources.deliveries import unpack_archive
from staysift.sources.models import load_model
from staysift.sources.warehouse import Warehouse

LIVE_MODEL_NAME = "live"
BASELINE_END = date(2025, 2, 3)
WEEK_KEYS = ["week_start"]


def load_live_model(spark: SparkSession, root: str) -> Model:
    return load_model(spark, root, LIVE_MODEL_NAME)


def raw_reviews_source(spark: SparkSession, root: str) -> RawTable:
    """Return the labelled corpus as a source table for a job."""
    return RawTable(Warehouse(spark, root).path("hotel_reviews"), "review_id")


def select_binary_reviews(reviews: DataFrame) -> DataFrame:
    """Select reviews with non-null text that are deceptive (``label`` 1) or truthful (0)."""
    labelled = reviews.withColumn("label", binary_label("deceptive"))
    return labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull())


def load_moderated_examples(tables: Warehouse) -> DataFrame:
    """Load moderated reviews that have both ``remark`` and ``kind``, as ``text`` and ``label``."""
    return extract_labelled_pairs(
        tables.table("moderated_reviews"), ColumnRoles("remark", "kind")
    )


def split_baseline_and_current(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into baseline and current periods at ``BASELINE_END``."""
    return split_at_cutoff(feed, "submitted_at", BASELINE_END)


def unpack_main_deliveries(spark: SparkSession, root: str) -> str:
    """Unpack the ``main`` dataset's archived files into a new directory and return its path."""
    archive = (
        Warehouse(spark, root).table("review_files").where(F.col("dataset") == "main")
    )
    return unpack_archive(archive, f"{new_scratch_path(spark, 'deliveries')}/main")


def parse_review_files(spark: SparkSession, root: str) -> DataFrame:
    return parse_archive(Warehouse(spark, root).table("review_files"))


def checked_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the parsed review files with their validation status.

    The parsed files are materialized because headers are validated before records are read.
    """
    return datasets.with_status(materialize(parse_review_files(spark, root)))


def resolve_column_roles(validated_files: DataFrame) -> DataFrame:
    """Resolve each dataset's text and label columns from its own header and records."""
    return resolve_roles(profile_datasets(datasets.cells(validated_files)))
