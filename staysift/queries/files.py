"""Queries that load, validate and profile delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.operators import columns, datasets
from staysift.plans import ingest
from staysift.queries.inputs import (
    checked_files,
    resolve_column_roles,
    unpack_main_deliveries,
    parse_review_files,
)
from staysift.session import new_scratch_path
from staysift.sources.stored import StoredTable


def load_review_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the main dataset's records from a directory, quarantining malformed files."""
    output_path = new_scratch_path(spark, "load")
    ingest.load_deliveries(spark, unpack_main_deliveries(spark, root), output_path)
    return StoredTable(spark, f"{output_path}/{ingest.RECORDS}").read()


def validate_review_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the validation status and record count of each delivered file."""
    return datasets.record_counts(parse_review_files(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Infer each dataset's schema from all its records and count missing values per column."""
    return datasets.column_types(checked_files(spark, root))


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each dataset's text and label columns by name, falling back to profile or position."""
    return resolve_column_roles(checked_files(spark, root)).select(
        "dataset",
        "fallback",
        F.col("text.column_name").alias("text_column"),
        F.col("label.column_name").alias("label_column"),
        "status",
    )


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Return each usable dataset's label mapping, showing which values prevent 1/0 encoding."""
    files = checked_files(spark, root)
    return datasets.label_mappings(
        files, columns.filter_usable_roles(resolve_column_roles(files))
    )
