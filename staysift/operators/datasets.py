"""Validate parsed CSV files and combine them into datasets.

Records stay in the task that parsed them and only summaries are shuffled, so a large dataset does
not cause data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import materialize, named
from staysift.functions.csv_text import field_value, infer_column_type
from staysift.functions.labels import encode_paired_label, is_single_label_pair
from staysift.operators.joins import join_lookup

STATUS_OK = "ok"


def with_status(parsed_df: DataFrame, header: Sequence[str] | None = None) -> DataFrame:
    """Replace the ``defect`` column of parsed files with a validation ``status``.

    The status is the first match among ``open_quote``, ``empty``, ``extra_fields``,
    ``other_header`` and ``ok``. ``header`` defaults to that of each dataset's first valid file.
    """
    if header is None:
        first_header = F.min_by("header", F.struct("file_id", "file_name")).alias(
            "expected"
        )
        headers = (
            parsed_df.where(F.col("defect").isNull())
            .groupBy("dataset")
            .agg(first_header)
        )
        parsed_df = join_lookup(parsed_df, headers, ["dataset"], "left")
    else:
        parsed_df = parsed_df.withColumn("expected", F.lit(list(header)))
    header_mismatch = F.when(F.col("header") != F.col("expected"), "other_header")
    status = F.coalesce("defect", header_mismatch, F.lit(STATUS_OK))
    return parsed_df.withColumn("status", status).drop("defect", "expected")


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("status") == STATUS_OK)


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, each with its rejection ``reason``."""
    rejected_df = validated_df.where(F.col("status") != STATUS_OK)
    return (
        rejected_df.drop("header", "records")
        .distinct()
        .withColumnRenamed("status", "reason")
    )


def record_counts(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and, for accepted files, the total and short record counts.

    A short record has fewer fields than the header.
    """
    short_records = F.filter(
        "records", lambda record: F.size(record) < F.size("header")
    )
    counts = parsed_df.groupBy(
        "file_id", "file_name", "dataset", "defect", "header"
    ).agg(
        F.sum(F.size("records")).alias("n_records"),
        F.sum(F.size(short_records)).alias("n_short"),
    )
    is_ok = F.col("status") == STATUS_OK
    accepted_counts = (
        F.when(is_ok, F.col(name)).alias(name) for name in ("n_records", "n_short")
    )
    return with_status(materialize(counts)).select(
        "file_id", "dataset", "status", *accepted_counts
    )


def records(
    validated_df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the records of accepted files as string columns, padding short records with nulls.

    Column names are deduplicated case-insensitively: the first is unchanged, and later ones are
    suffixed with ``.1``, ``.2``, ...
    """
    unique_names: dict[str, str] = {}
    for name in names:
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    rows = accepted(validated_df).select(*keep, F.explode("records").alias("_record"))
    values = rows.select(*keep, F.transform("_record", field_value).alias("_values"))
    fields = (
        F.get("_values", i).alias(name) for i, name in enumerate(unique_names.values())
    )
    return values.select(*keep, *fields)


def extract_string_records(validated_df: DataFrame) -> DataFrame:
    """Return the :func:`records` of a single dataset, using its header for column names."""
    first_row = accepted(validated_df).select("header").first()
    if first_row is None:
        raise UnusableDataError("need at least one sound CSV file")
    return records(validated_df, first_row.header)


def extract_labelled_records(validated_df: DataFrame, roles: DataFrame) -> DataFrame:
    """Extract ``dataset``, ``text`` and ``label`` for each record of the datasets in ``roles``.

    ``roles`` has one row per dataset with ``text_index`` and ``label_index``. A file without
    records produces one row with null text and label, and ``is_record`` set to false.
    """
    files = join_lookup(accepted(validated_df), roles, ["dataset"])
    return files.withColumn("record", F.explode_outer("records")).select(
        "dataset",
        *(_field_at(F.col(f"{role}_index")).alias(role) for role in ("text", "label")),
        F.col("record").isNotNull().alias("is_record"),
    )


def cells(validated_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record and header column.

    A file without records still produces one row per column, with ``is_record`` set to false, so
    that header-only datasets can be profiled.
    """
    rows = accepted(validated_df).select(
        "dataset", "header", F.explode_outer("records").alias("record")
    )
    cells_df = rows.select(
        "*", F.posexplode("header").alias("column_index", "column_name")
    )
    return cells_df.select(
        "dataset",
        "column_index",
        "column_name",
        F.col("record").isNotNull().alias("is_record"),
        _field_at(F.col("column_index")).alias("value"),
    )


def column_types(validated_df: DataFrame) -> DataFrame:
    """Infer the type that fits all values and count missing values, per dataset and column."""
    n_rows = F.count_if("is_record")
    return (
        cells(validated_df)
        .groupBy("dataset", "column_index", "column_name")
        .agg(
            infer_column_type(F.col("value")).alias("column_type"),
            n_rows.alias("n_rows"),
            (n_rows - F.count("value")).alias("n_missing"),
        )
    )


def extract_typed_records(validated_df: DataFrame) -> DataFrame:
    """Return the records of a single dataset, cast to the inferred :func:`column_types`."""
    columns = sorted(column_types(validated_df).collect())
    if len({column.dataset for column in columns}) != 1:
        raise UnusableDataError("need sound CSV files of exactly one dataset")
    string_df = records(validated_df, [column.column_name for column in columns])
    dtypes = zip(string_df.columns, (column.column_type for column in columns))
    return string_df.select(
        *(named(name).cast(sql_type).alias(name) for name, sql_type in dtypes)
    )


def label_mappings(validated_df: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the normalized ``label`` and row count for each dataset and ``raw_label``.

    See :func:`extract_labelled_records` for ``roles``. ``mapped`` indicates whether all of the
    dataset's labels belong to one known label pair and are therefore encoded as 1 and 0.
    """
    pairs = (
        extract_labelled_records(validated_df, roles)
        .dropna()
        .withColumnRenamed("label", "raw_label")
    )
    counts = materialize(
        pairs.groupBy("dataset", "raw_label").agg(F.count("*").alias("n_rows"))
    )
    lower_label = F.lower("raw_label")
    mapping_flags = counts.groupBy("dataset").agg(
        is_single_label_pair(lower_label).alias("mapped")
    )
    label = F.when(F.col("mapped"), encode_paired_label(lower_label)).otherwise(
        lower_label
    )
    joined_df = join_lookup(counts, mapping_flags, ["dataset"])
    return joined_df.select(
        "dataset", "raw_label", label.alias("label"), "mapped", "n_rows"
    )


def _field_at(index: Column) -> Column:
    return field_value(F.get("record", index))
