"""Profiling columns, and finding which hold the text and the label.

A profile takes one scan. Per column, every task hands on a count per length and a small sketch of
the distinct values, so the shuffle does not grow with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import named

# Lower-case column names recognized for each role.
TEXT_COLUMN_NAMES = ("text", "review", "content", "opinion")
LABEL_COLUMN_NAMES = ("label", "class", "target", "deceptive", "truthful")

MAX_LABEL_VALUES = 5
# Missing values are assigned the length of their usual string representation, "nan".
MISSING_VALUE_LENGTH = 3

_COLUMN_KEYS = ["column_index", "column_name"]


class ColumnRoles(NamedTuple):
    """The names of a table's text and label columns."""

    text: str
    label: str


def infer_roles_by_profile(df: DataFrame) -> ColumnRoles:
    """Infer roles by column name, falling back to the column profile.

    The fallback uses the column with the highest median length as the text and the first
    low-cardinality column as the label.
    """
    text, label = _match_roles_by_name(df.columns)
    if text is None or label is None:
        profile = profile_table(df).collect()
        text = text or next((row.column_name for row in profile if row.is_text), None)
        label = label or next(
            (row.column_name for row in profile if row.is_label), None
        )
    return _validate_roles(text, label)


def infer_roles_by_position(df: DataFrame) -> ColumnRoles:
    """Infer roles by name, falling back to the first column as text and the second as label."""
    text, label = _match_roles_by_name(df.columns)
    first, second, *_ = *df.columns, None, None
    return _validate_roles(text or first, label or second)


def profile_table(df: DataFrame) -> DataFrame:
    """Return ``median_length``, ``few_values``, ``is_text`` and ``is_label``, one row per column.

    ``few_values`` is the distinct count, or null if it exceeds ``MAX_LABEL_VALUES``.
    """
    return _profile_columns(
        df, lambda value: [F.median(_value_length(value)).alias("median_length")]
    )


def approx_profile_table(df: DataFrame) -> DataFrame:
    """Approximate :func:`profile_table` with fixed-size state, adding an estimated ``n_distinct``.

    The median has a rank error of at most 0.1%; the distinct count has a standard error of 0.8%.
    """

    def build_approx_metrics(value: Column) -> list[Column]:
        median = F.percentile_approx(_value_length(value), 0.5, 1_000)
        return [
            median.alias("median_length"),
            _approx_distinct_count(value, 14).alias("n_distinct"),
        ]

    return _profile_columns(df, build_approx_metrics)


def profile_datasets(cells: DataFrame) -> DataFrame:
    """Compute :func:`profile_table` per dataset from :func:`~staysift.operators.datasets.cells`."""
    value = F.col("value")
    weight = F.col("is_record").cast("bigint")
    median = F.percentile(_value_length(value), 0.5, weight).alias("median_length")
    return _with_roles(
        cells.groupBy("dataset", *_COLUMN_KEYS).agg(
            median, _low_cardinality_count(value)
        ),
        ["dataset"],
    )


def resolve_roles(profiles: DataFrame) -> DataFrame:
    """Resolve the roles and ``status`` of each profiled dataset under both ``fallback`` strategies.

    ``text`` and ``label`` are structs of the column's index and name.
    """
    index = F.col("column_index")
    name = F.lower("column_name")

    def find_first(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct(*_COLUMN_KEYS)))

    def build_roles(fallback: str, is_text: Column, is_label: Column) -> Column:
        return F.struct(
            F.lit(fallback).alias("fallback"),
            F.coalesce(
                find_first(name.isin(*TEXT_COLUMN_NAMES)), find_first(is_text)
            ).alias("text"),
            F.coalesce(
                find_first(name.isin(*LABEL_COLUMN_NAMES)), find_first(is_label)
            ).alias("label"),
        )

    choices = F.array(
        build_roles("profile", F.col("is_text"), F.col("is_label")),
        build_roles("position", index == 0, index == 1),
    )
    status = (
        F.when(F.col("label").isNull(), "no_label")
        .when(F.col("label") == F.col("text"), "same_column")
        .otherwise("ok")
    )
    roles_df = profiles.groupBy("dataset").agg(choices.alias("choices"))
    return roles_df.select("dataset", F.inline("choices")).withColumn("status", status)


def filter_usable_roles(roles_df: DataFrame) -> DataFrame:
    """Return ``text_index`` and ``label_index`` for datasets with valid profile-based roles."""
    valid_df = roles_df.where(
        (F.col("fallback") == "profile") & (F.col("status") == "ok")
    )
    indexes = (
        F.col(f"{role}.column_index").alias(f"{role}_index")
        for role in ColumnRoles._fields
    )
    return valid_df.select("dataset", *indexes)


def _match_roles_by_name(names: Sequence[str]) -> tuple[str | None, str | None]:
    text = next((name for name in names if name.lower() in TEXT_COLUMN_NAMES), None)
    return text, next(
        (name for name in names if name.lower() in LABEL_COLUMN_NAMES), None
    )


def _validate_roles(text: str | None, label: str | None) -> ColumnRoles:
    if label is None:
        raise UnusableDataError(
            f"found no label column; name it one of {', '.join(LABEL_COLUMN_NAMES)}"
        )
    if text == label:
        raise UnusableDataError(
            f"the column '{text}' would be both the text and the label"
        )
    return ColumnRoles(text, label)


def _profile_columns(
    df: DataFrame, build_metrics: Callable[[Column], list[Column]]
) -> DataFrame:
    def profile_column(index: int, name: str, sql_type: str) -> Column:
        value = named(name)
        if sql_type in ("double", "float"):
            value = F.when(~F.isnan(value), value)
        text = value.cast("string")
        key_fields = F.lit(index).alias("column_index"), F.lit(name).alias(
            "column_name"
        )
        return F.struct(*key_fields, *build_metrics(text), _low_cardinality_count(text))

    column_profiles = (
        profile_column(index, *column) for index, column in enumerate(df.dtypes)
    )
    aggregated_df = df.agg(F.array(*column_profiles).alias("columns"))
    return _with_roles(aggregated_df.select(F.inline("columns")), [])


def _value_length(value: Column) -> Column:
    return F.coalesce(F.length(value), F.lit(MISSING_VALUE_LENGTH))


def _approx_distinct_count(value: Column, bits: int) -> Column:
    """Count distinct hashes with a Theta sketch: exact up to ``2 ** bits``, estimated beyond."""
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, bits))


def _low_cardinality_count(value: Column) -> Column:
    n_distinct = _approx_distinct_count(value, 4)
    return (
        F.when(n_distinct <= MAX_LABEL_VALUES, n_distinct)
        .cast("int")
        .alias("few_values")
    )


def _with_roles(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_text`` and ``is_label``. Each window partition has one row per profiled column."""
    window = Window.partitionBy(*keys)
    index = F.col("column_index")
    text_index = F.max_by(index, F.struct("median_length", -index)).over(window)
    label_index = F.min(F.when(F.col("few_values").isNotNull(), index)).over(window)
    roles = {"is_text": index == text_index, "is_label": index.eqNullSafe(label_index)}
    return profile.withColumns(roles)
