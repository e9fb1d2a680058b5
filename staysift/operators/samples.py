"""Baseline and current samples for distribution comparisons, stored in one long-format table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize, named
from staysift.functions.basics import finite, timestamp_literal


@dataclass(frozen=True)
class Samples:
    """Rows of key columns, a ``value`` and its frequencies ``n_baseline`` and ``n_current``.

    Each combination of the ``on`` keys has its own baseline. The ``by`` keys, such as a week,
    identify the current samples that share it; the baseline is never duplicated for them. A count
    is null on rows that do not belong to that side. Null values are kept with a count of 0, so that
    a sample without values still appears in results. Keys must not be null.
    """

    rows: DataFrame
    on: tuple[str, ...]
    by: tuple[str, ...] = ()
    is_counted: bool = False

    @classmethod
    def of(
        cls,
        baseline: DataFrame,
        current: DataFrame,
        on: Sequence[str],
        by: Sequence[str] = (),
    ) -> Samples:
        """Union two DataFrames that have the key columns and a ``value`` column."""
        value_count = F.col("value").isNotNull().cast("bigint")
        rows = baseline.select(
            *on, "value", value_count.alias("n_baseline")
        ).unionByName(
            current.select(*on, *by, "value", value_count.alias("n_current")),
            allowMissingColumns=True,
        )
        return cls(rows, tuple(on), tuple(by))

    @property
    def keys(self) -> list[str]:
        return [*self.by, *self.on]

    @property
    def baseline(self) -> DataFrame:
        return self.rows.where(F.col("n_baseline").isNotNull()).drop(
            "n_current", *self.by
        )

    @property
    def current(self) -> DataFrame:
        return self.rows.where(F.col("n_current").isNotNull()).drop("n_baseline")

    def counted(self) -> Samples:
        """Aggregate to one row per key and distinct value, and materialise the result."""
        if self.is_counted:
            return self
        sums = (
            F.sum(count_col).alias(count_col)
            for count_col in ("n_baseline", "n_current")
        )
        rows = materialize(self.rows.groupBy(*self.keys, "value").agg(*sums))
        return replace(self, rows=rows, is_counted=True)

    def where(self, condition: Column) -> Samples:
        return replace(self, rows=self.rows.where(condition))

    def summarize(
        self, baseline_aggs: Sequence[Column], current_aggs: Sequence[Column]
    ) -> DataFrame:
        """Aggregate to one row per comparison. Each aggregate must use its side's count column."""
        if not self.by:
            return self.rows.groupBy(*self.on).agg(*baseline_aggs, *current_aggs)
        current_stats = self.current.groupBy(*self.keys).agg(*current_aggs)
        baseline_stats = self.baseline.groupBy(*self.on).agg(*baseline_aggs)
        return current_stats.join(baseline_stats, list(self.on), "left")


def split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff and rows at or after it, dropping null timestamps."""
    return df.where(named(time_col) < timestamp_literal(cutoff)), df.where(
        named(time_col) >= timestamp_literal(cutoff)
    )


def numbers(
    table: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and a double ``value``. Non-finite values become null."""
    return _unpivot(table, columns, keep, finite)


def categories(
    table: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and a string ``value``."""
    return _unpivot(table, columns, keep, lambda value: value.cast("string"))


def build_numeric_samples(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    on: Sequence[str] = (),
    by: Sequence[str] = (),
) -> Samples:
    """Build samples by unpivoting with :func:`numbers`, adding ``column_name`` as a key."""
    return _build_samples(numbers, baseline, current, columns, on, by)


def build_categorical_samples(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    on: Sequence[str] = (),
    by: Sequence[str] = (),
) -> Samples:
    """Build samples by unpivoting with :func:`categories`, adding ``column_name`` as a key."""
    return _build_samples(categories, baseline, current, columns, on, by)


def add_null_placeholders(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null-valued row per column, so that it is reported even if the input is empty."""
    names = F.explode(F.lit(list(columns))).alias("column_name")
    placeholders = values.sparkSession.range(1, numPartitions=1).select(names)
    return values.unionByName(placeholders, allowMissingColumns=True)


def _build_samples(
    unpivot: Callable[..., DataFrame],
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    on: Sequence[str],
    by: Sequence[str],
) -> Samples:
    baseline_values = unpivot(baseline, columns, on)
    current_values = unpivot(current, columns, [*on, *by])
    if not on and not by:
        current_values = add_null_placeholders(current_values, columns)
    return Samples.of(baseline_values, current_values, [*on, "column_name"], by)


def _unpivot(
    table: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    convert: Callable[[Column], Column],
) -> DataFrame:
    structs = (
        F.struct(F.lit(name).alias("column_name"), convert(named(name)).alias("value"))
        for name in columns
    )
    return table.select(*keep, F.inline(F.array(*structs)))
