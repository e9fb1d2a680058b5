"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError

PERIODS = ("day", "week", "month", "quarter", "year")


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    Catalyst inlines columns during predicate pushdown. Inside an array lambda, this would
    re-evaluate the whole expression for every element, which is quadratic on long texts.
    """
    return F.transform(F.array(value), func)[0]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def timestamp_literal(dt: date) -> Column:
    """Convert a date or datetime to a timestamp literal independent of the session time zone."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def period_start(timestamp: Column | str, period: str = "week") -> Column:
    """Truncate a timestamp to the first day of its period, aliased as ``<period>_start``.

    Weeks start on Monday.
    """
    if period not in PERIODS:
        raise InvalidSettingsError(
            f"period must be one of {', '.join(PERIODS)}, not '{period}'"
        )
    day = F.to_date(timestamp)
    return (day if period == "day" else F.trunc(day, period)).alias(f"{period}_start")
