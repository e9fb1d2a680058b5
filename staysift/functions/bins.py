"""Expressions for histograms and the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces zero proportions to avoid log(0).
PSI_EPSILON = 1e-8


def equal_width_edges(low: Column, high: Column, n_bins: int) -> Column:
    """Return ``n_bins + 1`` evenly spaced edges from ``low`` to ``high``.

    Equal bounds are padded to a range of width 1.
    """
    padding = F.when(low == high, 0.5).otherwise(0.0)
    first, last = low - padding, high + padding
    indices = F.sequence(F.lit(0), F.lit(n_bins - 1))
    return F.array_append(
        F.transform(indices, lambda i: first + i * ((last - first) / n_bins)), last
    )


def literal_edges(edges: Sequence[float]) -> Column:
    """Convert bin edges to a literal array of doubles."""
    return F.array(*(F.lit(float(edge)) for edge in edges))


def assign_bin(value_col: str, edges_col: str, n_bins: int) -> Column:
    """Return each value's bin index given a column of edges, or null if it is out of range.

    Bins include their lower edge; the last bin also includes its upper edge. Uses binary search
    over the edges, because dividing by the bin width misassigns values that lie on an edge.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high + 1) // 2
        left_sql = build_search_sql(low, mid - 1)
        right_sql = build_search_sql(mid, high)
        return f"if({value_col} < {edges_col}[{mid}], {left_sql}, {right_sql})"

    in_range = f"{value_col} >= {edges_col}[0] AND {value_col} <= {edges_col}[{n_bins}]"
    return F.expr(f"if({in_range}, {build_search_sql(0, n_bins - 1)}, NULL)")


def assign_proportion_bin(proportion: Column | str, n_bins: int) -> Column:
    """Assign a proportion to one of ``n_bins`` equal-width bins over [0, 1], treating null as 0."""
    return F.least(F.floor(F.zeroifnull(proportion) * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )


def bin_counts(bin_col: str, n_bins: int, weight: str = "1") -> Column:
    """Aggregate rows into an array of per-bin counts, or per-bin sums of ``weight`` if given."""
    sums_sql = ", ".join(
        f"sum(if({bin_col} = {i}, coalesce({weight}, 0), 0))" for i in range(n_bins)
    )
    return F.expr(f"array({sums_sql})")


def array_sum(values: Column | str, element_type: str = "bigint") -> Column:
    """Sum an array, returning null if any element is null."""
    return F.aggregate(values, F.lit(0).cast(element_type), lambda acc, x: acc + x)


def psi_term(baseline_proportion: Column, current_proportion: Column) -> Column:
    """Return the PSI contribution of one bin or category, or null if either proportion is null."""
    baseline = F.when(baseline_proportion == 0, PSI_EPSILON).otherwise(
        baseline_proportion
    )
    current = F.when(current_proportion == 0, PSI_EPSILON).otherwise(current_proportion)
    return (baseline - current) * F.log(baseline / current)


def psi_terms(baseline_counts: Column | str, current_counts: Column | str) -> Column:
    """Return an array of per-bin PSI contributions, all null if either histogram is empty."""
    n_baseline = array_sum(baseline_counts)
    n_current = array_sum(current_counts)
    return F.zip_with(
        baseline_counts,
        current_counts,
        lambda b, c: psi_term(F.try_divide(b, n_baseline), F.try_divide(c, n_current)),
    )


def psi(baseline_counts: Column | str, current_counts: Column | str) -> Column:
    """Return the PSI between two histograms with the same bins, or null if either is empty."""
    return array_sum(psi_terms(baseline_counts, current_counts), "double")
