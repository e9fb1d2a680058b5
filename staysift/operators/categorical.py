"""Category proportions and the population stability index (PSI) for categorical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize
from staysift.functions.bins import psi_term
from staysift.operators.joins import join_lookup
from staysift.operators.ordering import with_global_index
from staysift.operators.samples import Samples


def category_proportions(samples: Samples) -> DataFrame:
    """Return counts, ``baseline_share`` and ``current_share`` per comparison and ``value``.

    A proportion is null if its sample has no values. When current samples share a baseline, each
    reports only its own categories and omits those found only in the baseline.
    """
    counts = samples.counted()
    aligned_df = (
        _join_baseline(counts, _baseline_proportions(counts))
        if counts.by
        else _with_both_proportions(counts)
    )
    metric_cols = ["n_baseline", "n_current", "baseline_share", "current_share"]
    return aligned_df.where(F.col("value").isNotNull()).select(
        *counts.keys, "value", *metric_cols
    )


def categorical_psi(samples: Samples) -> DataFrame:
    """Return ``n_baseline``, ``n_current``, ``n_categories``, ``n_new`` and ``psi`` per comparison.

    Categories are never merged, regardless of cardinality. PSI is null if either sample has no
    values.
    """
    counts = samples.counted()
    if counts.by:
        baseline_df = _baseline_proportions(counts)
        return _psi_from_current_categories(
            counts, baseline_df, _join_baseline(counts, baseline_df)
        )
    return (
        _with_both_proportions(counts)
        .groupBy(*counts.on)
        .agg(
            F.sum("n_baseline").alias("n_baseline"),
            F.sum("n_current").alias("n_current"),
            F.count("value").alias("n_categories"),
            _count_new_categories(),
            F.sum(_category_psi_term()).alias("psi"),
        )
    )


def categorical_psi_with_top_category(samples: Samples) -> DataFrame:
    """Return :func:`categorical_psi` where defined, with its top contributor as ``top_category``.

    Ties are broken by ascending category value. Of the categories missing from the current sample,
    only the one with the largest PSI term can be the top contributor, so baseline categories are
    ranked by their PSI term when missing.
    """
    counts = samples.counted()
    sort_cols = [*counts.on, _missing_category_psi_term().desc(), "value"]
    baseline_df = with_global_index(_baseline_proportions(counts), sort_cols, "rank")
    aligned_df = materialize(_join_baseline(counts, baseline_df))
    present_df = aligned_df.where(F.col("n_current") > 0)
    key_cols = [*counts.keys, "value"]
    top_missing_df = _top_missing_category(counts, baseline_df, present_df).select(
        *key_cols, _missing_category_psi_term()
    )
    candidates_df = present_df.select(
        *key_cols, _category_psi_term().alias("term")
    ).union(top_missing_df)
    top_category = F.min(F.struct(-F.col("term"), "value"))["value"].alias(
        "top_category"
    )
    top_categories_df = (
        candidates_df.dropna(subset="term").groupBy(*counts.keys).agg(top_category)
    )
    return _psi_from_current_categories(counts, baseline_df, aligned_df).join(
        top_categories_df, counts.keys
    )


def _category_psi_term() -> Column:
    return psi_term(F.col("baseline_share"), F.col("current_share"))


def _missing_category_psi_term() -> Column:
    """Return the PSI contribution of a baseline category missing from the current sample."""
    return psi_term(F.col("baseline_share"), F.lit(0.0))


def _count_new_categories() -> Column:
    return F.count_if((F.col("n_baseline") == 0) & (F.col("n_current") > 0)).alias(
        "n_new"
    )


def _size(side: str) -> Column:
    return F.sum(f"n_{side}").alias(f"{side}_size")


def _with_proportion(df: DataFrame, side: str) -> DataFrame:
    proportion = F.try_divide(f"n_{side}", f"{side}_size")
    return (
        df.fillna(0, f"n_{side}")
        .withColumn(f"{side}_share", proportion)
        .drop(f"{side}_size")
    )


def _with_both_proportions(counts: Samples, df: DataFrame | None = None) -> DataFrame:
    """Add proportions to ``df``, which must have both counts and defaults to ``counts.rows``."""
    sizes_df = counts.summarize([_size("baseline")], [_size("current")])
    joined_df = join_lookup(counts.rows if df is None else df, sizes_df, counts.keys)
    return _with_proportion(_with_proportion(joined_df, "baseline"), "current")


def _baseline_proportions(counts: Samples) -> DataFrame:
    categories_df = counts.baseline.where(F.col("n_baseline") > 0)
    sizes_df = categories_df.groupBy(*counts.on).agg(_size("baseline"))
    return _with_proportion(join_lookup(categories_df, sizes_df, counts.on), "baseline")


def _join_baseline(counts: Samples, baseline_df: DataFrame) -> DataFrame:
    """Left-join each current sample's categories to the baseline and add both proportions."""
    return _with_both_proportions(
        counts, counts.current.join(baseline_df, [*counts.on, "value"], "left")
    )


def _psi_from_current_categories(
    counts: Samples, baseline_df: DataFrame, aligned_df: DataFrame
) -> DataFrame:
    """Sum the PSI terms of each current sample's categories, plus a total for missing categories.

    That total is the sum of the missing-category terms over the entire baseline, minus those of the
    categories that are present. The cost therefore scales with the size of the current samples,
    rather than with the number of samples times the baseline size.
    """
    current_totals_df = aligned_df.groupBy(*counts.keys).agg(
        F.sum("n_current").alias("n_current"),
        F.count_if(F.col("n_baseline") > 0).alias("n_listed"),
        _count_new_categories(),
        F.sum(_category_psi_term()).alias("listed_terms"),
        F.sum(_missing_category_psi_term()).alias("listed_if_vanished"),
    )
    baseline_totals_df = baseline_df.groupBy(*counts.on).agg(
        F.sum("n_baseline").alias("n_baseline"),
        F.count("*").alias("n_known"),
        F.sum(_missing_category_psi_term()).alias("all_if_vanished"),
    )
    residual_psi = F.greatest(
        F.col("all_if_vanished") - F.col("listed_if_vanished"), F.lit(0.0)
    )
    missing_psi = F.when(F.col("n_listed") < F.col("n_known"), residual_psi).otherwise(
        0.0
    )
    return (
        current_totals_df.join(baseline_totals_df, list(counts.on), "left")
        .fillna(0, ["n_baseline", "n_known"])
        .select(
            *counts.keys,
            "n_baseline",
            "n_current",
            (F.col("n_known") + F.col("n_new")).alias("n_categories"),
            "n_new",
            (F.col("listed_terms") + missing_psi).alias("psi"),
        )
    )


def _top_missing_category(
    counts: Samples, baseline_df: DataFrame, present_df: DataFrame
) -> DataFrame:
    """Return the lowest-``rank`` baseline category missing from each comparison's current sample.

    That category is ranked either first in the baseline or directly after one that is present.
    """
    baseline_keys = list(counts.on)
    keys = counts.keys
    min_rank = F.min("rank").alias("rank")
    first_ranks_df = (
        present_df.select(keys)
        .distinct()
        .join(baseline_df.groupBy(baseline_keys).agg(min_rank), baseline_keys)
    )
    present_ranks_df = present_df.where(F.col("rank").isNotNull()).select(*keys, "rank")
    candidates_df = first_ranks_df.unionByName(
        present_ranks_df.withColumn("rank", F.col("rank") + 1)
    )
    missing_ranks_df = candidates_df.join(
        present_ranks_df, [*keys, "rank"], "left_anti"
    )
    return (
        missing_ranks_df.groupBy(keys)
        .agg(min_rank)
        .join(baseline_df, [*baseline_keys, "rank"])
    )
