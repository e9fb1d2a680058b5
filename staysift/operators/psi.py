"""Population stability index (PSI) for numeric values, with bins derived from the baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError
from staysift.functions import bins as binning
from staysift.operators.joins import join_lookup
from staysift.operators.samples import Samples

# Either the number of equal-width bins over the baseline's range, or explicit bin edges.
Bins = int | Sequence[float]

DEFAULT_BINS = 10


def build_histograms(samples: Samples, bins: Bins = DEFAULT_BINS) -> DataFrame:
    """Return ``edges``, ``baseline_counts``, ``current_counts`` and sample sizes per comparison.

    The sizes ``n_baseline`` and ``n_current`` include out-of-range values. Equal-width edges are
    null if the baseline has no values.
    """
    if isinstance(bins, int):
        n_bins = bins
        if n_bins < 1:
            raise InvalidSettingsError(f"need at least one bin, not {bins}")
        edges = binning.equal_width_edges(F.col("low"), F.col("high"), n_bins)
        edges = F.when(F.col("low").isNotNull(), edges)
        ranges = samples.baseline.groupBy(*samples.on).agg(*_min_max_aggregates())
        lookup = ranges.select(*samples.on, edges.alias("edges"))
        rows = join_lookup(samples.rows, lookup, samples.on, "left")
    else:
        n_bins = len(bins) - 1
        if n_bins < 1 or not all(low <= high for low, high in pairwise(bins)):
            raise InvalidSettingsError(
                f"need at least two edges in ascending order, not {list(bins)}"
            )
        edges = binning.literal_edges(bins)
        rows = samples.rows.withColumn("edges", edges)

    def build_count_aggs(side: str) -> list[Column]:
        counts = binning.bin_counts("bin", n_bins, f"n_{side}")
        return [F.sum(f"n_{side}").alias(f"n_{side}"), counts.alias(f"{side}_counts")]

    binned = replace(
        samples,
        rows=rows.withColumn("bin", binning.assign_bin("value", "edges", n_bins)),
    )
    histograms = binned.summarize(
        [*build_count_aggs("baseline"), *_min_max_aggregates()],
        build_count_aggs("current"),
    )
    zero_counts = F.array_repeat(F.lit(0).cast("bigint"), n_bins)
    return histograms.fillna(0, ["n_baseline", "n_current"]).select(
        *samples.keys,
        "n_baseline",
        "n_current",
        edges.alias("edges"),
        F.coalesce("baseline_counts", zero_counts).alias("baseline_counts"),
        F.coalesce("current_counts", zero_counts).alias("current_counts"),
    )


def build_histogram_rows(samples: Samples, bins: Bins = DEFAULT_BINS) -> DataFrame:
    """Return one row per comparison and ``bin`` with edges, counts, ``psi_term`` and ``psi``."""
    terms = binning.psi_terms("baseline_counts", "current_counts")
    histograms = build_histograms(samples, bins).where(F.col("edges").isNotNull())
    return (
        histograms.withColumn("terms", terms)
        .select("*", F.posexplode("terms").alias("bin", "psi_term"))
        .select(
            *samples.keys,
            "bin",
            F.get("edges", "bin").alias("lower_edge"),
            F.get("edges", F.col("bin") + 1).alias("upper_edge"),
            F.get("baseline_counts", "bin").alias("n_baseline"),
            F.get("current_counts", "bin").alias("n_current"),
            "psi_term",
            binning.array_sum("terms", "double").alias("psi"),
        )
    )


def numeric_psi(samples: Samples, bins: Bins = DEFAULT_BINS) -> DataFrame:
    """Compute ``n_baseline``, ``n_current``, ``n_out_of_range`` and ``psi`` per comparison.

    Current values outside the bins are excluded from the PSI, so a large ``n_out_of_range`` itself
    indicates drift. The PSI is null if either sample has no in-range values.
    """
    metrics = compare_histograms(F.col("baseline_counts"), F.col("current_counts"))
    return build_histograms(samples, bins).select(
        *samples.keys, "n_baseline", "n_current", *metrics
    )


def compare_histograms(baseline_counts: Column, current_counts: Column) -> list[Column]:
    """Return the ``n_out_of_range`` and ``psi`` columns. Requires an ``n_current`` column."""
    return [
        (F.col("n_current") - binning.array_sum(current_counts)).alias(
            "n_out_of_range"
        ),
        binning.psi(baseline_counts, current_counts).alias("psi"),
    ]


def _min_max_aggregates() -> list[Column]:
    baseline_value = F.when(F.col("n_baseline") > 0, F.col("value"))
    return [F.min(baseline_value).alias("low"), F.max(baseline_value).alias("high")]
