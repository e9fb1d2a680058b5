"""Monitor a stream for drift from a fixed baseline.

Each job's state consists of counts per period and bin, category or quantile bucket. A late row
updates its event-time period, so results do not depend on arrival order. Each job upserts one row
per ``<period>_start`` (and per column, for multi-column jobs) into ``<output>/results``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staysift.frames import materialize, named
from staysift.functions.basics import finite, period_start
from staysift.functions.bins import bin_counts, assign_bin, literal_edges
from staysift.functions.text import has_content
from staysift.model import Model
from staysift.operators.categorical import categorical_psi
from staysift.operators.ordering import midpoint_quantiles, with_bucket_index
from staysift.operators.psi import DEFAULT_BINS, compare_histograms, build_histograms
from staysift.operators.samples import (
    Samples,
    categories,
    numbers,
    build_numeric_samples,
)
from staysift.operators.scoring import DISPLAY_DECIMALS, predict_binary
from staysift.sources.stored import StoredTable
from staysift.streaming.runner import (
    get_or_create_snapshot,
    results,
    to_batches,
    write_parquet_stream,
)

LATE_ROWS = "late_rows"


@dataclass(frozen=True)
class DriftMonitor:
    """A drift job's output directory, event-time column, period and trigger interval."""

    output: str
    time_column: str = "submitted_at"
    period: str = "week"
    interval: str | None = None

    @property
    def key(self) -> str:
        return f"{self.period}_start"

    def set_aside_late(
        self, stream_df: DataFrame, arrival_column: str, max_delay: timedelta
    ) -> tuple[DataFrame, StreamingQuery]:
        """Return the on-time rows and a query that appends the late ones to ``late_rows``.

        Lateness uses each row's timestamps. A watermark would make it depend on batch boundaries.
        """
        is_late = named(arrival_column) > named(self.time_column) + max_delay
        late_query = write_parquet_stream(
            stream_df.where(is_late), self.output, LATE_ROWS, self.interval
        )
        return stream_df.where(~is_late.eqNullSafe(True)), late_query

    def numeric_psi(
        self,
        baseline_df: DataFrame,
        stream_df: DataFrame,
        column: str,
        extra_aggs: Sequence[Column] = (),
    ) -> StreamingQuery:
        """Compute ``n_current``, ``extra_aggs``, ``n_out_of_range`` and ``psi`` per period."""
        spark = stream_df.sparkSession

        def build_baseline_histogram() -> DataFrame:
            samples = build_numeric_samples(
                baseline_df, baseline_df.limit(0), [column]
            ).counted()
            return build_histograms(samples).select("edges", "baseline_counts").dropna()

        histogram = get_or_create_snapshot(
            spark, f"{self.output}/baseline", build_baseline_histogram
        ).first()
        edges = (
            literal_edges(histogram.edges)
            if histogram
            else F.lit(None).cast("array<double>")
        )
        baseline_counts = F.lit(
            histogram.baseline_counts if histogram else [0] * DEFAULT_BINS
        )
        period_metrics_df = (
            self._with_period(stream_df)
            .withColumns({"value": finite(named(column)), "edges": edges})
            .dropna(subset="value")
            .withColumn("bin", assign_bin("value", "edges", DEFAULT_BINS))
            .groupBy(self.key)
            .agg(
                F.count("*").alias("n_current"),
                *extra_aggs,
                bin_counts("bin", DEFAULT_BINS).alias("counts"),
            )
            .select("*", *compare_histograms(baseline_counts, F.col("counts")))
            .drop("counts")
        )
        results_table = results(spark, self.output, [self.key])

        def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
            results_table.upsert(materialize(batch_df), batch_tag)

        return to_batches(period_metrics_df, process_batch, self.output, self.interval)

    def score_psi(
        self, baseline_df: DataFrame, stream_df: DataFrame, model: Model
    ) -> StreamingQuery:
        """Run :meth:`numeric_psi` on probabilities rounded for display, adding ``flagged_share``.

        Blank texts are filtered out of the stream, as in scoring, but are included in the baseline.
        """
        rounded_probability = F.bround("p_deceptive", DISPLAY_DECIMALS)
        input_dfs = baseline_df, stream_df.where(
            has_content("text") & named(self.time_column).isNotNull()
        )
        scored_baseline_df, scored_stream_df = (
            predict_binary(df, model).withColumn("p_deceptive", rounded_probability)
            for df in input_dfs
        )
        flagged_share = F.avg("prediction").alias("flagged_share")
        return self.numeric_psi(
            scored_baseline_df, scored_stream_df, "p_deceptive", [flagged_share]
        )

    def categorical_psi(
        self, baseline_df: DataFrame, stream_df: DataFrame, columns: Sequence[str]
    ) -> StreamingQuery:
        """Compute ``n_current``, ``n_new`` and ``psi`` for each period and column with data."""

        def compute_psi(samples: Samples) -> DataFrame:
            return categorical_psi(samples).select(
                *samples.keys, "n_current", "n_new", "psi"
            )

        values_df = categories(self._with_period(stream_df), columns, [self.key])
        return self._compare_counts(
            categories(baseline_df, columns), values_df, compute_psi
        )

    def ks_statistic(
        self,
        baseline_df: DataFrame,
        stream_df: DataFrame,
        columns: Sequence[str],
        max_error: float = 0.01,
    ) -> StreamingQuery:
        """Compute ``n_current`` and ``ks_statistic`` for each period and column with data.

        The statistic is accurate to within ``max_error``. Values are counted at and between
        baseline quantiles, so the empirical CDFs are exact at every quantile, and the baseline CDF
        changes by less than ``max_error`` between adjacent quantiles.
        """
        n_quantiles = math.ceil(2 / max_error)

        def compute_baseline_quantiles() -> DataFrame:
            points = midpoint_quantiles(
                "value", n_quantiles, accuracy=10 * n_quantiles
            ).alias("points")
            return (
                numbers(baseline_df, columns)
                .groupBy("column_name")
                .agg(points)
                .dropna()
            )

        quantiles_df = get_or_create_snapshot(
            stream_df.sparkSession,
            f"{self.output}/quantiles",
            compute_baseline_quantiles,
        )
        quantiles = dict(quantiles_df.collect())

        def bucketize(df: DataFrame, *passthrough_columns: str) -> DataFrame:
            for name in columns:
                points = quantiles.get(name, [])
                boundaries = [
                    *points,
                    *(math.nextafter(point, math.inf) for point in points),
                ]
                df = df.withColumn("_value", finite(named(name)))
                bucketed_df = with_bucket_index(df, "_value", boundaries, "_interval")
                df = bucketed_df.withColumn(name, F.col("_interval")).drop(
                    "_value", "_interval"
                )
            return numbers(df, columns, passthrough_columns)

        def compute_ks(samples: Samples) -> DataFrame:
            return ks_statistic(samples).drop("n_baseline")

        values_df = bucketize(self._with_period(stream_df), self.key)
        return self._compare_counts(bucketize(baseline_df), values_df, compute_ks)

    def _with_period(self, stream_df: DataFrame) -> DataFrame:
        start = period_start(named(self.time_column), self.period)
        return stream_df.withColumn(self.key, start).dropna(subset=self.key)

    def _compare_counts(
        self,
        baseline_df: DataFrame,
        values_df: DataFrame,
        compute_metric: Callable[[Samples], DataFrame],
    ) -> StreamingQuery:
        """Maintain value counts and recompute the metric for periods and columns that changed."""
        spark = values_df.sparkSession
        sample_keys = [self.key, "column_name"]
        baseline_counts_df = get_or_create_snapshot(
            spark,
            f"{self.output}/baseline",
            lambda: _count_values(baseline_df, "n_baseline"),
        )
        counts_table = StoredTable(
            spark, f"{self.output}/counts", [*sample_keys, "value"]
        )
        results_table = results(spark, self.output, sample_keys)

        def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
            changed_df = materialize(batch_df)
            counts_table.upsert(changed_df, batch_tag)
            current_counts_df = counts_table.read(
                only=changed_df.select(sample_keys).distinct()
            )
            combined_df = baseline_counts_df.unionByName(
                current_counts_df, allowMissingColumns=True
            )
            samples = Samples(
                combined_df, ("column_name",), (self.key,), is_counted=True
            )
            results_table.upsert(compute_metric(samples), batch_tag)

        return to_batches(
            _count_values(values_df, "n_current"),
            process_batch,
            self.output,
            self.interval,
        )


def _count_values(values_df: DataFrame, count_column: str) -> DataFrame:
    return (
        values_df.dropna(subset="value")
        .groupBy(values_df.columns)
        .agg(F.count("*").alias(count_column))
    )
