"""Running aggregates and row numbers that avoid processing a whole group in one task.

A standard window sends each group to a single task. Here each group is range-partitioned on its
ordering column, and each range is processed independently, offset by the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysift.frames import materialize
from staysift.session import get_parallelism

RANGE = "_range"
RANGES_PER_SLOT = 4
MAX_RANGES = 4_096

# Maximum input rows for the final task of a top-k, which receives k rows from each partition.
MAX_FINALISTS = 500_000


@dataclass(frozen=True)
class RunningAggregate:
    """A column to accumulate per group. ``combine`` must merge partial results, as sum does."""

    column: str
    keys: Sequence[str]
    combine: Callable[[str], Column] = F.sum

    @property
    def combined(self) -> Column:
        return self.combine(self.column)

    @property
    def so_far(self) -> str:
        return f"{self.column}_so_far"

    @property
    def overall(self) -> str:
        return f"{self.column}_overall"


def midpoint_quantiles(column: str, count: int, accuracy: int) -> Column:
    """Aggregate to the medians of ``count`` equal-frequency bins (rank error ``1 / accuracy``)."""
    percentiles_sql = ", ".join(f"{(i + 0.5) / count}D" for i in range(count))
    return F.percentile_approx(column, F.expr(f"array({percentiles_sql})"), accuracy)


def with_bucket_index(
    rows: DataFrame, column: str, splits: Iterable[float], output: str
) -> DataFrame:
    """Add a bucket index: the number of ``splits`` at or below the value. Nulls stay null."""
    inner_splits = sorted({split + 0.0 for split in splits if math.isfinite(split)})
    if not inner_splits:
        return rows.withColumn(output, F.when(F.col(column).isNotNull(), 0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_splits, math.inf], inputCol=column, outputCol=output
    )
    return bucketizer.transform(rows).withColumn(output, F.col(output).cast("int"))


def with_running_aggregates(
    rows: DataFrame, order_by: str, *aggregates: RunningAggregate
) -> DataFrame:
    """Add each aggregate's running value over ``order_by``, including ties, and its group total.

    ``order_by`` must be numeric. The input is scanned several times, so it should be materialised.
    Ties cannot be split across ranges, so pre-aggregate to about one row per group and value. The
    result keeps the ``RANGE`` column; a subsequent window partitioned by it needs no shuffle.
    """
    n_ranges = min(RANGES_PER_SLOT * get_parallelism(rows.sparkSession), MAX_RANGES)
    splits = rows.agg(
        midpoint_quantiles(order_by, n_ranges, accuracy=max(2 * n_ranges, 1_000))
    ).first()[0]
    bucketed = with_bucket_index(rows, order_by, splits or (), RANGE)

    aggregates_by_keys: dict[tuple[str, ...], list[RunningAggregate]] = {}
    for aggregate in aggregates:
        aggregates_by_keys.setdefault(tuple(aggregate.keys), []).append(aggregate)
    result = bucketed
    for keys, group in aggregates_by_keys.items():
        result = result.unionByName(
            _compute_range_offsets(bucketed, keys, group), allowMissingColumns=True
        )
    for keys, group in aggregates_by_keys.items():
        window = Window.partitionBy(*keys, RANGE).orderBy(F.asc_nulls_first(order_by))
        running_cols = {agg.so_far: agg.combined.over(window) for agg in group}
        overall_cols = {agg.overall: F.max(agg.overall).over(window) for agg in group}
        result = result.withColumns(running_cols | overall_cols)
    return result.where(F.col("_opening").isNull()).drop("_opening")


def _compute_range_offsets(
    bucketed: DataFrame, keys: Sequence[str], aggregates: Sequence[RunningAggregate]
) -> DataFrame:
    """Aggregate all preceding ranges into one offset row per group and range, which sorts first."""
    window = Window.partitionBy(*keys).orderBy(RANGE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*keys, RANGE)
        .agg(*(agg.combined.alias(agg.column) for agg in aggregates))
        .select(
            *keys,
            RANGE,
            *(
                agg.combined.over(preceding_window).alias(agg.column)
                for agg in aggregates
            ),
            *(agg.combined.over(full_window).alias(agg.overall) for agg in aggregates),
            F.lit(True).alias("_opening"),
        )
    )


def with_global_index(
    rows: DataFrame, order_by: Sequence[Column | str], output: str
) -> DataFrame:
    """Add a zero-based global row index in the given order, using a distributed sort."""
    sorted_df = materialize(
        rows.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    start_indices = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = {
        part: start - min_id
        for (part, min_id, _), start in zip(partition_stats, start_indices)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(part, 0)}L" for part in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output, F.expr(f"_id + array({offsets_sql})[_part]")
    ).drop("_part", "_id")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    output: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so only the top rows of a large group are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(output, rank).where(F.col(output) <= count)


def top_n_by_count(
    counts: DataFrame, count_col: str, key: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, sorted by descending ``count_col`` then ascending ``key``.

    With many shuffle partitions, a cutoff is first derived from a histogram of the counts. Only
    rows at or above it are kept, in a fixed number of partitions, which bounds the input to the
    final task.
    """
    max_partitions = max(MAX_FINALISTS // limit, 1)
    if (
        int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > max_partitions
    ):
        counts = materialize(counts)
        histogram = (
            counts.groupBy(count_col)
            .count()
            .orderBy(F.desc(count_col))
            .limit(limit)
            .collect()
        )
        cumulative = zip(histogram, accumulate(n_rows for _, n_rows in histogram))
        cutoff = next(
            (
                bucket[0]
                for bucket, running_total in cumulative
                if running_total >= limit
            ),
            0,
        )
        counts = counts.where(F.col(count_col) >= cutoff).repartition(max_partitions)
    return counts.orderBy(F.desc(count_col), key).limit(limit)
