"""Storage layout for upserted tables: Parquet directories range-partitioned on the first key.

An upsert adds a directory to each range it touches. A range with too many directories or rows is
compacted independently and split if necessary, so the cost of an upsert scales with the batch size
rather than the table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from staysift.frames import materialize, named
from staysift.operators.joins import broadcast_if_small
from staysift.operators.ordering import (
    MAX_RANGES,
    RANGE,
    midpoint_quantiles,
    with_bucket_index,
)

# Target rows per range. A range is split once it has more than twice this many rows.
RANGE_ROWS = 5_000_000
MAX_CHANGE_SETS = 16

# (lower bound, number of rows written, partition directories relative to the table path)
Range = tuple[float, int, Sequence[str]]


@dataclass(frozen=True)
class KeyRangeTable:
    """Snapshot of the table at ``path`` after ``writes`` upserts, with the latest row per key."""

    spark: SparkSession
    path: str
    schema: dict
    keys: Sequence[str]
    writes: int = 0
    ranges: Sequence[Range] = ((-math.inf, 0, ()),)

    def folders(self) -> set[str]:
        """Return the write directories that this snapshot still references."""
        return {
            f"{self.path}/{part.split('/')[0]}"
            for *_, parts in self.ranges
            for part in parts
        }

    def read(self, only: DataFrame | None) -> DataFrame:
        scan_ranges = self.ranges
        if only is not None:
            only = materialize(only)
            if len(scan_ranges) > 1 and self.keys[0] in only.columns:
                scan_ranges = [
                    scan_ranges[index]
                    for index in self._sizes(self._placed(only, scan_ranges))
                ]
        rows = self._scan(scan_ranges)
        if only is not None:
            matched_rows = rows.join(
                broadcast_if_small(only), only.columns, "left_semi"
            )
            rows = matched_rows.select(rows.columns)
        needs_dedup = any(len(parts) > 1 for *_, parts in scan_ranges)
        return (self._newest(rows) if needs_dedup else rows).drop("_write")

    def add(self, rows: DataFrame, folder: str, range_rows: int) -> dict:
        """Write the rows to a new directory and return the updated ``writes`` and ``ranges``."""
        rows, ranges = materialize(rows).withColumn("_write", F.lit(self.writes)), list(
            self.ranges
        )
        row_counts = self._sizes(self._placed(rows, ranges))
        to_compact = {
            index
            for index, row_count in row_counts.items()
            if ranges[index][1] + row_count > 2 * range_rows
            or len(ranges[index][2]) > MAX_CHANGE_SETS
        }
        if to_compact:
            rows = materialize(
                self._newest(
                    rows.unionByName(self._scan(ranges[i] for i in to_compact))
                )
            )
            ranges = [
                (r[0], 0, []) if i in to_compact else r for i, r in enumerate(ranges)
            ]
            new_bounds = self._cuts(self._placed(rows, ranges), range_rows) - {
                bound for bound, *_ in ranges
            }
            ranges = sorted(
                [*ranges, *((bound, 0, []) for bound in new_bounds)], key=lambda r: r[0]
            )
            row_counts = self._sizes(self._placed(rows, ranges))

        bucketed = self._placed(rows, ranges).drop("_position")
        bucketed.hint("rebalance", RANGE).write.partitionBy(RANGE).parquet(folder)
        for index, row_count in row_counts.items():
            lower_bound, stored_count, parts = ranges[index]
            part = f"{folder.rpartition('/')[2]}/{RANGE}={index}"
            ranges[index] = (lower_bound, stored_count + row_count, [*parts, part])
        return {"writes": self.writes + 1, "ranges": ranges}

    def _placed(self, rows: DataFrame, ranges: Sequence[Range]) -> DataFrame:
        """Add each row's range index. Integer keys are bucketed by value, other keys by hash."""
        key = named(self.keys[0])
        is_integral = isinstance(rows.schema[self.keys[0]].dataType, IntegralType)
        position = (F.zeroifnull(key) if is_integral else F.xxhash64(key)).cast(
            "double"
        )
        bounds = (bound for bound, *_ in ranges)
        return with_bucket_index(
            rows.withColumn("_position", position), "_position", bounds, RANGE
        )

    def _sizes(self, bucketed: DataFrame) -> dict[int, int]:
        return dict(bucketed.groupBy(RANGE).count().collect())

    def _cuts(self, bucketed: DataFrame, range_rows: int) -> set[float]:
        oversized = {
            index: n for index, n in self._sizes(bucketed).items() if n > 2 * range_rows
        }
        if not oversized:
            return set()
        num_splits = min(sum(oversized.values()) // range_rows, MAX_RANGES)
        quantiles = midpoint_quantiles(
            "_position", num_splits, accuracy=10 * num_splits
        )
        return set(
            bucketed.where(F.col(RANGE).isin(*oversized)).agg(quantiles).first()[0]
        )

    def _scan(self, ranges: Iterable[Range]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self.schema).add("_write", "integer")
        )
        return reader.parquet(
            *(f"{self.path}/{part}" for *_, parts in ranges for part in parts)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_write"))
        )
        return rows.withColumn("_age", row_num).where(F.col("_age") == 1).drop("_age")
