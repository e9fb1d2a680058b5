"""DataFrame utilities shared across all layers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staysift.errors import SizeLimitExceededError
from staysift.session import get_shared_folder, get_parallelism

_materialized: WeakSet[DataFrame] = WeakSet()


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if a downstream filter references it.

    Catalyst inlines projected expressions during predicate pushdown, but not generator output.
    Filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode_outer(F.array(expr)))


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame once to shared storage so that it survives executor loss."""
    if rows not in _materialized:
        get_shared_folder(rows.sparkSession)
        # toDF assigns new expression IDs, avoiding ambiguity when joining back to the source.
        rows = rows.toDF(*rows.columns).checkpoint()
        _materialized.add(rows)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def leaves_slots_idle(scan_df: DataFrame) -> bool:
    """Return whether a possibly filtered scan would use at most half of the task slots.

    Partitions may be empty, e.g. for a Parquet file with few row groups. This only matters when
    there are few partitions, so rows per partition are counted only in that case.
    """
    n_slots = get_parallelism(scan_df.sparkSession)
    n_partitions = scan_df.rdd.getNumPartitions()
    if n_partitions <= n_slots / 2:
        return True
    if n_partitions > 2 * n_slots:
        return False
    partition_sizes = [
        size for _, size in scan_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return n_slots * max(partition_sizes, default=0) >= 2 * sum(partition_sizes)


def rebalance_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small or skewed scan across all task slots. Large inputs are not shuffled."""
    return (
        scan_df.repartition(get_parallelism(scan_df.sparkSession))
        if leaves_slots_idle(scan_df)
        else scan_df
    )


def collect_at_most(rows: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect all rows, raising ``SizeLimitExceededError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitExceededError(f"more than {limit:,} {what}")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
