"""Readers for the corpus tables, stored in a single folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.sources.warehouse import Warehouse


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return rebalance_skewed_scan(Warehouse(spark, folder).table("documents"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark table: ``item_id`` and ``text``."""
    return Warehouse(spark, folder).table("benchmark")


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given 0/1 column, aliased as ``label``, from the labels table."""
    return (
        Warehouse(spark, folder)
        .table("labels")
        .select("doc_id", F.col(column).alias("label"))
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def rebalance_skewed_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores only if its rows are concentrated in a few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) > parallelism / 2:
        return df
    nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(parallelism) if nonempty_partitions <= parallelism / 2 else df
