"""Start streaming queries with their checkpoint, trigger and state store settings."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staysift.session import session_defaults, get_parallelism
from staysift.sources.stored import StoredTable

_settings_lock = threading.Lock()


def write_parquet_stream(
    stream_df: DataFrame, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append the stream to the Parquet table ``<output>/<name>`` with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{output}/{name}")
    return _start(
        stream_df.sparkSession, writer, f"{output}/checkpoints/{name}", interval
    )


def to_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a tag that identifies it.

    Spark retries an interrupted batch on restart. :class:`StoredTable` skips a write with the same
    tag as the previous one, so forwarding the tag makes the batch's writes idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
    )
    return _start(
        stream_df.sparkSession, writer, f"{output}/checkpoints/batches", interval
    )


def results(spark: SparkSession, output: str, keys: Sequence[str] = ()) -> StoredTable:
    """Return the results table under a job's output directory."""
    return StoredTable(spark, f"{output}/results", keys)


def get_or_create_snapshot(
    spark: SparkSession, location: str, build_snapshot: Callable[[], DataFrame]
) -> DataFrame:
    """Read a snapshot, building it only on the first run so that it is stable across restarts."""
    table = StoredTable(spark, location)
    if not table.latest():
        table.replace(build_snapshot())
    return table.read()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, stops once it has caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _settings_lock, session_defaults(spark, _state_store_defaults(spark)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def _state_store_defaults(spark: SparkSession) -> dict[str, str | int]:
    """Return the state store settings that a query copies from the session at startup.

    Late rows are never dropped, so state can outgrow the heap and is stored in RocksDB.
    """
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": get_parallelism(spark),
    }
