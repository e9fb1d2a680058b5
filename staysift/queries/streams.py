"""Queries that run a streaming job over all available input and return its output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from staysift.queries.inputs import (
    LIVE_MODEL_NAME,
    split_baseline_and_current,
    load_live_model,
    unpack_main_deliveries,
)
from staysift.session import new_scratch_path
from staysift.sources.deliveries import small_file_settings
from staysift.sources.warehouse import Warehouse
from staysift.streaming import evaluation, ingest, scoring
from staysift.streaming.drift import DriftMonitor
from staysift.streaming.runner import await_queries, results

MAX_DELAY = timedelta(hours=48)


def score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score every incoming row, loading the model only once."""
    tables = Warehouse(spark, root)
    output_path = new_scratch_path(spark, "stream")
    await_queries(
        scoring.score_stream(
            tables.text_stream("review_feed"), root, output_path, LIVE_MODEL_NAME
        )
    )
    return spark.read.parquet(f"{output_path}/{scoring.VERDICTS}")


def stream_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Incrementally ingest the main dataset's CSV files and return the resulting corpus."""
    output_path = new_scratch_path(spark, "stream")
    input_path = unpack_main_deliveries(spark, root)
    with small_file_settings(spark):
        await_queries(ingest.ingest_deliveries(spark, input_path, output_path))
    return ingest.read_ingested_corpus(spark, output_path)


def stream_hotel_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Maintain running counts of flagged posts per hotel; an edit replaces the earlier verdict."""
    tables = Warehouse(spark, root)
    output_path = new_scratch_path(spark, "stream")
    await_queries(
        scoring.count_hotel_verdicts(
            tables.text_stream("review_feed"), root, output_path, LIVE_MODEL_NAME
        )
    )
    return scoring.read_hotel_verdicts(spark, output_path)


def stream_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Compute a running classification report across all screeners."""
    output_path = new_scratch_path(spark, "stream")
    await_queries(
        evaluation.stream_audit_report(
            Warehouse(spark, root).stream("review_audits"), output_path
        )
    )
    return results(spark, output_path).read()


def stream_evaluate_audits(spark: SparkSession, root: str) -> DataFrame:
    """Join each audit to live model predictions for its post's versions from the prior 14 days."""
    tables = Warehouse(spark, root)
    output_path = new_scratch_path(spark, "stream")
    audits = tables.stream("review_audits")
    feed = tables.text_stream("review_feed")
    await_queries(
        evaluation.join_audits_with_verdicts(
            audits, feed, root, output_path, LIVE_MODEL_NAME
        )
    )
    return results(spark, output_path).read()


def stream_psi_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Compute daily PSI for price, quarantining rows that arrive more than two days late."""
    baseline, stream = _load_baseline_and_stream(spark, root)
    monitor = DriftMonitor(new_scratch_path(spark, "stream"), period="day")
    on_time_rows, late_rows_query = monitor.set_aside_late(
        stream, "received_at", MAX_DELAY
    )
    await_queries(late_rows_query, monitor.numeric_psi(baseline, on_time_rows, "price"))
    return results(spark, monitor.output).read()


def stream_psi_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Compute weekly PSI for channel, market and verification, updating it as late rows arrive."""
    baseline, stream = _load_baseline_and_stream(spark, root)
    monitor = DriftMonitor(new_scratch_path(spark, "stream"))
    await_queries(
        monitor.categorical_psi(baseline, stream, ["channel", "market", "verified"])
    )
    return results(spark, monitor.output).read()


def stream_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compute weekly PSI for the live model's probabilities, with the holdout set as baseline."""
    tables = Warehouse(spark, root)
    monitor = DriftMonitor(new_scratch_path(spark, "stream"))
    holdout = tables.texts("holdout_reviews")
    feed = tables.text_stream("review_feed")
    await_queries(monitor.score_psi(holdout, feed, load_live_model(spark, root)))
    return results(spark, monitor.output).read()


def stream_ks_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimate weekly Kolmogorov-Smirnov statistics for price and typing time.

    The approximation keeps the streaming state small and is accurate to within 0.01.
    """
    baseline, stream = _load_baseline_and_stream(spark, root)
    monitor = DriftMonitor(new_scratch_path(spark, "stream"))
    await_queries(monitor.ks_statistic(baseline, stream, ["price", "typing_seconds"]))
    return results(spark, monitor.output).read()


def _load_baseline_and_stream(
    spark: SparkSession, root: str
) -> tuple[DataFrame, DataFrame]:
    tables = Warehouse(spark, root)
    baseline, _ = split_baseline_and_current(tables.table("review_feed"))
    _, stream = split_baseline_and_current(tables.stream("review_feed"))
    return baseline, stream
