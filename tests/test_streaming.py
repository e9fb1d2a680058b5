"""Test streaming queries with out-of-order input, mid-batch failures and restarts."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staysift.errors import MissingInputError
from staysift.queries import streams, streams_sql
from staysift.queries.inputs import (
    LIVE_MODEL_NAME,
    split_baseline_and_current,
    load_live_model,
)
from staysift.session import session_defaults
from staysift.sources.stored import StoredTable
from staysift.sources.warehouse import Warehouse
from staysift.streaming import evaluation, ingest, scoring
from staysift.streaming.drift import DriftMonitor
from staysift.streaming.runner import await_queries, results
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, stop_at_write


class FeedReplay:
    """Replay the review feed and audits as two deliveries, each a random half of the rows."""

    def __init__(self, spark, tables, folder):
        self.whole = Warehouse(spark, tables)
        self.landing = Warehouse(spark, str(folder / "landing"))
        self.output = str(folder / "output")

    def deliver(self, batch_index):
        for name in ("review_feed", "review_audits"):
            table = pq.read_table(self.whole.path(name))
            row_indices = np.random.default_rng(0).permutation(len(table))[
                batch_index::2
            ]
            folder = Path(self.landing.path(name))
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(table.take(row_indices), folder / ".unfinished")
            (folder / ".unfinished").rename(folder / f"{batch_index}.parquet")

    def run(self, start_queries, stop_at=None):
        """Run the queries after each delivery, simulating a failure and retry of the second batch."""
        self.deliver(0)
        await_queries(*start_queries())
        self.deliver(1)
        if stop_at:
            with stop_at_write(stop_at), pytest.raises(StreamingQueryException):
                await_queries(*start_queries())
        else:
            await_queries(*start_queries())
            remove_last_batch_commit(self.output)
        await_queries(*start_queries())

    def baseline_and_stream(self):
        baseline_df, _ = split_baseline_and_current(self.whole.table("review_feed"))
        return (
            baseline_df,
            split_baseline_and_current(self.landing.stream("review_feed"))[1],
        )

    def check(self, reference_sql, actual_df=None, tolerance=1e-9):
        actual_df = (
            results(self.whole.spark, self.output).read()
            if actual_df is None
            else actual_df
        )
        assert_same_rows(actual_df, run_sql(self.whole.root, reference_sql), tolerance)


def remove_last_batch_commit(output_path):
    """Simulate a crash after batch 1 is written but before it is committed to the checkpoint."""
    commits = list(Path(output_path).glob("checkpoints/*/commits/1"))
    assert commits
    for commit in commits:
        commit.unlink()
        commit.with_name(".1.crc").unlink(missing_ok=True)


@pytest.fixture
def replay(spark, small_tables, tmp_path):
    return FeedReplay(spark, small_tables, tmp_path)


def test_verdicts_are_appended_exactly_once(spark, replay):
    def start_queries():
        feed_df = replay.landing.stream("review_feed")
        return [
            scoring.score_stream(
                feed_df, replay.whole.root, replay.output, LIVE_MODEL_NAME
            )
        ]

    replay.run(start_queries)
    replay.check(
        streams_sql.SCORE_STREAM, spark.read.parquet(f"{replay.output}/verdicts")
    )


def test_missing_model_raises_before_stream_starts(replay):
    with pytest.raises(MissingInputError, match="no saved model"):
        scoring.score_stream(
            replay.whole.stream("review_feed"), replay.output, replay.output
        )


@pytest.mark.parametrize("stop_at", ["posts", None])
def test_edits_retract_earlier_verdicts(spark, replay, stop_at):
    def start_queries():
        feed_df = replay.landing.stream("review_feed")
        return [
            scoring.count_hotel_verdicts(
                feed_df, replay.whole.root, replay.output, LIVE_MODEL_NAME
            )
        ]

    replay.run(start_queries, stop_at)
    replay.check(
        streams_sql.STREAM_HOTEL_VERDICTS,
        scoring.read_hotel_verdicts(spark, replay.output),
    )


def test_redelivered_audits_are_deduplicated(replay):
    def start_queries():
        return [
            evaluation.stream_audit_report(
                replay.landing.stream("review_audits"), replay.output
            )
        ]

    replay.run(start_queries)
    replay.check(streams_sql.STREAM_CLASS_REPORT)


@pytest.mark.parametrize("stop_at", ["seen", None])
def test_audit_verdict_join_is_independent_of_arrival_order(
    spark, replay, monkeypatch, stop_at
):
    monkeypatch.setattr(evaluation, "SLOT_ROWS", 5)

    def start_queries():
        input_streams = map(replay.landing.stream, ("review_audits", "review_feed"))
        models_root = replay.whole.root
        return [
            evaluation.join_audits_with_verdicts(
                *input_streams, models_root, replay.output, LIVE_MODEL_NAME
            )
        ]

    replay.run(start_queries, stop_at)
    replay.check(streams_sql.STREAM_EVALUATE_AUDITS)
    state_table = StoredTable(spark, f"{replay.output}/seen")
    scanned_files = state_table.read(
        only=state_table.read().select("slot").orderBy("slot").limit(1)
    ).inputFiles()
    assert spark.read.parquet(*scanned_files).select("slot").distinct().count() == 1


def test_late_rows_go_to_side_output_and_baseline_survives_restart(spark, replay):
    monitor = DriftMonitor(replay.output, period="day")

    def start_queries():
        baseline_df, stream_df = replay.baseline_and_stream()
        if Path(replay.output, "baseline").exists():
            baseline_df = baseline_df.limit(1)
        on_time_df, late_rows_query = monitor.set_aside_late(
            stream_df, "received_at", timedelta(hours=48)
        )
        return [late_rows_query, monitor.numeric_psi(baseline_df, on_time_df, "price")]

    replay.run(start_queries)
    replay.check(streams_sql.STREAM_PSI_NUMERIC)
    late_rows_sql = """
        SELECT * FROM review_feed
        WHERE submitted_at >= '2025-02-03' AND received_at > submitted_at + INTERVAL 48 HOUR
    """
    replay.check(late_rows_sql, spark.read.parquet(f"{replay.output}/late_rows"))


def test_late_rows_update_weekly_categorical_psi(replay):
    monitor = DriftMonitor(replay.output)
    columns = ["channel", "market", "verified"]
    replay.run(
        lambda: [monitor.categorical_psi(*replay.baseline_and_stream(), columns)],
        "results",
    )
    replay.check(streams_sql.STREAM_PSI_CATEGORICAL)


def test_category_counts_can_be_joined_back_without_adaptive_execution(
    spark, small_tables
):
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_defaults(spark, spark_conf):
        actual_df = streams.stream_psi_categorical(spark, small_tables)
    assert_same_rows(
        actual_df, run_sql(small_tables, streams_sql.STREAM_PSI_CATEGORICAL)
    )


def test_score_drift_uses_test_split_as_baseline(spark, replay):
    monitor = DriftMonitor(replay.output)
    model = load_live_model(spark, replay.whole.root)
    holdout_df = replay.whole.table("holdout_reviews")
    replay.run(
        lambda: [
            monitor.score_psi(holdout_df, replay.landing.stream("review_feed"), model)
        ]
    )
    replay.check(streams_sql.STREAM_SCORE_DRIFT)


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    folder = tmp_path / "landing"
    output_path = str(tmp_path / "output")
    folder.mkdir()

    def run_ingestion():
        await_queries(
            ingest.ingest_deliveries(spark, str(folder), output_path, ["label", "text"])
        )

    # Synthetic CSV files: a valid file that is later redelivered, plus invalid files.
    valid_csv = 'label,text\nFake," padded "\nreal,NA\n'
    (folder / "1.csv").write_text(valid_csv)
    run_ingestion()
    (folder / "2.csv").write_text(valid_csv)
    (folder / "3.csv").touch()
    (folder / "odd [name].csv").write_text('label,text\nreal,"cut off')
    with stop_at_write("corpus"), pytest.raises(StreamingQueryException):
        run_ingestion()
    run_ingestion()
    (folder / "_4.csv").write_text(valid_csv)
    run_ingestion()
    corpus_df = ingest.read_ingested_corpus(spark, output_path)
    quarantine_table = StoredTable(spark, f"{output_path}/quarantine")
    assert collect_sorted_rows(corpus_df) == [
        (1, "padded", "Fake"),
        (2, "padded", "Fake"),
    ]
    rejected_files = collect_sorted_rows(
        quarantine_table.read().select("file_id", "reason")
    )
    assert rejected_files == [(None, "hidden_name"), (None, "open_quote"), (3, "empty")]


def test_backlog_is_not_relisted_for_every_batch(spark, tmp_path, monkeypatch):
    folder = tmp_path / "landing"
    output_path = str(tmp_path / "output")
    folder.mkdir()
    for file_id in range(5):
        (folder / f"{file_id}.csv").write_text("label,text\nreal,fine\n")
    (folder / "5.csv").touch()
    original_walk = ingest.files.walk
    listed_paths = []

    def spy_walk(spark, path):
        listed_paths.append(path)
        return original_walk(spark, path)

    monkeypatch.setattr(ingest.files, "walk", spy_walk)
    monkeypatch.setattr(ingest, "FILES_PER_BATCH", 2)
    monkeypatch.setattr("staysift.sources.deliveries.FILES_PER_BATCH", 2)
    await_queries(
        ingest.ingest_deliveries(spark, str(folder), output_path, ["label", "text"])
    )
    assert listed_paths.count(str(folder)) == 2
    assert collect_sorted_rows(ingest.read_ingested_corpus(spark, output_path)) == [
        (i, "fine", "real") for i in range(5)
    ]
    quarantine_df = StoredTable(spark, f"{output_path}/quarantine").read()
    assert collect_sorted_rows(quarantine_df.select("file_id", "reason")) == [
        (5, "empty")
    ]


def test_query_stays_active_with_trigger_interval(replay):
    replay.deliver(0)
    audits_df = replay.landing.stream("review_audits")
    query = evaluation.stream_audit_report(
        audits_df, replay.output, interval="1 second"
    )
    try:
        query.processAllAvailable()
        replay.deliver(1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    replay.check(streams_sql.STREAM_CLASS_REPORT)


def test_starting_stream_leaves_session_config_unchanged(spark, replay):
    original_conf = spark.conf.getAll
    await_queries(
        evaluation.stream_audit_report(
            replay.whole.stream("review_audits"), replay.output
        )
    )
    assert spark.conf.getAll == original_conf
