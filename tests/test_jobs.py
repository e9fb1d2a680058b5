import random
import time
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import create_local_dataframe
from staysift.plans import evaluation, monitoring, splits, staged, training
from staysift.plans.drift_retraining import DriftRetrainingJob
from staysift.plans.ingest import RawTable
from staysift.plans.scoring import VerdictTable
from staysift.session import run_concurrently
from staysift.settings import SplitSettings, TrainSettings
from staysift.sources.models import load_model, save_model
from staysift.sources.runs import RunLog
from staysift.sources.stored import StoredTable
from tests.support import (
    ARRIVALS_SCHEMA,
    AUDITS_SCHEMA,
    Stopped,
    collect_sorted_rows,
    stop_at_write,
    make_toy_model,
)


def create_separable_corpus(spark, n_rows=40):
    rows = [
        (i, f"{'amazing' if i % 2 else 'room'} w{i % 7}", i % 2) for i in range(n_rows)
    ]
    return create_local_dataframe(
        spark, rows, "id int, text string, label int"
    ).coalesce(1)


def test_read_split_reads_one_partition_and_rerun_overwrites_both(spark, tmp_path):
    source = RawTable(str(tmp_path / "raw"), "id")
    output_path = str(tmp_path / "split")
    create_separable_corpus(spark).write.parquet(source.path)
    splits.preprocess(spark, source, output_path)
    splits.preprocess(spark, source, output_path, SplitSettings(0.5))
    for split_name in ("train", "test"):
        files = collect_sorted_rows(
            splits.read_split(spark, output_path, split_name).select(
                F.input_file_name()
            )
        )
        assert len(files) == 20
        assert all(f"/split={split_name}/" in name for (name,) in files)


def test_stages_are_skipped_rerun_and_resumed(spark, tmp_path):
    source = RawTable(str(tmp_path / "raw"), "id")
    output_path = str(tmp_path / "out")
    create_separable_corpus(spark).write.parquet(source.path)

    def run_pipeline(**overrides):
        return staged.run_stages(
            spark, source, output_path, [], train_settings=TrainSettings(**overrides)
        )

    with stop_at_write("confusion_matrix"), pytest.raises(Stopped):
        run_pipeline()
    assert run_pipeline() == ["evaluate"]
    assert run_pipeline() == []
    assert run_pipeline(max_features=3) == ["train", "evaluate"]
    create_separable_corpus(spark, 50).where("id >= 40").write.mode("append").parquet(
        source.path
    )
    assert run_pipeline(max_features=3) == ["preprocess", "train", "evaluate"]

    assert ("accuracy", "all", 1.0, 1.0, 1.0, 10) in collect_sorted_rows(
        staged.read_staged_report(spark, output_path)
    )
    matrix_df = StoredTable(spark, f"{output_path}/evaluation/confusion_matrix").read()
    assert [row[-1] for row in collect_sorted_rows(matrix_df)] == [5, 0, 0, 5]
    run_log = RunLog(spark, f"{output_path}/run_log")
    runs = run_log.read().orderBy("recorded_at").collect()
    assert [(run.max_features, run.n_train) for run in runs] == [
        (20_000, 32),
        (3, 32),
        (3, 40),
    ]
    assert run_log.training_data(runs[0].run_id).read().count() == 32
    assert (
        len(load_model(spark, run_log.model_location(runs[0].run_id)).vocabulary)
        == runs[0].n_terms
    )
    assert len(load_model(spark, f"{output_path}/model").vocabulary) == 3


def test_invalid_settings_are_recorded_and_do_not_stop_other_runs(spark, tmp_path):
    run_configs = {
        "b": {"ngram_max": 1},
        "bad": {"ngram_min": 5},
        "a": {"max_features": 2},
    }
    run_configs["no terms"] = {"ngram_min": 3, "ngram_max": 3}
    corpus_df = create_separable_corpus(spark)
    ranked_df = training.compare_runs(
        corpus_df, corpus_df, run_configs, RunLog(spark, str(tmp_path)), []
    )
    assert collect_sorted_rows(
        ranked_df.select("run_name", "status", "n_terms", "accuracy", "run_rank")
    ) == [
        ("a", "finished", 2, 1.0, 1),
        ("b", "finished", 9, 1.0, 2),
        ("bad", "invalid", None, None, None),
        ("no terms", "invalid", None, None, None),
    ]


def test_saved_model_matches_last_logged_run_after_concurrent_training(
    spark, tmp_path, monkeypatch
):
    split_path = str(tmp_path / "split")
    model_path = str(tmp_path / "model")
    StoredTable(spark, split_path).replace(
        create_separable_corpus(spark).withColumn("split", F.lit("train"))
    )
    delays = [0, 4]

    def save_model_with_delay(spark, model, path, *args):
        time.sleep(delays.pop() if path == model_path else 0)
        save_model(spark, model, path, *args)

    monkeypatch.setattr(training, "save_model", save_model_with_delay)
    run_log = RunLog(spark, str(tmp_path / "log"))
    job = partial(
        training.train_recorded,
        spark,
        split_path,
        model_path,
        run_log,
        [],
        TrainSettings(max_iter=1),
    )
    run_concurrently(spark, [partial(job, "one"), partial(job, "other")])
    latest_run = run_log.read().orderBy(F.desc("recorded_at")).first()
    assert load_model(spark, model_path).name == latest_run.run_name
    assert not latest_run.converged and latest_run.gradient_norm > 1e-3


def test_evaluate_maps_known_label_aliases_and_rejects_unknown_labels(spark, tmp_path):
    def evaluate_accuracy(*label_names):
        corpus_df = create_separable_corpus(spark).withColumn(
            "label", F.lit(list(label_names))[F.col("label")]
        )
        return evaluation.evaluate(corpus_df, make_toy_model(), str(tmp_path)).where(
            "scope = 'accuracy'"
        )

    assert evaluate_accuracy("truthful", "Deceptive").first().f1 == 1.0
    with pytest.raises(UnusableDataError, match="is a class of 'toy'"):
        evaluate_accuracy("plain", "fancy")


def test_registry_marks_exactly_one_best_model(spark, tmp_path):
    def register(*models):
        registry_df = evaluation.register_models(
            create_separable_corpus(spark), models, str(tmp_path)
        )
        return collect_sorted_rows(
            registry_df.select("model_name", "accuracy", "is_best")
        )

    assert register(make_toy_model("poor", sign=-1.0)) == [("poor", 0.0, True)]
    expected = [("good a", 1.0, True), ("good b", 1.0, False), ("poor", 0.0, False)]
    assert register(make_toy_model("good b"), make_toy_model("good a")) == expected
    assert register(make_toy_model("good b")) == expected


def test_verdict_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 1, 2)
    batches = [
        [(1, 1, earlier_ts, "old", "amazing"), (9, 2, None, "undated", "amazing")],
        [(2, 1, later_ts, "tie lost", "amazing"), (4, 2, earlier_ts, "dated", "room")],
        [
            (3, 1, later_ts, "tie won", "room"),
            (5, 2, later_ts, "bare", " "),
            (6, 3, None, None, "amazing"),
        ],
    ]
    schema = "submission_id int, post_id int, submitted_at timestamp_ntz, hotel string, text string"
    for batch_order in ("012", "2101"):
        table = VerdictTable(spark, str(tmp_path / batch_order))
        for batch_index in batch_order:
            table.apply(
                create_local_dataframe(spark, batches[int(batch_index)] * 2, schema),
                make_toy_model(),
            )
        actual = collect_sorted_rows(
            table.read().select("post_id", "submission_id", "hotel", "prediction")
        )
        assert actual == [(1, 3, "tie won", 0), (2, 4, "dated", 0), (3, 6, None, 1)]


def test_drift_rerun_overwrites_only_affected_period(spark, tmp_path):
    def run_drift_check(*rows):
        schema = "at timestamp_ntz, channel string"
        input_dfs = create_local_dataframe(
            spark, [(None, "web")], schema
        ), create_local_dataframe(spark, rows, schema)
        report_df = monitoring.check_drift(
            *input_dfs, ["channel"], "at", str(tmp_path), "month"
        )
        return collect_sorted_rows(report_df.select("month_start", "n_current"))

    march = datetime(2025, 3, 31, 23, 59)
    april = datetime(2025, 4, 1)
    run_drift_check((march, "web"), (april, "app"), (None, "app"))
    assert run_drift_check((april, "app"), (april, "web")) == [
        (date(2025, 3, 1), 1),
        (date(2025, 4, 1), 2),
    ]


def test_vocabulary_drift_triggers_one_promotion_and_rerun_resumes(spark, tmp_path):
    rng = random.Random(2)
    start = datetime(2025, 1, 6)
    feed, audits = [], []
    for post_id in range(6 * 200):
        week, is_fake = post_id // 200, rng.random() < 0.5
        text = ("amazing" if week < 2 else "dazzling") if is_fake else "room"
        feed.append((post_id, post_id, start + timedelta(weeks=week), text))
        finding = "deceptive" if is_fake else "truthful"
        audits.append(
            (post_id, post_id, finding, start + timedelta(weeks=week, days=post_id % 7))
        )
    feed.append((-1, -1, start + timedelta(weeks=9), " "))
    feed, audits = create_local_dataframe(
        spark, feed, ARRIVALS_SCHEMA
    ), create_local_dataframe(spark, audits, AUDITS_SCHEMA)
    labeled_df = create_local_dataframe(
        spark, [("amazing", 1), ("room", 0)] * 50, "text string, label int"
    )

    def catch_up(output_name, as_of=None, **settings):
        job = DriftRetrainingJob(
            feed,
            audits,
            labeled_df,
            labeled_df,
            str(tmp_path / output_name),
            **settings,
        )
        return sorted(job.catch_up(make_toy_model(), as_of).collect())

    def get_actions(decisions):
        return [(decision.action, decision.next_model) for decision in decisions]

    promoted_name = "retrained-2025-01-20"
    assert (
        get_actions(catch_up("job", start + timedelta(weeks=2.9)))
        == [("steady", "toy")] * 2
    )
    assert get_actions(catch_up("job", start + timedelta(weeks=3)))[2:] == [
        ("promoted", promoted_name)
    ]
    decisions = catch_up("job")
    assert get_actions(decisions)[3:] == [("steady", promoted_name)] * 4
    assert [decision.n_submissions for decision in decisions] == [200] * 6 + [0]
    assert load_model(spark, str(tmp_path / "job" / "service")).name == promoted_name

    forced_drift_settings = {
        "shift_threshold": -1.0,
        "held_out_every": 1,
        "pause": timedelta(weeks=4),
    }
    cooldown_decisions = catch_up("paused", **forced_drift_settings)
    assert [decision.action for decision in cooldown_decisions[2:5]] == ["waiting"] * 3
    assert [
        decision.n_validation
        for decision in cooldown_decisions
        if decision.n_validation
    ] == [100 + 400, 100 + 1_200]
