"""Training jobs: a baseline model from a raw table, and logged runs with configurable settings."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from staysift.errors import (
    InvalidSettingsError,
    SizeLimitExceededError,
    UnusableDataError,
)
from staysift.frames import rebalance_scan
from staysift.model import Model
from staysift.operators.cleaning import prepare
from staysift.operators.evaluation import compute_model_metrics
from staysift.operators.splitting import TRAIN
from staysift.operators.training import train
from staysift.plans.ingest import RawTable
from staysift.plans.splits import read_split
from staysift.session import run_concurrently
from staysift.settings import SplitSettings, TrainSettings
from staysift.sources.models import save_model
from staysift.sources.runs import Run, RunLog

_publish_lock = threading.Lock()


def train_baseline(
    spark: SparkSession,
    source: RawTable,
    model_location: str,
    stop_words: Sequence[str],
    split: SplitSettings = SplitSettings(),
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Prepare a raw table, fit and save a model on its training split, and return the corpus."""
    corpus = prepare(source.read(spark), source.id_column, split)
    model = train(
        corpus.where(F.col("split") == TRAIN), stop_words, settings, "baseline"
    )
    save_model(spark, model, model_location)
    return corpus


def train_recorded(
    spark: SparkSession,
    split_location: str,
    model_location: str,
    log: RunLog,
    stop_words: Sequence[str],
    settings: TrainSettings = TrainSettings(),
    run_name: str = "run",
    tag: str = "",
) -> Run:
    """Train on a stored training split, log the run and publish its model.

    The log stores the run's effective settings, its model and a snapshot of the training data.
    The model also overwrites the one at ``model_location``. Concurrent runs publish in log order,
    so that location holds the model of the most recently logged run.
    """
    run = Run(run_name, **asdict(settings))
    snapshot = log.training_data(run.run_id)
    snapshot.replace(read_split(spark, split_location, TRAIN).drop("split"))
    corpus = snapshot.read()
    model = train(corpus, stop_words, settings, run_name)
    run, metrics = _save_and_evaluate(log, run, model, corpus)
    run = replace(run, n_train=metrics.n_rows, train_log_loss=metrics.log_loss)
    with _publish_lock:
        log.record(run)
        save_model(spark, model, model_location, tag)
    return run


def compare_runs(
    corpus: DataFrame,
    holdout: DataFrame,
    runs: Mapping[str, Mapping],
    log: RunLog,
    stop_words: Sequence[str],
) -> DataFrame:
    """Train and log one run per configuration, and rank the runs on the same holdout set.

    Returns the run records with ``run_rank``, ranked by descending accuracy and then by name. A run
    whose settings are invalid or unusable on this corpus is logged as invalid without stopping
    the other runs.
    """

    def execute_run(name: str) -> Run:
        try:
            settings = TrainSettings.of(runs[name])
        except InvalidSettingsError as exc:
            return Run(name, "invalid", problem=str(exc))
        run = Run(name, **asdict(settings))
        try:
            model = train(corpus, stop_words, settings, name)
        except (SizeLimitExceededError, UnusableDataError) as exc:
            return replace(run, status="invalid", problem=str(exc))
        run, metrics = _save_and_evaluate(log, run, model, holdout)
        return replace(run, log_loss=metrics.log_loss, accuracy=metrics.accuracy)

    def execute_and_log(name: str) -> str:
        run = execute_run(name)
        log.record(run)
        return run.run_id

    run_ids = run_concurrently(
        corpus.sparkSession, [partial(execute_and_log, name) for name in runs]
    )
    rank = F.row_number().over(
        Window.partitionBy("status").orderBy(F.desc("accuracy"), "run_name")
    )
    logged_runs = log.read().where(F.col("run_id").isin(run_ids))
    return logged_runs.withColumn(
        "run_rank", F.when(F.col("status") == "finished", rank)
    )


def _save_and_evaluate(
    log: RunLog, run: Run, model: Model, rows: DataFrame
) -> tuple[Run, Row]:
    spark = rows.sparkSession
    save_job = partial(save_model, spark, model, log.model_location(run.run_id))
    _, metrics = run_concurrently(
        spark, [save_job, compute_model_metrics(rebalance_scan(rows), model).first]
    )
    model_dimensions = {
        "n_classes": len(model.classes),
        "n_terms": len(model.vocabulary),
    }
    return replace(run, **model_dimensions, **asdict(model.convergence)), metrics
