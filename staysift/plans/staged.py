"""Run preprocessing, training and evaluation as restartable stages that share only stored outputs.

Each stage tags its output with a hash of its inputs and settings, and is skipped if that hash is
unchanged. Outputs are committed atomically, so an interrupted stage exposes no partial output.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staysift.plans.evaluation import evaluate_split, get_evaluation_tables
from staysift.plans.ingest import RawTable
from staysift.plans.splits import preprocess
from staysift.plans.training import train_recorded
from staysift.settings import SplitSettings, TrainSettings
from staysift.sources import files
from staysift.sources.runs import RunLog
from staysift.sources.stored import VersionedFolder

log = logging.getLogger(__name__)

EVALUATION = "evaluation"


def run_stages(
    spark: SparkSession,
    source: RawTable,
    output: str,
    stop_words: Sequence[str],
    split_settings: SplitSettings = SplitSettings(),
    train_settings: TrainSettings = TrainSettings(),
    run_name: str = "staged",
) -> list[str]:
    """Bring ``split``, ``model``, ``run_log`` and ``evaluation`` under ``output`` up to date.

    Returns the names of the stages that were executed.
    """
    split, model = (
        VersionedFolder(spark, f"{output}/{name}") for name in ("split", "model")
    )
    evaluation_path = f"{output}/{EVALUATION}"
    run_log = RunLog(spark, f"{output}/run_log")
    executed_stages = []

    def run_stage(
        name: str, inputs: tuple, outputs: Sequence[VersionedFolder], job: Callable
    ) -> None:
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]
        if all(folder.ends_with(digest) for folder in outputs):
            log.info("stage %s is up to date", name)
            return
        job(tag=digest)
        executed_stages.append(name)

    run_stage(
        "preprocess",
        (source, files.fingerprint(spark, source.path), split_settings),
        [split],
        partial(preprocess, spark, source, split.path, split_settings),
    )
    train_args = sorted(stop_words), train_settings, run_name
    run_stage(
        "train",
        (split.latest(), train_args),
        [model],
        partial(train_recorded, spark, split.path, model.path, run_log, *train_args),
    )
    run_stage(
        "evaluate",
        (split.latest(), model.latest()),
        get_evaluation_tables(spark, evaluation_path),
        partial(evaluate_split, spark, split.path, model.path, evaluation_path),
    )
    return executed_stages


def read_staged_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the evaluation report written by :func:`run_stages`."""
    report, _ = get_evaluation_tables(spark, f"{output}/{EVALUATION}")
    return report.read()
