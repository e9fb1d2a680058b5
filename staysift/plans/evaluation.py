"""Evaluation jobs that write holdout reports and maintain the model registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import materialize, rebalance_scan
from staysift.model import Model
from staysift.operators.cleaning import prepare
from staysift.operators.evaluation import (
    compute_binary_metrics,
    build_classification_report,
    confusion_matrix,
    count_predictions,
)
from staysift.operators.scoring import predict_with_models
from staysift.operators.splitting import TEST
from staysift.plans.ingest import RawTable
from staysift.session import run_concurrently
from staysift.settings import SplitSettings
from staysift.sources.models import load_model
from staysift.sources.stored import StoredTable

REPORT = "report"
CONFUSION_MATRIX = "confusion_matrix"


def evaluate(
    corpus: DataFrame, model: Model, output: str, tag: str = "", strict: bool = True
) -> DataFrame:
    """Score a labelled corpus and write ``report`` and ``confusion_matrix`` under ``output``.

    Returns the stored report. See :func:`count_predictions` for ``strict``.
    """
    return store_evaluation(
        count_predictions(rebalance_scan(corpus), model, strict), output, tag
    )


def store_evaluation(
    prediction_counts: DataFrame, output: str, tag: str = ""
) -> DataFrame:
    """Write the report and confusion matrix from prediction counts, and return the stored report."""
    spark, prediction_counts = prediction_counts.sparkSession, materialize(
        prediction_counts
    )
    report_table, matrix_table = get_evaluation_tables(spark, output)
    writes = [
        lambda: report_table.replace(
            build_classification_report(prediction_counts), tag=tag
        ),
        lambda: matrix_table.replace(confusion_matrix(prediction_counts), tag=tag),
    ]
    run_concurrently(spark, writes)
    return report_table.read()


def get_evaluation_tables(spark: SparkSession, output: str) -> list[StoredTable]:
    """Return the report and confusion matrix tables under ``output``."""
    return [
        StoredTable(spark, f"{output}/{name}") for name in (REPORT, CONFUSION_MATRIX)
    ]


def evaluate_raw(
    spark: SparkSession,
    source: RawTable,
    model_location: str,
    output: str,
    model_name: str | None = None,
    split_settings: SplitSettings = SplitSettings(),
    strict: bool = True,
) -> DataFrame:
    """Run :func:`evaluate` for a saved model on the test split of a raw table.

    The split is recomputed. Use the training job's settings to get the same test rows.
    """
    model = load_model(spark, model_location, model_name)
    corpus = prepare(source.read(spark), source.id_column, split_settings)
    return evaluate(corpus.where(F.col("split") == TEST), model, output, strict=strict)


def evaluate_split(
    spark: SparkSession,
    split_location: str,
    model_location: str,
    output: str,
    model_name: str | None = None,
    tag: str = "",
) -> DataFrame:
    """Run :func:`evaluate` for a saved model on a stored test split or a table of test rows."""
    model = load_model(spark, model_location, model_name)
    stored_df = RawTable(split_location).read(spark)
    test_df = (
        stored_df.where(F.col("split") == TEST)
        if "split" in stored_df.columns
        else stored_df
    )
    return evaluate(test_df, model, output, tag)


def register_models(
    holdout: DataFrame, models: Sequence[Model], location: str
) -> DataFrame:
    """Evaluate binary classifiers on rows with a 1/0 ``label`` and upsert them into a registry.

    The same commit marks the most accurate of all registered models as ``is_best``, breaking ties
    by name. Returns the registry.
    """
    registry = StoredTable(holdout.sparkSession, location, keys=["model_name"])
    metrics = compute_binary_metrics(
        predict_with_models(holdout, models), registry.keys
    )
    entries = metrics.select(
        "model_name", "tp", "fp", "fn", "tn", "accuracy", "macro_f1"
    )
    if registry.latest():
        other_entries = registry.read().where(
            ~F.col("model_name").isin([model.name for model in models])
        )
        entries = entries.unionByName(other_entries.drop("is_best"))
    entries = materialize(entries)
    best_entry = entries.orderBy(F.desc("accuracy"), "model_name").first()
    if best_entry is None:
        raise UnusableDataError("cannot compare models without held-out rows")
    registry.upsert(
        entries.withColumn("is_best", F.col("model_name") == best_entry.model_name)
    )
    return registry.read()
