"""Retrain the model on labels from moderator audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize
from staysift.model import Model
from staysift.operators.evaluation import compute_model_metrics
from staysift.operators.samples import split_at_cutoff
from staysift.operators.submissions import join_audits_to_texts
from staysift.operators.training import train
from staysift.sources.models import save_model


def build_audit_examples(audits: DataFrame, feed: DataFrame) -> DataFrame:
    """Materialise one example (``text``, ``label``, ``decided_at``) per labelled audit with text."""
    return materialize(join_audits_to_texts(audits, feed).dropna(subset="text"))


def retrain_on_audits(
    examples: DataFrame, cutoff: date, serving_model: Model, model_location: str
) -> DataFrame:
    """Train and save a model on audits before ``cutoff``, and evaluate both models on the rest.

    Returns one row per model with its vocabulary size and metrics. ``serving_model`` is unchanged.
    """
    train_df, test_df = split_at_cutoff(examples, "decided_at", cutoff)
    retrained_model = train(
        train_df, serving_model.analyzer.stop_words, name="retrained"
    )
    save_model(examples.sparkSession, retrained_model, model_location)

    def evaluate_model(model: Model) -> DataFrame:
        return compute_model_metrics(test_df, model).select(
            F.lit(model.name).alias("model_name"),
            F.lit(len(model.vocabulary)).alias("n_terms"),
            F.col("n_rows").alias("n_test"),
            "log_loss",
            "accuracy",
        )

    return evaluate_model(retrained_model).unionByName(evaluate_model(serving_model))
