"""Queries that evaluate saved models and external screeners against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.functions.basics import period_start
from staysift.operators import evaluation as measures
from staysift.operators import probabilities
from staysift.operators.ordering import top_n_per_group
from staysift.operators.samples import categories
from staysift.operators.scoring import predict_binary, predict_with_models
from staysift.operators.submissions import join_audits_to_texts
from staysift.plans import evaluation
from staysift.queries.inputs import (
    LIVE_MODEL_NAME,
    WEEK_KEYS,
    select_binary_reviews,
    load_live_model,
    raw_reviews_source,
)
from staysift.session import new_scratch_path
from staysift.sources.models import load_binary_models
from staysift.sources.warehouse import Warehouse

ERRORS_PER_LABEL = 100

_CELLS = ["tp", "fp", "fn", "tn"]
_RATES = ["precision", "recall", "f1"]


def evaluate_raw(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the live model on the test split of the labelled reviews.

    A single unrecognized label prevents all labels from being encoded as 1/0. In that case the
    report shows the unencoded labels and a warning is emitted.
    """
    source = raw_reviews_source(spark, root)
    output = new_scratch_path(spark, "evaluation")
    return evaluation.evaluate_raw(
        spark, source, root, output, LIVE_MODEL_NAME, strict=False
    )


def evaluate_split(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the live model on the stored test split."""
    holdout_path = Warehouse(spark, root).path("holdout_reviews")
    output = new_scratch_path(spark, "evaluation")
    return evaluation.evaluate_split(spark, holdout_path, root, output, LIVE_MODEL_NAME)


def register_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate every binary model on the stored test split and return the model registry."""
    holdout = Warehouse(spark, root).texts("holdout_reviews")
    models = load_binary_models(spark, root)
    return evaluation.register_models(
        holdout, models, new_scratch_path(spark, "registry")
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tabulate moderator labels against screener predictions, including zero counts."""
    return measures.confusion_matrix(_count_audit_label_pairs(spark, root, []))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Report each screener's per-class precision, recall and F1, with accuracy and averages."""
    keys = ["screener"]
    return measures.build_classification_report(
        _count_audit_label_pairs(spark, root, keys), keys
    )


def weekly_report_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each screener's weekly accuracy and averaged F1 to detect degradation."""
    keys = ["screener", "week_start"]
    summary = measures.summarize_classification(
        _count_audit_label_pairs(spark, root, keys), keys
    )
    return summary.withColumnRenamed("n_rows", "n_audits")


def evaluate_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the live model by hotel, polarity and source to find underperforming slices."""
    scored_df = _score_reviews(spark, root)
    slices = categories(
        scored_df, ["hotel", "polarity", "source"], keep=["label", "prediction"]
    )
    slice_metrics = measures.compute_binary_metrics(
        slices.dropna(subset="value"), ["column_name", "value"]
    )
    return slice_metrics.select(
        F.col("column_name").alias("slice_column"),
        F.col("value").alias("slice_value"),
        *_CELLS,
        "accuracy",
        *_RATES,
    )


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Compute the live model's precision-recall trade-off across decision thresholds."""
    scored_df = predict_binary(
        Warehouse(spark, root).texts("holdout_reviews"), load_live_model(spark, root)
    )
    return probabilities.sweep_thresholds(scored_df).select(
        "threshold_pct", *_CELLS, *_RATES
    )


def score_separation(spark: SparkSession, root: str) -> DataFrame:
    """Measure how well each binary model's predicted probabilities separate the two classes."""
    return probabilities.compute_score_separation(
        _score_holdout_by_model(spark, root), ["model_name"]
    )


def ranking_quality(spark: SparkSession, root: str) -> DataFrame:
    """Compute threshold-independent ranking metrics (ROC AUC, average precision) per binary model."""
    return probabilities.compute_ranking_metrics(
        _score_holdout_by_model(spark, root), ["model_name"]
    )


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Compute the observed rate of deceptive reviews per model and 0.1-wide probability bin."""
    return probabilities.compute_calibration(
        _score_holdout_by_model(spark, root), ["model_name"]
    )


def evaluate_on_audits(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the live model against audit labels per week, using the text as of each audit."""
    warehouse = Warehouse(spark, root)
    audited_reviews = join_audits_to_texts(
        warehouse.table("review_audits"), warehouse.table("review_feed")
    )
    predictions = predict_binary(audited_reviews, load_live_model(spark, root)).select(
        period_start("decided_at"),
        "label",
        F.when(F.col("text").isNotNull(), F.col("prediction")).alias("prediction"),
    )
    weekly_metrics = measures.compute_binary_metrics(
        predictions, WEEK_KEYS
    ).withColumnRenamed("n_unscored", "n_unmatched")
    return weekly_metrics.select(*WEEK_KEYS, "n_unmatched", *_CELLS, "accuracy")


def worst_errors(spark: SparkSession, root: str) -> DataFrame:
    """Return the live model's highest-confidence misclassifications for each label."""
    p_deceptive = F.col("p_deceptive")
    confidence = F.when(F.col("prediction") == 1, p_deceptive).otherwise(
        1 - p_deceptive
    )
    errors = (
        _score_reviews(spark, root)
        .where(F.col("prediction") != F.col("label"))
        .withColumn("confidence", F.bround(confidence, 6))
    )
    sort_order = [F.desc("confidence"), "review_id"]
    top_errors = top_n_per_group(
        errors, ["label"], sort_order, ERRORS_PER_LABEL, "error_rank"
    )
    return top_errors.select("review_id", "label", "error_rank", "confidence", "text")


def _count_audit_label_pairs(
    spark: SparkSession, root: str, keys: list[str]
) -> DataFrame:
    """Count (actual, predicted) pairs by ``keys`` after dropping incomplete and duplicate audits."""
    audits = (
        Warehouse(spark, root)
        .table("review_audits")
        .select("*", period_start("decided_at"))
    )
    label_pairs = (
        audits.select("audit_id", *keys, "actual", "predicted").dropna().distinct()
    )
    return measures.count_label_pairs(label_pairs, keys)


def _score_holdout_by_model(spark: SparkSession, root: str) -> DataFrame:
    holdout = Warehouse(spark, root).texts("holdout_reviews")
    return predict_with_models(holdout, load_binary_models(spark, root))


def _score_reviews(spark: SparkSession, root: str) -> DataFrame:
    reviews = select_binary_reviews(Warehouse(spark, root).texts("hotel_reviews"))
    return predict_binary(reviews, load_live_model(spark, root))
