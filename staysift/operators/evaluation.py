"""Confusion matrices and classification metrics. Division by zero returns 0."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import collect_at_most, materialize
from staysift.functions.basics import safe_divide, total
from staysift.functions.labels import LABEL_ENCODING
from staysift.model import Model
from staysift.operators.scoring import classify, class_probability

log = logging.getLogger(__name__)

# The matrix has a row for every pair of classes, so this allows ten billion rows.
MAX_MATRIX_CLASSES = 100_000

_METRICS = ("precision", "recall", "f1")


def count_label_pairs(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``n_rows`` per group and (``actual``, ``predicted``) pair where neither is null."""
    valid_df = predictions.where(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )
    return valid_df.groupBy(*keys, "actual", "predicted").agg(
        F.count("*").alias("n_rows")
    )


def count_predictions(
    corpus: DataFrame, model: Model, strict: bool = True
) -> DataFrame:
    """Classify a corpus of ``text`` and ``label``, then apply :func:`count_label_pairs`.

    Labels that are synonyms of the model's classes, such as ``fake`` and 1, are mapped to those
    classes. If labels and classes do not overlap, every prediction would count as incorrect, so
    this raises an error, or logs a warning if ``strict`` is false.
    """
    predictions = classify(corpus, model).withColumn(
        "actual", F.col("label").cast("string")
    )
    counts = materialize(count_label_pairs(predictions))
    label_rows = collect_at_most(
        counts.select("actual").distinct(), MAX_MATRIX_CLASSES, "classes"
    )
    labels = sorted(label for (label,) in label_rows)
    if not labels or set(labels) & set(model.classes):
        return counts
    class_by_code = {LABEL_ENCODING.get(name.lower()): name for name in model.classes}
    all_labels_known = all(label.lower() in LABEL_ENCODING for label in labels)
    if all_labels_known and model.is_binary and class_by_code.keys() == {0, 1}:
        label_mapping = {
            label: class_by_code[LABEL_ENCODING[label.lower()]] for label in labels
        }
        pairs = counts.replace(label_mapping, subset="actual").groupBy(
            "actual", "predicted"
        )
        return pairs.agg(F.sum("n_rows").alias("n_rows"))
    message = f"none of {labels[:5]} is a class of '{model.name}', which has {model.classes[:5]}"
    if strict:
        raise UnusableDataError(message)
    log.warning(message)
    return counts


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Build a zero-filled confusion matrix from pair counts, indexing classes in sorted order."""
    counts = materialize(counts)
    classes = _collect_classes(counts)
    class_names = F.lit(classes).cast("array<string>")
    size = max(len(classes), 1)
    grid = counts.sparkSession.range(len(classes) ** 2).select(
        F.floor(F.col("id") / size).cast("int").alias("actual_index"),
        (F.col("id") % size).cast("int").alias("predicted_index"),
    )
    cells = grid.select(
        F.get(class_names, "actual_index").alias("actual"),
        F.get(class_names, "predicted_index").alias("predicted"),
        "*",
    )
    return cells.join(counts, ["actual", "predicted"], "left").fillna(0, "n_rows")


def pivot_confusion_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot a :func:`confusion_matrix` to actual classes as rows and predicted ones as columns."""
    return matrix.groupBy("actual").pivot("predicted").sum("n_rows").orderBy("actual")


def compute_class_metrics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per group for each actual or predicted ``label``."""
    label, n_rows = F.col("label"), F.col("n_rows")
    is_actual = F.col("actual") == label
    is_predicted = F.col("predicted") == label
    class_counts = (
        counts.withColumn(
            "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*keys, "label")
        .agg(
            total(F.when(is_actual & is_predicted, n_rows)).alias("correct"),
            total(F.when(is_actual, n_rows)).alias("support"),
            total(F.when(is_predicted, n_rows)).alias("called"),
        )
    )
    return class_counts.withColumns(
        _precision_recall_f1(F.col("correct"), F.col("called"), F.col("support"))
    )


def build_classification_report(
    counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a report per group with per-class rows plus macro, weighted and accuracy rows.

    All four ``scope`` types are weighted means over classes, so one aggregation computes them.
    """
    support = F.col("support")
    all_label = F.lit("all")
    metrics = [F.col(name) for name in _METRICS]

    def build_scope(
        scope: str, label: Column, values: Sequence[Column], weight: Column
    ) -> Column:
        numerators = (
            value.cast("double").alias(name) for value, name in zip(values, _METRICS)
        )
        weight = weight.cast("bigint").alias("weight")
        return F.struct(
            F.lit(scope).alias("scope"), label.alias("label"), *numerators, weight
        )

    scopes = F.array(
        build_scope("class", F.col("label"), metrics, F.lit(1)),
        build_scope("macro", all_label, metrics, F.lit(1)),
        build_scope(
            "weighted", all_label, [value * support for value in metrics], support
        ),
        build_scope("accuracy", all_label, [F.col("correct")] * 3, support),
    )
    means = (safe_divide(F.sum(name), F.sum("weight")).alias(name) for name in _METRICS)
    return (
        compute_class_metrics(counts, keys)
        .select(*keys, "support", F.inline(scopes))
        .groupBy(*keys, "scope", "label")
        .agg(*means, F.sum(support).alias("support"))
    )


def summarize_classification(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_classes``, accuracy, and macro and weighted F1, one row per group."""
    n_rows = F.sum("support")
    return (
        compute_class_metrics(counts, keys)
        .groupBy(*keys)
        .agg(
            n_rows.alias("n_rows"),
            F.count("*").cast("int").alias("n_classes"),
            safe_divide(F.sum("correct"), n_rows).alias("accuracy"),
            F.avg("f1").alias("macro_f1"),
            safe_divide(F.sum(F.col("f1") * F.col("support")), n_rows).alias(
                "weighted_f1"
            ),
        )
    )


def compute_binary_metrics(
    predictions: DataFrame, keys: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Compute tp, fp, fn, tn and derived metrics per group from 1/0 ``label`` and ``prediction``.

    Rows without a prediction are counted in ``n_unscored`` and excluded from all metrics.
    """
    weight = F.col(weight_column) if weight_column else F.lit(1)

    def count_outcome(label: int, prediction: int) -> Column:
        return total(
            F.when(
                (F.col("label") == label) & (F.col("prediction") == prediction), weight
            )
        )

    confusion_counts = predictions.groupBy(*keys).agg(
        total(F.when(F.col("prediction").isNull(), weight)).alias("n_unscored"),
        count_outcome(1, 1).alias("tp"),
        count_outcome(0, 1).alias("fp"),
        count_outcome(1, 0).alias("fn"),
        count_outcome(0, 0).alias("tn"),
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    f1_sum = safe_divide(2 * tp, 2 * tp + fp + fn) + safe_divide(
        2 * tn, 2 * tn + fp + fn
    )
    n_classes = (tp + fp + fn > 0).cast("int") + (tn + fp + fn > 0).cast("int")
    return confusion_counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            **_precision_recall_f1(tp, tp + fp, tp + fn),
            "macro_f1": safe_divide(f1_sum, n_classes),
        }
    )


def compute_model_metrics(corpus: DataFrame, model: Model) -> DataFrame:
    """Return a single row with ``n_rows``, mean ``log_loss`` and ``accuracy``.

    ``log_loss`` and ``accuracy`` are null for an empty corpus.
    """
    label = F.col("label").cast("string")
    loss = F.coalesce(-F.log(class_probability(model, label)), F.lit(float("inf")))
    return classify(corpus, model).agg(
        F.count("*").alias("n_rows"),
        F.avg(loss).alias("log_loss"),
        F.avg((F.col("predicted") == label).cast("double")).alias("accuracy"),
    )


def _precision_recall_f1(
    n_correct: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    return {
        "precision": safe_divide(n_correct, n_predicted),
        "recall": safe_divide(n_correct, n_actual),
        "f1": safe_divide(2 * n_correct, n_predicted + n_actual),
    }


def _collect_classes(counts: DataFrame) -> list[str]:
    labels = counts.select(F.explode(F.array("actual", "predicted"))).distinct()
    return sorted(
        label for (label,) in collect_at_most(labels, MAX_MATRIX_CLASSES, "classes")
    )
