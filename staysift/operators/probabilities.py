"""Evaluation metrics for a binary classifier's predicted probabilities.

A ``predictions`` DataFrame has ``p_deceptive`` and a ``label`` of 1 or 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.functions.bins import assign_proportion_bin
from staysift.operators.evaluation import compute_binary_metrics
from staysift.operators.ks import ks_statistic
from staysift.operators.ordering import RunningAggregate, with_running_aggregates
from staysift.operators.samples import Samples
from staysift.operators.scoring import score_to_prediction, sigmoid


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Run :func:`compute_binary_metrics` per ``threshold_pct``, flagging probabilities above it.

    Rows are pre-aggregated by label and highest threshold exceeded, which leaves 200 counts.
    """
    probability = F.col("p_deceptive")
    nearest_pct = F.rint(probability * 100).cast("int")
    highest_exceeded = F.when(probability > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = predictions.groupBy("label", highest_exceeded.alias("passed")).count()
    placeholder = predictions.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("count")
    )
    threshold_predictions = (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .withColumn(
            "prediction", (F.col("passed") >= F.col("threshold_pct")).cast("int")
        )
    )
    return compute_binary_metrics(threshold_predictions, ["threshold_pct"], "count")


def compute_score_separation(
    predictions: DataFrame, keys: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Per group, compute each label's count and mean probability, and their KS statistic."""
    samples = _samples_by_label(predictions, keys, F.bround("p_deceptive", decimals))

    def weighted_mean(count_col: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(count_col)), F.sum(count_col))

    means = samples.rows.groupBy(*keys).agg(
        F.sum("n_current").alias("n_deceptive"),
        F.sum("n_baseline").alias("n_truthful"),
        weighted_mean("n_current").alias("mean_deceptive"),
        weighted_mean("n_baseline").alias("mean_truthful"),
    )
    return means.join(ks_statistic(samples).select(*keys, "ks_statistic"), list(keys))


def compute_ranking_metrics(
    predictions: DataFrame, keys: Sequence[str], decimals: int = 9
) -> DataFrame:
    """Compute the exact ``roc_auc`` and ``average_precision`` per group, ranking by probability.

    ROC AUC is the probability that a deceptive row outranks a truthful one, with ties counted as
    half. Average precision is the mean precision at the rank of each deceptive row. Both are
    computed from cumulative counts rather than pairwise comparisons.
    """
    samples = _samples_by_label(predictions, keys, -F.bround("p_deceptive", decimals))
    truthful = RunningAggregate("n_baseline", keys)
    deceptive = RunningAggregate("n_current", keys)
    n_flagged = F.col(deceptive.so_far) + F.col(truthful.so_far)
    n_outranked = (
        F.col(truthful.overall) - F.col(truthful.so_far) + F.col(truthful.column) / 2
    )

    def mean_over_deceptive(value: Column) -> Column:
        return F.try_divide(F.sum(value * F.col(deceptive.column)), deceptive.combined)

    return (
        with_running_aggregates(samples.rows, "value", truthful, deceptive)
        .groupBy(*keys)
        .agg(
            deceptive.combined.alias("n_deceptive"),
            truthful.combined.alias("n_truthful"),
            mean_over_deceptive(F.try_divide(n_outranked, truthful.overall)).alias(
                "roc_auc"
            ),
            mean_over_deceptive(F.try_divide(deceptive.so_far, n_flagged)).alias(
                "average_precision"
            ),
        )
    )


def compute_calibration(
    predictions: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute ``n_rows``, ``mean_p`` and ``deceptive_share`` per group and probability ``bin``.

    ``mean_p`` matches ``deceptive_share`` where the model is well calibrated. ``brier`` is the mean
    squared error of the probabilities in the bin.
    """
    return predictions.groupBy(
        *keys, assign_proportion_bin("p_deceptive", bins).alias("bin")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("p_deceptive").alias("mean_p"),
        F.avg("label").alias("deceptive_share"),
        F.avg((F.col("p_deceptive") - F.col("label")) ** 2).alias("brier"),
    )


def compute_model_agreement(
    scored: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Cross-tabulate predictions from two deception score columns, as ``<column>_prediction``.

    All four cells have ``n_rows``, and the ``mean_gap`` and ``max_gap`` between the probabilities.
    """
    prediction_cols = [f"{first_col}_prediction", f"{second_col}_prediction"]
    gap = F.abs(sigmoid(F.col(first_col)) - sigmoid(F.col(second_col)))
    gaps = scored.select(
        score_to_prediction(F.col(first_col)),
        score_to_prediction(F.col(second_col)),
        gap,
    )
    all_combinations = scored.sparkSession.range(4, numPartitions=1).selectExpr(
        "int(id div 2)", "int(id % 2)", "double(null)"
    )
    return (
        gaps.union(all_combinations)
        .toDF(*prediction_cols, "gap")
        .groupBy(prediction_cols)
        .agg(
            F.count("gap").alias("n_rows"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def _samples_by_label(
    predictions: DataFrame, keys: Sequence[str], value: Column
) -> Samples:
    """Count values with truthful rows as the baseline and deceptive rows as the current sample."""
    label = F.col("label")
    counts = (1 - label).alias("n_baseline"), label.alias("n_current")
    return Samples(
        predictions.select(*keys, value.alias("value"), *counts), tuple(keys)
    ).counted()
