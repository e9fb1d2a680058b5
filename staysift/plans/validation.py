"""Group k-fold cross-validation to measure how well a model generalizes to unseen groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize, named
from staysift.operators.evaluation import build_classification_report, count_label_pairs
from staysift.operators.joins import join_lookup
from staysift.operators.ordering import with_global_index
from staysift.operators.scoring import predict_binary
from staysift.operators.training import train
from staysift.session import run_concurrently
from staysift.sources.stored import StoredTable


def with_fold(corpus: DataFrame, group_column: str, n_folds: int) -> DataFrame:
    """Assign whole groups to folds round-robin, by descending size and then ascending name."""
    group_sizes = (
        corpus.groupBy(named(group_column)).agg(F.count("*").alias("_size")).dropna()
    )
    ranked_groups = with_global_index(
        group_sizes, [F.desc("_size"), named(group_column)], "_place"
    )
    fold = (F.col("_place") % n_folds).cast("int").alias("fold")
    return join_lookup(
        corpus, ranked_groups.select(named(group_column), fold), [group_column]
    )


def cross_validate(
    corpus: DataFrame,
    group_column: str,
    stop_words: Sequence[str],
    output: str,
    n_folds: int = 5,
) -> DataFrame:
    """Score each ``fold`` of a corpus with 1/0 labels using a model trained on the other folds.

    Returns the scored rows without the text column. Writes a classification report to ``output``,
    per fold and overall (as fold ``all``). Rows with a null group are excluded.
    """
    spark = corpus.sparkSession
    folds_df = materialize(with_fold(corpus, group_column, n_folds))

    def score_fold(fold: int) -> DataFrame:
        model = train(folds_df.where(F.col("fold") != fold), stop_words)
        return predict_binary(folds_df.where(F.col("fold") == fold), model)

    fold_jobs = [
        partial(score_fold, fold)
        for (fold,) in folds_df.select("fold").distinct().collect()
    ]
    empty_df = folds_df.limit(0).withColumns(
        {"prediction": F.lit(0), "p_deceptive": F.lit(0.0)}
    )
    scored_df = materialize(
        reduce(DataFrame.union, run_concurrently(spark, fold_jobs), empty_df).drop(
            "text"
        )
    )
    label_pairs = scored_df.selectExpr(
        "explode(array(string(fold), 'all')) AS fold",
        "string(label) AS actual",
        "string(prediction) AS predicted",
    )
    StoredTable(spark, output).replace(
        build_classification_report(count_label_pairs(label_pairs, ["fold"]), ["fold"])
    )
    return scored_df
