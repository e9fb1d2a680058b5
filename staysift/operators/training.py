"""Classifier training: build a vocabulary, then fit a logistic regression on TF-IDF features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import cached, collect_at_most, materialize, rebalance_scan
from staysift.functions.logistic import BLOCK_SCHEMA, as_blocks
from staysift.model import Analyzer, Model, check_model_size
from staysift.operators.features import build_vocabulary, packed_tfidf_weights
from staysift.operators.regression import fit_logistic
from staysift.settings import TrainSettings

MAX_CLASSES = 1_000

# Below this row count, task startup takes longer than the solver pass itself.
ROWS_PER_SOLVER_TASK = 3_000
# Above this many rows per core, a pass runs in multiple task waves.
MAX_ROWS_PER_SOLVER_TASK = 500_000


def train(
    corpus: DataFrame,
    stop_words: Sequence[str],
    settings: TrainSettings = TrainSettings(),
    name: str = "model",
) -> Model:
    """Fit a model on all rows of a corpus with non-null ``text`` and ``label``.

    Minimises the summed log loss plus half the squared L2 norm of the coefficients, with
    unpenalised intercepts. With more than two classes, fits a softmax whose intercepts sum to 0.

    The corpus is scanned three times, so materialise it first if it is expensive to compute.
    """
    counts_by_class = _count_rows_per_label(corpus)
    classes = list(counts_by_class)
    class_counts = list(counts_by_class.values())
    train_df = rebalance_scan(corpus.select("text", "label"))
    analyzer = Analyzer(tuple(stop_words), settings.ngram_min, settings.ngram_max)
    vocabulary = build_vocabulary(
        train_df, analyzer, sum(class_counts), settings.max_features
    )
    check_model_size(len(vocabulary), len(classes))

    class_index = F.array_position(F.lit(classes), F.col("label").cast("string")) - 1
    packed_df = train_df.withColumn("packed", packed_tfidf_weights(vocabulary))
    features_df = packed_df.select(class_index.alias("label"), "packed.*")
    repartitioned_df = features_df.repartition(
        _solver_partition_count(corpus.sparkSession, sum(class_counts))
    )
    blocks = repartitioned_df.mapInArrow(
        partial(as_blocks, n_terms=len(vocabulary)), BLOCK_SCHEMA
    )
    # Truncate the lineage so that losing an executor causes a re-read instead of re-tokenising.
    with cached(materialize(blocks)) as cached_blocks:
        *weights, convergence = fit_logistic(
            cached_blocks,
            class_counts,
            len(vocabulary),
            settings.max_iter,
            vocabulary.idf,
        )
    return Model(name, vocabulary, tuple(classes), *weights, convergence=convergence)


def build_coefficient_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return the ``coef`` for each ``class_index`` and ``term``, including the intercepts."""
    intercept_df = spark.range(1).select(
        F.lit("(intercept)"), F.lit(model.intercepts.tolist())
    )
    coefs_df = model.table(spark).select("term", "coefs").union(intercept_df)
    return coefs_df.select("term", F.posexplode("coefs").alias("class_index", "coef"))


def _solver_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses the fewest full task waves.

    Every solver pass incurs the task startup overhead again.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * MAX_ROWS_PER_SOLVER_TASK))
    return min(n_cores * n_waves, math.ceil(n_rows / ROWS_PER_SOLVER_TASK))


def _count_rows_per_label(corpus: DataFrame) -> dict[str, int]:
    """Return row counts keyed by the label cast to string, sorted by the original label value."""
    counts_df = corpus.groupBy("label").agg(F.count("*").alias("n"))
    named_counts_df = counts_df.withColumn("name", F.col("label").cast("string"))
    class_rows = sorted(
        collect_at_most(named_counts_df, MAX_CLASSES, "classes to train on")
    )
    if len(class_rows) < 2:
        raise UnusableDataError(
            f"training needs at least two classes, but the corpus has {len(class_rows)}"
        )
    return {row.name: row.n for row in class_rows}
