"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize
from staysift.functions.basics import total
from staysift.llm.documents import annotate, aggregate_corpus_counts
from staysift.llm.learning import matrix_to_list_array, labelled_sample
from staysift.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    lexicon_entry_forms,
    normalize_words,
)
from staysift.operators.ordering import top_n_by_count

# Each fold's features use an out-of-fold lexicon, so the trees learn how the lexicon performs on
# unseen text. The first fold is held out from tree training and used for calibration.
FOLDS = 5
MAX_LEXICON_WORDS = 20_000

# Thresholds per lexicon tier: (minimum toxic fraction of texts with the word, minimum G statistic).
STRONG, WEAK = (0.8, 25.0), (0.5, 11.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and calibrated trees. If ``trees`` is None, every text scores ``prior``."""

    lexicon: Lexicon
    trees: PipelineModel | None
    prior: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    n_trees: int = 20,
    depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the lexicon, trees and calibrator on at most ``max_training_rows`` labelled texts.

    ``labels`` has ``doc_id`` and a 0/1 ``label``; see :func:`labelled_sample` for edge cases. If
    either class is missing, the model always predicts the smoothed positive rate, which is 0.5 for
    an empty sample. If the training and calibration splits do not each contain both classes, the
    full sample is used for both.
    """
    fold_expr = (F.col("draw") % FOLDS).cast("int")
    sample_df = materialize(
        labelled_sample(docs, labels, max_training_rows, seed).withColumn(
            "fold", fold_expr
        )
    )
    label_counts = np.zeros((FOLDS, 2), np.int64)
    for fold, label, count in sample_df.groupBy("fold", "label").count().collect():
        label_counts[fold, label] = count
    prior = float((label_counts[:, 1].sum() + 1) / (label_counts.sum() + 2))
    if not label_counts.any(axis=0).all():
        return ToxicityModel(Lexicon(), None, prior)

    lexicon, out_of_fold_lexicons = _fit_lexicons(sample_df)

    def extract_features(texts: pa.Array, folds: pa.Array) -> list[pa.Array]:
        fold_rows = [np.flatnonzero(folds.to_numpy() == fold) for fold in range(FOLDS)]
        features = [
            extract_dense_features(texts.take(rows), lex)
            for rows, lex in zip(fold_rows, out_of_fold_lexicons)
        ]
        return [
            matrix_to_list_array(
                np.concatenate(features)[np.argsort(np.concatenate(fold_rows))]
            )
        ]

    features_df = annotate(
        sample_df, extract_features, "features array<double>", "fold"
    ).drop("text")
    # A single sorted partition makes training reproducible on any cluster. This is safe because the
    # sample size is bounded.
    sorted_df = features_df.repartition(1).sortWithinPartitions("draw")
    vectorized_df = materialize(
        sorted_df.withColumn("features", array_to_vector("features"))
    )
    training_df = calibration_df = vectorized_df
    if label_counts[0].all() and label_counts[1:].any(axis=0).all():
        training_df = vectorized_df.where("fold > 0")
        calibration_df = vectorized_df.where("fold = 0")

    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.2, maxBins=64, seed=seed
    )
    gbt_model = gbt.setMinWeightFractionPerNode(0.001).fit(training_df)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    stages = [gbt_model, isotonic.fit(gbt_model.transform(calibration_df))]
    return ToxicityModel(lexicon, PipelineModel(stages), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the row's full text.

    Null texts are scored as empty strings, with all-zero features. Returns one row per input row.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.prior))
    lexicon = model.lexicon

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_list_array(extract_dense_features(texts, lexicon))]

    # Pack the input columns into a struct to avoid name collisions with MLlib's output columns.
    packed_df = docs.drop("score").select(F.struct("*").alias("row"), "text")
    features_df = annotate(packed_df, extract_features, "features array<double>")
    scored_df = model.trees.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return scored_df.select("row.*", "score")


def _fit_lexicons(sample_df: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on the full sample and an out-of-fold lexicon for each fold."""
    counts_df = materialize(
        aggregate_corpus_counts(
            sample_df,
            _count_document_frequencies,
            "word string, cell int",
            F.expr("2 * fold + label"),
        )
    )
    cell_counts_expr = F.array(
        *(total(F.when(F.col("cell") == cell, F.col("n"))) for cell in range(2 * FOLDS))
    )
    cell_totals = np.reshape(counts_df.agg(cell_counts_expr).first()[0], (FOLDS, 2))
    word_counts_df = counts_df.groupBy("word").agg(
        cell_counts_expr.alias("cells"),
        F.sum("n").alias("n"),
        F.sum(F.expr("n * (cell % 2)")).alias("toxic"),
    )
    candidates_df = word_counts_df.where(
        (F.col("toxic") >= 3) & (4 * F.col("toxic") >= F.col("n"))
    )
    top_words = (
        top_n_by_count(candidates_df, "toxic", "word", MAX_LEXICON_WORDS)
        .toArrow()
        .sort_by("word")
    )
    cell_counts = (
        top_words["cells"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS, 2)
    )

    def build_lexicon(folds: np.ndarray) -> Lexicon:
        observed = cell_counts[:, folds].sum(axis=1)
        label_totals = cell_totals[folds].sum(axis=0) + 1
        doc_freq = observed.sum(axis=1).clip(min=1)
        expected = np.outer(doc_freq, label_totals / label_totals.sum())
        g_statistic = 2 * (observed * np.log(observed.clip(min=1) / expected)).sum(
            axis=1
        )
        g_statistic[observed[:, 1] <= expected[:, 1]] = 0
        tier_masks = (
            (observed[:, 1] >= min_rate * doc_freq) & (g_statistic >= min_g)
            for min_rate, min_g in (STRONG, WEAK)
        )
        return Lexicon(
            *(tuple(top_words["word"].filter(mask).to_pylist()) for mask in tier_masks)
        )

    fold_ids = np.arange(FOLDS)
    return build_lexicon(fold_ids), [
        build_lexicon(fold_ids[fold_ids != fold]) for fold in fold_ids
    ]


def _count_document_frequencies(texts: pa.Array, cells: pa.Array) -> list:
    """Count the texts containing each word and stem per cell, where a cell is a (fold, label) pair."""
    words, _ = normalize_words(texts)
    rows, word_ids, _ = words.tally(np.arange(len(texts)))
    forms = lexicon_entry_forms(words.distinct)
    entries = pa.concat_arrays(forms).dictionary_encode()
    form_ids = entries.indices.to_numpy().astype(np.int64).reshape(len(forms), -1)
    entry_ids, entry_rows = np.divmod(
        np.unique(form_ids[:, word_ids] * len(texts) + rows), len(texts)
    )
    pair_keys, counts = np.unique(
        entry_ids * 2 * FOLDS + cells.to_numpy()[entry_rows], return_counts=True
    )
    return [
        entries.dictionary.take(pair_keys // (2 * FOLDS)),
        pair_keys % (2 * FOLDS),
        counts,
    ]
