"""Model inference on text. These operators never shuffle, so they also work on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.frames import named, with_column_evaluated_once
from staysift.functions import sparse
from staysift.functions.basics import evaluate_once, timestamp_literal
from staysift.functions.bins import array_sum
from staysift.functions.text import has_content
from staysift.model import Model
from staysift.operators.features import map_tfidf_batches

# Display labels for predictions 1 and 0.
DECEPTIVE_VERDICT = "Deceptive / Fake"
TRUTHFUL_VERDICT = "Truthful / Real"
DISPLAY_DECIMALS = 3


def scores(model: Model, text: Column | str = "text") -> Column:
    """Return the array of linear scores. Texts with no in-vocabulary terms get the intercepts."""
    return map_tfidf_batches(
        model.vocabulary,
        text,
        "array<double>",
        sparse.as_scores,
        model.coefs,
        model.intercepts,
    )


def deception_score(model: Model, text: Column | str = "text") -> Column:
    """Return a binary model's log odds that the text is deceptive."""
    return scores(model, text)[0] * model.deceptive_sign


def classify(df: DataFrame, model: Model) -> DataFrame:
    """Add ``probabilities``, in the model's class order, and ``predicted``, the most likely class.

    Ties resolve to the first class in that order.
    """
    logits = F.col("_scores")
    if model.is_binary:
        logits = F.array_prepend(logits, 0.0)
    scored = with_column_evaluated_once(df, "_scores", scores(model))
    scored = scored.withColumn("_best", F.array_max(logits))
    exp_logits = F.transform(logits, lambda score: F.exp(score - F.col("_best")))
    softmax = evaluate_once(
        array_sum(exp_logits, "double"),
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )
    best_index = F.array_position(logits, F.col("_best")).cast("int") - 1
    output_cols = {
        "probabilities": softmax,
        "predicted": F.get(F.lit(list(model.classes)), best_index),
    }
    return scored.withColumns(output_cols).drop("_scores", "_best")


def class_probability(model: Model, label: Column) -> Column:
    """Return the label's probability from :func:`classify`, or 0 if the model lacks that class."""
    index = (
        F.array_position(F.lit(list(model.classes)), label.cast("string")).cast("int")
        - 1
    )
    return F.coalesce(F.get("probabilities", index), F.lit(0.0))


def predict_binary(df: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` (1 if deceptive, otherwise 0) and the unrounded ``p_deceptive``."""
    return _with_predictions(
        with_column_evaluated_once(df, "_score", deception_score(model))
    )


def predict_with_coverage(df: DataFrame, model: Model) -> DataFrame:
    """Like :func:`predict_binary`, adding vocabulary coverage (``known_share``) in one pass."""
    sign = model.deceptive_sign
    analyzer = model.analyzer
    score_and_coverage = map_tfidf_batches(
        model.vocabulary,
        "text",
        "struct<score: double, known_share: double>",
        sparse.as_score_and_known_share,
        sign * model.coefs[:, 0],
        sign * model.intercepts[0],
        range(analyzer.ngram_min, analyzer.ngram_max + 1),
    )
    return _with_predictions(
        df.select(
            "*",
            F.inline_outer(F.array(score_and_coverage)).alias("_score", "known_share"),
        )
    )


def predict_with_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Like :func:`predict_binary`, with a row per ``model_name``. Reads and tokenises text once."""
    model_scores = (
        F.struct(
            F.lit(model.name).alias("model_name"),
            deception_score(model).alias("_score"),
        )
        for model in models
    )
    scored = df.withColumn("_calls", F.array(*model_scores))
    return _with_predictions(scored.select("*", F.inline("_calls")).drop("_calls"))


def predict_by_release(
    df: DataFrame, models: Sequence[Model], time_col: str
) -> DataFrame:
    """Like :func:`predict_binary`, using the latest model released as of each row's ``time_col``.

    Adds ``model_name``. Release time ties resolve to the name that sorts first. Rows from before
    the first release get nulls. Each text is tokenised only for the model that scores it.
    """
    released_models = sorted(
        (m for m in models if m.released_at), key=lambda m: m.name, reverse=True
    )
    name = F.lit(None).cast("string")
    score = F.lit(None).cast("double")
    for model in sorted(released_models, key=lambda m: m.released_at):
        name = F.when(
            F.col(time_col) >= timestamp_literal(model.released_at), model.name
        ).otherwise(name)
        is_active = F.col("model_name") == model.name
        masked_text = F.when(is_active, F.col("text"))
        score = F.when(is_active, deception_score(model, masked_text)).otherwise(score)
    return _with_predictions(
        with_column_evaluated_once(df.withColumn("model_name", name), "_score", score)
    )


def verdicts(df: DataFrame, model: Model, id_column: str) -> DataFrame:
    """Return the display verdict and both rounded class probabilities for each non-blank text."""
    verdict = F.when(F.col("prediction") == 1, DECEPTIVE_VERDICT).otherwise(
        TRUTHFUL_VERDICT
    )
    texts = df.where(has_content("text")).select(named(id_column), "text")
    return predict_binary(texts, model).select(
        named(id_column),
        "prediction",
        verdict.alias("verdict"),
        F.bround(1 - F.col("p_deceptive"), DISPLAY_DECIMALS).alias("p_truthful"),
        F.bround("p_deceptive", DISPLAY_DECIMALS).alias("p_deceptive"),
    )


def reasons(model: Model, limit: int, text: Column | str = "text") -> Column:
    """Return the ``limit`` (term, contribution) pairs that most increase a flagged text's score.

    Contributions are rounded to nine decimal places, and ties are broken by ascending term. The
    array is empty for texts that are not flagged.
    """
    sign = model.deceptive_sign
    return map_tfidf_batches(
        model.vocabulary,
        text,
        "array<struct<term: string, contribution: double>>",
        sparse.as_reasons,
        model.vocabulary.terms,
        sign * model.coefs[:, 0],
        sign * model.intercepts[0],
        limit,
    )


def score_to_prediction(score: Column) -> Column:
    """Return 1 if the deception score is positive, otherwise 0."""
    return (score > 0).cast("int")


def sigmoid(score: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-score))


def _with_predictions(scored: DataFrame) -> DataFrame:
    score = F.col("_score")
    output_cols = {
        "prediction": score_to_prediction(score),
        "p_deceptive": sigmoid(score),
    }
    return scored.withColumns(output_cols).drop("_score")
