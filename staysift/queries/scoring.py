"""Queries that score the submission feed with saved models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.functions.basics import period_start
from staysift.operators import scoring
from staysift.operators.ordering import top_n_per_group
from staysift.operators.probabilities import compute_model_agreement
from staysift.operators.samples import split_at_cutoff
from staysift.operators.submissions import (
    detect_flag_spikes,
    summarize_flagged,
    select_scorable,
    score_unique_submissions,
)
from staysift.plans import scoring as jobs
from staysift.queries.inputs import LIVE_MODEL_NAME, load_live_model
from staysift.session import new_scratch_path
from staysift.sources.models import load_binary_models, load_model, load_models
from staysift.sources.warehouse import Warehouse

SUSPECTS_PER_HOTEL = 10
REASONS_PER_VERDICT = 3
LOAD_CUTS = (date(2025, 2, 10), date(2025, 3, 24))
BURST_LOOK_BACK_WEEKS = 8
# G-test threshold: an increase this significant occurs by chance in about 1 in 2,000 hotel-weeks.
BURST_SURPRISE = 10.83


def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Score each submission and return its stored verdict and both class probabilities."""
    return jobs.score_table(
        _read_feed(spark, root),
        root,
        new_scratch_path(spark, "verdicts"),
        LIVE_MODEL_NAME,
    )


def correct_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Return each submission's probability before and after calibration on the holdout set."""
    holdout = Warehouse(spark, root).texts("holdout_reviews")
    output_path = new_scratch_path(spark, "mapping")
    return jobs.calibrate_scores(
        _read_feed(spark, root), holdout, load_live_model(spark, root), output_path
    )


def predict_multiclass(spark: SparkSession, root: str) -> DataFrame:
    """Return the probability of each review class for every submission."""
    model = load_model(spark, root, "kinds")
    classified = (
        scoring.classify(select_scorable(_read_feed(spark, root)), model)
        .drop("text")
        .distinct()
    )
    per_class = classified.select(
        "*", F.posexplode("probabilities").alias("index", "probability")
    )
    label = F.get(F.lit(list(model.classes)), "index")
    is_predicted = (label == F.col("predicted")).alias("is_predicted")
    return per_class.select(
        "submission_id", label.alias("label"), "probability", is_predicted
    )


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Count the predictions on which the live and candidate models agree and disagree."""
    models = load_models(spark, root, [LIVE_MODEL_NAME, "candidate"])
    scores = (scoring.deception_score(model).alias(model.name) for model in models)
    scored = select_scorable(_read_feed(spark, root)).select("submission_id", *scores)
    return compute_model_agreement(
        scored.dropDuplicates(["submission_id"]), LIVE_MODEL_NAME, "candidate"
    )


def score_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Score each submission with the model that was in production when it was received."""
    models = load_binary_models(spark, root, released=True)
    texts = select_scorable(_read_feed(spark, root), ["received_at"])
    scored = scoring.predict_by_release(texts, models, "received_at")
    return scored.select(
        "submission_id", "model_name", "prediction", "p_deceptive"
    ).distinct()


def score_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Score and upsert the feed in incremental batches, then return each post's latest verdict."""
    table = jobs.VerdictTable(spark, new_scratch_path(spark, "posts"))
    model = load_live_model(spark, root)
    remaining = Warehouse(spark, root).table("review_feed")
    for cutoff in LOAD_CUTS:
        batch, remaining = split_at_cutoff(remaining, "received_at", cutoff)
        table.apply(batch, model)
    table.apply(remaining, model)
    return table.read().drop("submitted_at")


def hotel_flagged_share(spark: SparkSession, root: str) -> DataFrame:
    """Summarize flagged reviews per hotel and week, with the mean rating with and without them."""
    feed = _read_feed(spark, root).where(
        "hotel IS NOT NULL AND submitted_at IS NOT NULL"
    )
    passthrough_columns = ["hotel", period_start("submitted_at"), "rating"]
    scored = score_unique_submissions(
        feed, load_live_model(spark, root), passthrough_columns
    )
    return summarize_flagged(scored, ["hotel", "week_start"])


def hotel_flag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Detect weeks in which a hotel's share of flagged reviews spikes above its recent baseline."""
    weekly = hotel_flagged_share(spark, root)
    return detect_flag_spikes(weekly, "hotel", BURST_LOOK_BACK_WEEKS, BURST_SURPRISE)


def top_suspects_per_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Return each hotel's highest-scoring flagged submissions, ranked for moderation."""
    feed = _read_feed(spark, root).where("hotel IS NOT NULL")
    flagged = (
        score_unique_submissions(
            feed, load_live_model(spark, root), ["hotel", "post_id"]
        )
        .where(F.col("prediction") == 1)
        .withColumn("p_deceptive", F.bround("p_deceptive", 6))
    )
    order_by = [F.desc("p_deceptive"), "submission_id"]
    ranked = top_n_per_group(
        flagged, ["hotel"], order_by, SUSPECTS_PER_HOTEL, "suspect_rank"
    )
    return ranked.select(
        "hotel", "suspect_rank", "submission_id", "post_id", "p_deceptive"
    )


def explain_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return the terms that contribute most to each flagged submission's score."""
    top_terms = scoring.reasons(
        load_live_model(spark, root), REASONS_PER_VERDICT
    ).alias("reasons")
    return (
        select_scorable(_read_feed(spark, root))
        .select("submission_id", top_terms)
        .select("submission_id", F.posexplode("reasons").alias("position", "reason"))
        .select("submission_id", (F.col("position") + 1).alias("term_rank"), "reason.*")
        .distinct()
    )


def _read_feed(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).texts("review_feed")
