"""Operators for the review submission feed and moderator audits.

A *submission* is one version of a *post*. Both tables may contain duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysift.frames import leaves_slots_idle, materialize, rebalance_scan
from staysift.functions.labels import binary_label
from staysift.functions.text import has_content
from staysift.model import Model
from staysift.operators.joins import (
    broadcast_if_small,
    join_lookup,
    with_bloom_filter_flag,
)
from staysift.operators.ordering import RunningAggregate, with_running_aggregates
from staysift.operators.scoring import predict_binary
from staysift.session import get_parallelism


def select_scorable(feed: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Select ``submission_id``, the ``keep`` columns and ``text`` from rows with non-blank text."""
    return feed.where(has_content("text")).select("submission_id", *keep, "text")


def score_unique_submissions(
    feed: DataFrame, model: Model, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Score and deduplicate submissions, replacing text with ``prediction`` and ``p_deceptive``.

    Blank texts are skipped. Duplicates get identical scores, so they are dropped after scoring to
    avoid shuffling the text.
    """
    return predict_binary(select_scorable(feed, keep), model).drop("text").distinct()


def deduplicate_submissions(
    feed: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate submissions, keeping the text. Use when downstream output is larger than the text.

    Duplicate ids are found from the id column alone, and only potential duplicates are shuffled. If
    the feed needs repartitioning to fill the task slots anyway, it is deduplicated in that shuffle.
    """
    submissions = feed.select("submission_id", *keep, "text")
    if leaves_slots_idle(feed):
        return submissions.repartition(
            get_parallelism(feed.sparkSession), "submission_id"
        ).distinct()
    duplicate_ids = feed.groupBy("submission_id").count().where(F.col("count") > 1)
    flagged_df = with_bloom_filter_flag(
        submissions, duplicate_ids, "submission_id", "_repeats"
    )
    deduplicated_df = flagged_df.where("_repeats").distinct()
    return flagged_df.where("NOT _repeats").union(deduplicated_df).drop("_repeats")


def version() -> Column:
    """Return the sort key for a post's submissions: submission time (nulls first), then id."""
    return F.struct("submitted_at", "submission_id")


def get_latest_verdicts(feed: DataFrame, model: Model) -> DataFrame:
    """Return the latest scorable submission per ``post_id``, with its hotel and model verdict."""
    scored_df = predict_binary(
        select_scorable(feed, ["post_id", "submitted_at", "hotel"]), model
    )
    verdict = F.struct(
        "submitted_at", "submission_id", "hotel", "prediction", "p_deceptive"
    )
    latest_df = scored_df.groupBy("post_id").agg(
        F.max_by(verdict, version()).alias("latest")
    )
    return latest_df.select("post_id", "latest.*")


def summarize_flagged(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate flag counts per group, and the mean ``rating`` with and without flagged rows."""
    is_flagged = F.col("prediction") == 1
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_scored"),
        F.count_if(is_flagged).alias("n_flagged"),
        F.avg("prediction").alias("flagged_share"),
        F.avg("p_deceptive").alias("mean_p"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(~is_flagged, F.col("rating"))).alias("trusted_rating"),
    )


def detect_flag_spikes(
    weekly_df: DataFrame, key: str, lookback_weeks: int, min_g_statistic: float
) -> DataFrame:
    """Return the weeks in which a group's flag rate spikes above its trailing baseline.

    ``weekly_df`` is the output of :func:`summarize_flagged` grouped by ``key`` and ``week_start``.
    ``usual_share`` is the rate over the preceding ``lookback_weeks``. ``surprise`` is the G-test
    statistic for equality of the two rates, so smaller samples need a larger increase.
    """
    epoch_day = F.unix_date("week_start")
    lookback_window = (
        Window.partitionBy(key).orderBy(epoch_day).rangeBetween(-7 * lookback_weeks, -1)
    )
    current_counts = F.col("n_flagged"), F.col("n_scored")
    past_counts = F.col("past_flagged"), F.col("past_scored")

    def log_likelihood(n_flagged: Column, n_scored: Column) -> Column:
        return sum(
            F.zeroifnull(n * F.log(n / n_scored))
            for n in (n_flagged, n_scored - n_flagged)
        )

    pooled = log_likelihood(
        current_counts[0] + past_counts[0], current_counts[1] + past_counts[1]
    )
    g_statistic = 2 * (
        log_likelihood(*current_counts) + log_likelihood(*past_counts) - pooled
    )
    return (
        weekly_df.withColumn("past_flagged", F.sum("n_flagged").over(lookback_window))
        .withColumn("past_scored", F.sum("n_scored").over(lookback_window))
        .withColumns(
            {"usual_share": F.try_divide(*past_counts), "surprise": g_statistic}
        )
        .where(F.col("flagged_share") > F.col("usual_share"))
        .where(F.col("surprise") >= min_g_statistic)
        .select(
            key,
            "week_start",
            *current_counts,
            "flagged_share",
            "usual_share",
            "surprise",
        )
    )


def select_labelled_audits(audits: DataFrame) -> DataFrame:
    """Select completed audits that labelled the post deceptive (``label`` 1) or truthful (0)."""
    label = binary_label("actual").alias("label")
    return audits.select("audit_id", "post_id", "decided_at", label).dropna()


def with_submission_as_of_audit(
    labelled_audits: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add the post's most recently received ``submission_id`` as of each audit's ``decided_at``.

    Ties go to the greater id; the id is null if no submission had arrived. The as-of join uses a
    running maximum over time-ordered arrivals and decisions, which avoids a many-to-many join for
    posts with many of both.
    """
    audited_posts = broadcast_if_small(
        materialize(labelled_audits.select("post_id").distinct())
    )
    arrivals = feed.select(
        "post_id", F.col("received_at").alias("decided_at"), "submission_id"
    )
    arrivals = arrivals.join(audited_posts, "post_id", "left_semi")
    audit_events = labelled_audits.select(
        "post_id", "decided_at", F.lit(True).alias("is_decision")
    )
    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', decided_at)"
    )
    timeline = materialize(
        arrivals.unionByName(audit_events, allowMissingColumns=True)
        .groupBy("post_id", "decided_at")
        .agg(
            F.max("submission_id").alias("id"),
            F.max("is_decision").alias("is_decision"),
        )
        .withColumn("time", epoch_micros)
    )
    latest_arrival = RunningAggregate("arrival", ["post_id"], F.max)
    arrival = F.when(F.col("id").isNotNull(), F.struct("time", "id"))
    as_of_lookup = (
        with_running_aggregates(
            timeline.withColumn("arrival", arrival), "time", latest_arrival
        )
        .where("is_decision")
        .select(
            "post_id",
            "decided_at",
            F.col(latest_arrival.so_far)["id"].alias("submission_id"),
        )
    )
    return join_lookup(labelled_audits, as_of_lookup, ["post_id", "decided_at"])


def join_audits_to_texts(audits: DataFrame, feed: DataFrame) -> DataFrame:
    """Join deduplicated labelled audits to the audited ``text``, which is null if missing or blank."""
    matched_audits = materialize(
        with_submission_as_of_audit(select_labelled_audits(audits).distinct(), feed)
    )
    audited_ids = broadcast_if_small(matched_audits.select("submission_id"))
    texts = (
        select_scorable(feed).join(audited_ids, "submission_id", "left_semi").distinct()
    )
    return join_lookup(rebalance_scan(matched_audits), texts, ["submission_id"], "left")
