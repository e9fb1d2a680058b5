"""Scoring jobs: score a full table, or incrementally maintain the latest verdict per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.frames import materialize, rebalance_scan
from staysift.model import Model
from staysift.operators import isotonic
from staysift.operators.scoring import predict_binary, verdicts
from staysift.operators.submissions import (
    get_latest_verdicts,
    score_unique_submissions,
    version,
)
from staysift.sources.models import load_model
from staysift.sources.stored import StoredTable


def score_table(
    reviews: DataFrame,
    model_location: str,
    output: str,
    model_name: str | None = None,
    id_column: str = "submission_id",
    deceptive_class: str | None = None,
) -> DataFrame:
    """Score every review with non-blank ``text`` and overwrite ``output`` with the verdicts.

    Duplicate rows produce a single verdict. Returns the stored table.
    """
    spark = reviews.sparkSession
    model = load_model(spark, model_location, model_name, deceptive_class)
    table = StoredTable(spark, output)
    table.replace(verdicts(reviews, model, id_column).distinct())
    return table.read()


def calibrate_scores(
    feed: DataFrame, holdout: DataFrame, model: Model, output: str
) -> DataFrame:
    """Return each submission's raw (``p_raw``) and calibrated (``p_corrected``) probability.

    The isotonic mapping is fitted on ``holdout`` only, written to ``output``, then read back and
    applied.
    """
    mapping_table = StoredTable(feed.sparkSession, output)
    mapping_table.replace(isotonic.fit_isotonic_mapping(predict_binary(holdout, model)))
    raw_scores = score_unique_submissions(feed, model).select(
        "submission_id", isotonic.raw_probability()
    )
    return raw_scores.select(
        "*", isotonic.calibrate_probability(mapping_table.read(), "p_raw")
    )


class VerdictTable(StoredTable):
    """A table keyed by ``post_id`` that holds the verdict for each post's latest submission.

    A row is only replaced by a later submission, so upserts are idempotent and the result does not
    depend on how the feed is batched or on the order of the batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, keys=["post_id"])

    def apply(self, batch_df: DataFrame, model: Model) -> None:
        """Score a batch of submissions and upsert those that are now the latest for their post."""
        self.upsert(self.changes(rebalance_scan(batch_df), model).drop("replaced"))

    def changes(self, batch_df: DataFrame, model: Model) -> DataFrame:
        """Return the rows a batch would upsert, with the old row in ``replaced`` (null if new)."""
        incoming_df = get_latest_verdicts(batch_df, model)
        if not self.latest():
            return incoming_df.withColumn(
                "replaced", F.when(F.lit(False), F.struct("*"))
            )
        incoming_df = materialize(incoming_df)
        existing_df = self.read(only=incoming_df.select("post_id")).select(
            "post_id",
            version().alias("stored_version"),
            F.struct("*").alias("replaced"),
        )
        should_upsert = F.col("replaced").isNull() | (
            version() > F.col("stored_version")
        )
        return (
            incoming_df.join(existing_df, "post_id", "left")
            .where(should_upsert)
            .drop("stored_version")
        )
