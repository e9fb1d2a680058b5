"""Score a stream of submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staysift.frames import materialize
from staysift.operators.scoring import verdicts
from staysift.plans.scoring import VerdictTable
from staysift.sources.models import load_model
from staysift.streaming.runner import results, to_batches, write_parquet_stream

VERDICTS = "verdicts"


def score_stream(
    feed: DataFrame,
    model_location: str,
    output: str,
    model_name: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a verdict for every row with non-blank text to ``<output>/verdicts``.

    The model is loaded and broadcast once, and the query is stateless.
    """
    model = load_model(feed.sparkSession, model_location, model_name)
    return write_parquet_stream(
        verdicts(feed, model, "submission_id"), output, VERDICTS, interval
    )


def count_hotel_verdicts(
    feed: DataFrame,
    model_location: str,
    output: str,
    model_name: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain total and flagged post counts per hotel, using each post's latest submission.

    ``<output>/posts`` stores each post's current verdict. An edit retracts the previous
    contribution and adds the new one, so a batch updates only the affected hotels.
    """
    spark = feed.sparkSession
    model = load_model(spark, model_location, model_name)
    posts_table = VerdictTable(spark, f"{output}/posts")
    hotels_table = results(spark, output, ["hotel"])

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        changes_df = materialize(posts_table.changes(batch_df, model))
        counts_df = _count_deltas(changes_df, 1).unionByName(
            _count_deltas(changes_df.select("replaced.*"), -1)
        )
        if hotels_table.latest():
            counts_df = counts_df.unionByName(
                hotels_table.read(only=counts_df.select("hotel").distinct())
            )
        sums = (F.sum(name).alias(name) for name in ("n_posts", "n_flagged"))
        # Write the posts table last so that a retry after a partial failure finds the same changes.
        hotels_table.upsert(counts_df.groupBy("hotel").agg(*sums), batch_tag)
        posts_table.upsert(changes_df.drop("replaced"), batch_tag)

    submissions_df = feed.select(
        "submission_id", "post_id", "submitted_at", "hotel", "text"
    )
    return to_batches(submissions_df, process_batch, output, interval, "append")


def read_hotel_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts from :func:`count_hotel_verdicts` for hotels that have posts."""
    counts_df = results(spark, output).read().where(F.col("n_posts") > 0)
    return counts_df.withColumn("flagged_share", F.try_divide("n_flagged", "n_posts"))


def _count_deltas(posts_df: DataFrame, sign: int) -> DataFrame:
    return posts_df.dropna(subset="hotel").select(
        "hotel",
        F.lit(sign).alias("n_posts"),
        (sign * F.col("prediction")).alias("n_flagged"),
    )
