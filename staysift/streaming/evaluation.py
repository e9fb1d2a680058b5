"""Evaluate screeners and the model against a stream of audits.

Neither job sets a watermark, because duplicates and join matches can arrive arbitrarily late.
Their state holds only IDs, timestamps and labels, never review text.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staysift.frames import materialize
from staysift.operators.evaluation import build_classification_report, count_label_pairs
from staysift.operators.joins import join_lookup
from staysift.operators.scoring import predict_binary
from staysift.operators.submissions import select_labelled_audits, select_scorable
from staysift.session import get_parallelism
from staysift.sources.models import load_model
from staysift.sources.stored import StoredTable
from staysift.streaming.runner import results, to_batches

# Target rows per side in each tile of the salted join between a post's audits and versions.
TILE_ROWS = 256

# A time bucket in the event log gets its own partition directory at about this many rows.
SLOT_ROWS = 10_000


def stream_audit_report(
    audits: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a cumulative classification report over audits deduplicated by ``audit_id``."""
    report_table = results(audits.sparkSession, output)
    deduplicated_df = audits.select("audit_id", "actual", "predicted").dropDuplicates(
        ["audit_id"]
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        report_table.replace(
            build_classification_report(materialize(batch_df)), tag=batch_tag
        )

    return to_batches(
        count_label_pairs(deduplicated_df), process_batch, output, interval, "complete"
    )


def join_audits_with_verdicts(
    audits: DataFrame,
    feed: DataFrame,
    model_location: str,
    output: str,
    model_name: str | None = None,
    days: int = 14,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each audit label to the predictions for matching post versions and append the pairs.

    A version matches if it was received in the ``days`` leading up to the audit decision.

    A stream-stream join would need unbounded state. Events are logged in ``<output>/seen``
    instead, and each batch reads back only its own posts from the same or adjacent time buckets.
    """
    spark = feed.sparkSession
    model = load_model(spark, model_location, model_name)
    event_log = StoredTable(
        spark, f"{output}/seen", ["slot", "post_id", "is_audit", "id"], SLOT_ROWS
    )
    pairs_table = results(spark, output)

    audit_events_df = select_labelled_audits(audits).selectExpr(
        "true", "audit_id", "post_id", "decided_at", "label"
    )
    version_events_df = predict_binary(
        select_scorable(feed, ["post_id", "received_at"]), model
    ).selectExpr("false", "submission_id", "post_id", "received_at", "prediction")
    events_df = (
        audit_events_df.union(version_events_df)
        .toDF("is_audit", "id", "post_id", "time", "call")
        .withColumn("slot", F.floor(F.unix_date(F.to_date("time")) / days))
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_df = materialize(batch_df.distinct())
        existing_df = new_df.limit(0)
        if event_log.latest():
            existing_df = materialize(_find_related_events(event_log, new_df))
            new_df = materialize(
                new_df.join(existing_df, ["is_audit", "id"], "left_anti")
            )
        # Write the event log last so that a retry after a partial failure finds the same pairs.
        pairs_table.append(find_new_pairs(new_df, existing_df, days), batch_tag)
        event_log.upsert(new_df, batch_tag)

    return to_batches(events_df, process_batch, output, interval, "append")


def find_new_pairs(new_df: DataFrame, existing_df: DataFrame, days: int) -> DataFrame:
    """Return the audit-version pairs in which at least one event is new.

    Skewed posts are salted into a grid of tiles. Each audit is replicated across one grid row and
    each version across one grid column, so every pair joins once and no task gets the whole post.
    """
    events_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )
    is_audit = F.col("is_audit")
    is_new = F.col("is_new")
    grid_sizes_df = events_df.groupBy("post_id").agg(
        F.ceil(F.count_if(is_audit) / TILE_ROWS).alias("height"),
        F.ceil(F.count_if(~is_audit) / TILE_ROWS).alias("width"),
    )
    salted_df = join_lookup(
        events_df, grid_sizes_df.where("height * width > 1"), ["post_id"], "left"
    )
    for axis, size_column, is_hashed_side in (
        ("row", "height", is_audit),
        ("column", "width", ~is_audit),
    ):
        n_salts = F.coalesce(size_column, F.lit(1))
        salts = F.when(is_hashed_side, F.array(F.pmod(F.xxhash64("id"), n_salts)))
        salted_df = salted_df.withColumn(
            axis, F.explode(salts.otherwise(F.sequence(F.lit(0), n_salts - 1)))
        )
    existing_audit_pairs_df = _join_by_time_bucket(
        salted_df.where(~is_new), salted_df.where(is_new), days
    )
    return _join_by_time_bucket(salted_df.where(is_new), salted_df, days).union(
        existing_audit_pairs_df
    )


def _find_related_events(seen: StoredTable, events_df: DataFrame) -> DataFrame:
    """Read the logged events that could be duplicates of, or join matches for, ``events_df``."""
    nearby_buckets = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias(
        "slot"
    )
    return seen.read(only=events_df.select(nearby_buckets, "post_id").distinct())


def _join_by_time_bucket(
    audit_source_df: DataFrame, version_source_df: DataFrame, days: int
) -> DataFrame:
    """Range-join each audit to versions in the same or the previous time bucket."""
    join_keys = ["post_id", "slot", "row", "column"]
    n_partitions = get_parallelism(audit_source_df.sparkSession)
    candidate_buckets = F.explode(F.array(F.col("slot") - 1, "slot"))
    # Small inputs can fan out into many pairs, so fix the partition count to avoid AQE coalescing.
    audits_df = (
        audit_source_df.where("is_audit")
        .withColumn("slot", candidate_buckets)
        .repartition(n_partitions, *join_keys)
    )
    versions_df = version_source_df.where("NOT is_audit").repartition(
        n_partitions, *join_keys
    )
    decided_at = F.col("audit.time")
    return (
        audits_df.alias("audit")
        .join(versions_df.alias("version"), join_keys)
        .where(
            F.col("version.time").between(decided_at - timedelta(days=days), decided_at)
        )
        .select("audit.id", "version.id", "audit.call", "version.call")
        .toDF("audit_id", "submission_id", "actual", "prediction")
    )
