"""Incrementally ingest delivered CSV files into the labelled corpus."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staysift.frames import cached, collect_at_most, create_local_dataframe
from staysift.operators import datasets
from staysift.operators.cleaning import clean_strictly
from staysift.plans.ingest import parse_listed_files
from staysift.sources import files
from staysift.sources.deliveries import (
    FILES_PER_BATCH,
    REVIEW_HEADER,
    small_file_settings,
    stream_paths,
    find_skipped_files,
)
from staysift.sources.stored import StoredTable
from staysift.streaming.runner import to_batches

CORPUS, QUARANTINE = "corpus", "quarantine"


def ingest_deliveries(
    spark: SparkSession,
    folder: str,
    output: str,
    header: Sequence[str] = REVIEW_HEADER,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the complete, trimmed records of each new file to ``<output>/corpus``.

    Rejected files are recorded with a reason in ``<output>/quarantine``. Spark skips empty and
    hidden files, so the folder is scanned for them at startup and in every batch that is not full.
    This avoids repeated directory listings during a backlog, when batches are full.
    """
    corpus_table = StoredTable(spark, f"{output}/{CORPUS}")
    quarantine_table = StoredTable(spark, f"{output}/{QUARANTINE}", keys=["path"])

    def quarantine_skipped_files() -> None:
        skipped_df = find_skipped_files(spark, folder, files.walk(spark, folder))
        if skipped_df is not None and quarantine_table.latest():
            skipped_df = skipped_df.join(
                quarantine_table.read(only=skipped_df.select("path")),
                "path",
                "left_anti",
            )
        if skipped_df is not None and not skipped_df.isEmpty():
            quarantine_table.upsert(skipped_df.withColumnRenamed("defect", "reason"))

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_files = collect_at_most(batch_df, FILES_PER_BATCH, "files in a batch")
        if len(new_files) < FILES_PER_BATCH:
            quarantine_skipped_files()
        # Spark readers treat paths as globs, so escape any glob metacharacters.
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in new_files]
        if not paths:
            return
        with small_file_settings(spark), cached(
            parse_listed_files(spark, paths, new_files)
        ) as parsed_df:
            status_df = datasets.with_status(parsed_df, header)
            quarantine_table.upsert(datasets.get_rejected_files(status_df), batch_tag)
            records_df = datasets.records(status_df, header, keep=["file_id"])
            corpus_table.append(clean_strictly(records_df, keep=["file_id"]), batch_tag)

    paths_df = stream_paths(spark, folder)
    quarantine_skipped_files()
    return to_batches(paths_df, process_batch, output, interval, "append")


def read_ingested_corpus(spark: SparkSession, output: str) -> DataFrame:
    """Read the ingested corpus, or return an empty DataFrame if no file has arrived yet."""
    corpus_table = StoredTable(spark, f"{output}/{CORPUS}")
    if corpus_table.latest():
        return corpus_table.read()
    return create_local_dataframe(
        spark, [], "file_id bigint, text string, label string"
    )
