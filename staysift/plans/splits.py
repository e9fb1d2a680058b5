"""Persist train/test splits for downstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError
from staysift.operators import cleaning
from staysift.operators.splitting import count_rows_per_class, stratified_split
from staysift.plans.ingest import RawTable
from staysift.session import run_concurrently
from staysift.settings import SplitSettings
from staysift.sources.stored import StoredTable

log = logging.getLogger(__name__)


def store_split(corpus: DataFrame, location: str, tag: str = "") -> None:
    """Write the corpus in one commit, partitioned by ``split``, overwriting any existing split."""
    StoredTable(corpus.sparkSession, location).replace(
        corpus, partition_by=["split"], tag=tag
    )


def read_split(
    spark: SparkSession, location: str, split_name: str | None = None
) -> DataFrame:
    """Read a stored split, optionally pruned to its ``train`` or ``test`` partition."""
    corpus = StoredTable(spark, location).read()
    return corpus.where(F.col("split") == split_name) if split_name else corpus


def preprocess(
    spark: SparkSession,
    source: RawTable,
    output: str,
    settings: SplitSettings = SplitSettings(),
    tag: str = "",
) -> DataFrame:
    """Apply strict cleaning to a raw table, split it, write it to ``output`` and read it back."""
    store_split(
        cleaning.preprocess(source.read(spark), source.id_column, settings), output, tag
    )
    return read_split(spark, output)


def split_for_runs(
    corpus: DataFrame, id_column: str, runs: Mapping[str, Mapping], output: str
) -> dict[str, str]:
    """Write one split of the corpus per run under ``output`` and return the paths by run name.

    Runs with invalid split settings are skipped with a warning.
    """
    valid_settings = {}
    for name, values in runs.items():
        try:
            valid_settings[name] = SplitSettings.of(values)
        except InvalidSettingsError as exc:
            log.warning("not splitting for run %s: %s", name, exc)
    locations = {
        name: f"{output}/run-{quote(name, safe='')}" for name in valid_settings
    }
    class_counts = count_rows_per_class(corpus)

    def write_run_split(name: str) -> None:
        store_split(
            stratified_split(corpus, id_column, valid_settings[name], class_counts),
            locations[name],
        )

    run_concurrently(
        corpus.sparkSession, [partial(write_run_split, name) for name in valid_settings]
    )
    return locations
