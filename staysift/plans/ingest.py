"""Ingestion of raw labelled reviews: load CSV deliveries and read any supported table format."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from staysift.errors import UnusableDataError
from staysift.frames import cached, materialize
from staysift.operators import csv_parsing, datasets
from staysift.sources import deliveries, files
from staysift.sources.deliveries import (
    CSV_EXTENSIONS,
    REVIEW_HEADER,
    is_compressed,
    small_file_settings,
)
from staysift.sources.stored import StoredTable

log = logging.getLogger(__name__)

RECORDS, QUARANTINE = "records", "quarantine"


def parse_folder(spark: SparkSession, path: str) -> DataFrame:
    """Parse every CSV file at or under ``path``. Unreadable files have ``defect`` set."""
    file_entries = list(files.walk(spark, path))
    parsed_df = parse_listed_files(spark, [path], file_entries)
    skipped_df = deliveries.find_skipped_files(spark, path, file_entries)
    return (
        parsed_df
        if skipped_df is None
        else parsed_df.unionByName(skipped_df, allowMissingColumns=True)
    )


def parse_listed_files(
    spark: SparkSession, paths: Sequence[str], file_entries: Sequence[files.FileEntry]
) -> DataFrame:
    """Parse files at or under ``paths``: small uncompressed files whole, the rest in parallel.

    ``file_entries`` is the listing of those paths and determines which readers are needed.
    """
    max_bytes = csv_parsing.MAX_WHOLE_FILE_BYTES
    line_dfs = []
    if any(size > max_bytes and not is_compressed(path) for path, size in file_entries):
        line_dfs.append(deliveries.read_large_files(spark, paths, max_bytes))
    if any(is_compressed(path) for path, _ in file_entries):
        line_dfs.append(deliveries.read_compressed_files(spark, paths))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    with_codecs = any(deliveries.may_need_codec(path) for path, _ in file_entries)
    small_files_df = deliveries.read_small_files(spark, paths, max_bytes, with_codecs)
    return csv_parsing.parse_files(
        small_files_df, reduce(union_by_name, line_dfs) if line_dfs else None
    )


def load_deliveries(
    spark: SparkSession, folder: str, output: str, header: Sequence[str] = REVIEW_HEADER
) -> int:
    """Load a folder of CSV files, overwriting any previous load, and return the row count.

    Records are written to ``<output>/records``. A file that is malformed, empty, hidden or has a
    mismatched header is rejected entirely and listed with the reason in ``<output>/quarantine``;
    the file itself is not moved.
    """
    records_table = StoredTable(spark, f"{output}/{RECORDS}")
    files.require_path(spark, folder, "folder of CSV files")
    with small_file_settings(spark), cached(parse_folder(spark, folder)) as parsed_df:
        status_df = datasets.with_status(parsed_df, header)
        StoredTable(spark, f"{output}/{QUARANTINE}").replace(
            datasets.get_rejected_files(status_df)
        )
        records_table.replace(datasets.records(status_df, header, keep=["file_id"]))
    n_rows = records_table.read().count()
    log.info("loaded %d rows from %s", n_rows, folder)
    return n_rows


@dataclass(frozen=True)
class RawTable:
    """A job's input source: Parquet, a stored table, or optionally compressed CSV files.

    ``id_column`` names the unique id column, if any. CSV with an explicit ``header`` is read as
    strings; otherwise the header comes from the first valid file and types are inferred from all
    records. Rejected files are listed in the ``quarantine`` table, or raise an error if it is unset.
    """

    path: str
    id_column: str | None = None
    is_csv: bool = False
    header: tuple[str, ...] | None = None
    quarantine: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        files.require_path(spark, self.path, "input table")
        if self.is_csv or self.path.lower().endswith(CSV_EXTENSIONS):
            return self._read_csv(spark)
        table = StoredTable(spark, self.path)
        return table.read() if table.latest() else spark.read.parquet(self.path)

    def checked_files(self, spark: SparkSession) -> DataFrame:
        """Return parsed CSV files with their status, quarantining or raising on rejected files."""
        with small_file_settings(spark):
            parsed_df = materialize(
                parse_folder(spark, files.require_path(spark, self.path, "CSV input"))
            )
        status_df = datasets.with_status(parsed_df, self.header)
        if self.quarantine:
            StoredTable(spark, self.quarantine).replace(
                datasets.get_rejected_files(status_df)
            )
        elif rejected_file := datasets.get_rejected_files(status_df).first():
            raise UnusableDataError(
                f"cannot read {rejected_file.path}: {rejected_file.reason}"
            )
        return status_df

    def _read_csv(self, spark: SparkSession) -> DataFrame:
        status_df = self.checked_files(spark)
        if self.header:
            return datasets.records(status_df, self.header)
        return datasets.extract_typed_records(status_df)


def load_exports(
    spark: SparkSession, path: str, output: str, header: Sequence[str]
) -> int:
    """Load the records of a bulk export with their ``file_name``, and return the row count.

    The export is a CSV file or a folder of them, optionally compressed. Unlike deliveries, its
    files form a single dataset, so any unreadable file raises an error.
    """
    status_df = RawTable(path, header=tuple(header)).checked_files(spark)
    table = StoredTable(spark, output)
    table.replace(datasets.records(status_df, header, keep=["file_name"]))
    n_rows = table.read().count()
    log.info("loaded %d rows from %s", n_rows, path)
    return n_rows
