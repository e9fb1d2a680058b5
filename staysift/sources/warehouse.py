"""Read the review tables, each stored as ``<name>.parquet`` under one root directory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.errors import MissingInputError
from staysift.frames import collect_at_most, leaves_slots_idle, rebalance_scan
from staysift.session import get_parallelism
from staysift.sources import files

# Tables with a fixed schema. Labelled exports are omitted because their schema is inferred.
SCHEMAS = {
    "review_feed": (
        "submission_id bigint, post_id bigint, submitted_at timestamp_ntz, "
        "received_at timestamp_ntz, hotel string, channel string, market string, "
        "verified boolean, nights int, price double, rating int, typing_seconds double, "
        "form_version int, text string"
    ),
    "review_audits": (
        "audit_id bigint, post_id bigint, screener string, predicted string, actual string, "
        "decided_at timestamp_ntz"
    ),
    "review_files": (
        "file_id bigint, dataset string, file_name string, delivered_at timestamp_ntz, "
        "csv_text string"
    ),
    "holdout_reviews": "holdout_id bigint, text string, label int",
    "stored_models": (
        "model_name string, classes array<string>, intercepts array<double>, ngram_min int, "
        "ngram_max int, released_at timestamp_ntz"
    ),
    "stored_terms": "model_name string, term string, idf double, coefs array<double>",
    "stop_words": "word string",
    "run_settings": (
        "run_name string, test_size double, random_state int, max_features int, ngram_min int, "
        "ngram_max int, max_iter int"
    ),
}

# Row limit for the manually maintained tables: stop words, settings and model names.
MAX_LIST_ROWS = 100_000

# By default a file stream ignores files that are a week older than the newest one it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}

# Limit the micro-batch size so that an interruption during a backlog loses little work.
BATCH_BYTES_PER_SLOT = 512 << 20


@dataclass(frozen=True)
class Warehouse:
    """Reader for the tables under ``root``, each of which is a Parquet file or directory."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(
            files.require_path(self.spark, self.path(name), f"table {name}")
        )

    def texts(self, name: str) -> DataFrame:
        """Read a table and rebalance it so that tokenisation uses every task slot."""
        return rebalance_scan(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Read a fixed-schema table as a file stream."""
        # The file source requires a directory or a glob, and only a glob can match a single file.
        folder, _, file_name = files.require_path(
            self.spark, self.path(name), name
        ).rpartition("/")
        batch_bytes = BATCH_BYTES_PER_SLOT * get_parallelism(self.spark)
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, **LATE_FILE_OPTIONS
        )
        return reader.schema(SCHEMAS[name]).parquet(f"{folder}/{{{file_name}}}")

    def text_stream(self, name: str) -> DataFrame:
        """The streaming counterpart of :meth:`texts`."""
        stream_df = self.stream(name)
        parallelism = get_parallelism(self.spark)
        return (
            stream_df.repartition(parallelism)
            if leaves_slots_idle(self.table(name))
            else stream_df
        )

    def stop_words(self) -> tuple[str, ...]:
        return collect_sorted_words(self.table("stop_words"))

    def run_settings(self, *names: str) -> dict[str, dict[str, Any]]:
        """Return unvalidated settings keyed by run name, for the given runs or else all runs."""
        settings_df = self.table("run_settings")
        if names:
            settings_df = settings_df.where(F.col("run_name").isin(*names))
        rows = collect_at_most(settings_df, MAX_LIST_ROWS, "rows of settings")
        settings_by_run = {row.run_name: row.asDict() for row in rows}
        if missing := set(names) - set(settings_by_run):
            raise MissingInputError(
                f"no run settings named {sorted(missing)} in {self.root}"
            )
        return {
            name: settings_by_run[name] for name in names or sorted(settings_by_run)
        }


def collect_sorted_words(words_df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct, non-null values of the ``word`` column in sorted order."""
    rows = collect_at_most(
        words_df.select("word").dropna(), MAX_LIST_ROWS, "stop words"
    )
    return tuple(sorted({row.word for row in rows}))
