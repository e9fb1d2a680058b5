"""Build a training mix from raw documents in five stages, persisting each stage's output.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages preserve input columns, including extra ones, and return empty output for empty input.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.frames import named
from staysift.llm.decontamination import drop_contaminated
from staysift.llm.documents import filter_by_result
from staysift.llm.language import fit_profiles, identify_language
from staysift.llm.mixing import apply_mix, plan_mix
from staysift.llm.pii import fit_tagger, redact_pii
from staysift.llm.queries import SOURCE_WEIGHTS
from staysift.llm.simhash import drop_near_duplicates
from staysift.llm.tables import rebalance_skewed_scan, read_benchmark, read_documents
from staysift.session import build_session, new_scratch_path
from staysift.sources.stored import StoredTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language.

    Detection uses only the text, so a null or incorrect ``lang`` does not cause a row to be
    dropped. Duplicate rows are preserved.
    """
    profiles = fit_profiles(docs)
    return filter_by_result(
        docs, lambda df: identify_language(df, profiles), "accepted"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Null and blank texts form one cluster. A null id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null texts and clean duplicates are preserved."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    redacted_df = redact_pii(docs, fit_tagger(docs))
    with_length_df = redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return with_length_df.select(*map(named, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times, indexed by ``copy``, to match source weights.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's result is written as Parquet under ``output``, which defaults to a new directory in
    shared storage. Rerunning with the same ``output`` resumes an interrupted run after its last
    completed stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{output}/{name}")
        if stage_table.latest() is None:
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = rebalance_skewed_scan(stage_table.read())
    return stage_table.read()


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; finished ones are reused"
    )
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.tables, arguments.output).count():,} rows in the mix"
    )
