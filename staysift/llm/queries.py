"""Queries that run each operator on a folder of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.llm.decontamination import flag_contaminated
from staysift.llm.language import fit_profiles, identify_language
from staysift.llm.licenses import scan_licenses
from staysift.llm.mixing import plan_mix
from staysift.llm.pii import find_pii, fit_tagger
from staysift.llm.pii_patterns import PATTERN_KINDS
from staysift.llm.quality_classifier import fit_quality_model, score_quality
from staysift.llm.quality_rules import apply_quality_rules, fit_references
from staysift.llm.repeats import remove_duplicate_substrings
from staysift.llm.simhash import near_duplicate_groups
from staysift.llm.tables import in_fold, read_benchmark, read_documents, read_labels
from staysift.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document, cycling source weights 1, 2 and 3."""
    plan = plan_mix(read_documents(spark, folder), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count metrics, language reference distances and ``kept`` flag."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    return apply_quality_rules(docs, fit_references(docs)).drop("text", "lang")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_documents(spark, folder)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def format_spans(spans: Column | str) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(strings, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return find_pii(docs, fit_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` fold from training."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold(2, 4))
    predictions = identify_language(docs, fit_profiles(docs.where("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest similarity."""
    base_matches = F.filter("matches", lambda match: match.base)

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.start).cast("bigint").alias("first_word"),
        F.array_max(base_matches.start).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, training without ``held_out`` labels."""
    docs = read_documents(spark, folder)
    model = fit_quality_model(docs, _training_labels(spark, folder, "quality"))
    return _predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and identify benchmark items in each document, verbatim or with substituted values."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    flagged = flag_contaminated(docs, read_benchmark(spark, folder))
    return flagged.select("doc_id", "contaminated", *flagged.columns[2:-1])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without ``held_out`` labels."""
    docs = read_documents(spark, folder)
    model = fit_toxicity_model(docs, _training_labels(spark, folder, "toxic"))
    return _predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes."""
    return remove_duplicate_substrings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_labels(spark, folder, label_col).where(~in_fold(0, 5))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)
