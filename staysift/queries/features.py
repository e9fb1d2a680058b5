"""Queries for tokenization, n-gram extraction and TF-IDF features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.frames import rebalance_scan
from staysift.functions import text
from staysift.model import Analyzer
from staysift.operators import features
from staysift.operators.submissions import deduplicate_submissions
from staysift.queries.inputs import load_live_model
from staysift.settings import TrainSettings
from staysift.sources.warehouse import Warehouse

_MAX_FEATURES = TrainSettings().max_features


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Return each review's tokens before and after stop word removal."""
    tables = Warehouse(spark, root)
    return (
        _drop_null_text(tables.texts("hotel_reviews"))
        .select("review_id", text.tokens("text").alias("all"))
        .withColumn("kept", text.remove_stop_words(F.col("all"), tables.stop_words()))
        .select(
            "review_id",
            F.array_join("all", " ").alias("tokens"),
            F.size("all").alias("n_tokens"),
            F.array_join("kept", " ").alias("kept_tokens"),
            F.size("kept").alias("n_kept"),
        )
    )


def review_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Count n-gram occurrences per review, using the n-gram range of the ``phrases`` run."""
    tables = Warehouse(spark, root)
    settings = TrainSettings.of(tables.run_settings("phrases")["phrases"])
    analyzer = Analyzer(tables.stop_words(), settings.ngram_min, settings.ngram_max)
    reviews = _drop_null_text(tables.texts("hotel_reviews"))
    counts = features.count_terms(reviews, analyzer.terms())
    n_words = F.size(F.split("term", " ")).alias("n_words")
    return counts.select("review_id", "term", n_words, "occurrences")


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Return the labelled corpus's most frequent terms with index, document frequency and IDF."""
    tables = Warehouse(spark, root)
    analyzer = Analyzer(tables.stop_words())
    reviews, n_reviews = _load_labelled_reviews(tables)
    top_terms = features.find_frequent_terms(
        reviews, analyzer.terms(), n_reviews, _MAX_FEATURES
    )
    return features.with_term_index(top_terms).select(
        "term", "term_index", "total", "df", "idf"
    )


def vocabulary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate the most frequent terms in the full feed using bounded-size summaries."""
    tables = Warehouse(spark, root)
    analyzer = Analyzer(tables.stop_words())
    feed = _drop_null_text(tables.texts("review_feed"))
    return features.find_frequent_terms_approx(feed, analyzer.terms(), _MAX_FEATURES)


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Fit a vocabulary on the labelled reviews and return their L2-normalized TF-IDF weights."""
    tables = Warehouse(spark, root)
    analyzer = Analyzer(tables.stop_words())
    reviews, n_reviews = _load_labelled_reviews(tables)
    vocabulary = features.build_vocabulary(reviews, analyzer, n_reviews, _MAX_FEATURES)
    weights = reviews.withColumn("weights", features.tfidf_weights(vocabulary))
    return (
        weights.select("review_id", F.inline("weights"))
        .join(F.broadcast(vocabulary.table(spark)), "term_index")
        .select("review_id", "term", "occurrences", "weight")
    )


def tfidf_with_stored_model(spark: SparkSession, root: str) -> DataFrame:
    """Return L2-normalized TF-IDF weights per submission, using the live model's vocabulary."""
    vocabulary = load_live_model(spark, root).vocabulary
    texts = deduplicate_submissions(
        _drop_null_text(Warehouse(spark, root).table("review_feed"))
    )
    weights = texts.withColumn("weights", features.tfidf_weights(vocabulary))
    return weights.select("submission_id", F.inline("weights")).drop("occurrences")


def _drop_null_text(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("text").isNotNull())


def _load_labelled_reviews(tables: Warehouse) -> tuple[DataFrame, int]:
    reviews = _drop_null_text(tables.table("hotel_reviews")).where(
        F.col("deceptive").isNotNull()
    )
    return rebalance_scan(reviews), reviews.count()
