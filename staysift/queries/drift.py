"""Queries that measure drift between recent submissions and a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.functions.basics import timestamp_literal, period_start
from staysift.functions.text import has_content
from staysift.model import Analyzer
from staysift.operators import categorical, drift, ks, psi
from staysift.operators.samples import build_categorical_samples, build_numeric_samples
from staysift.operators.submissions import (
    deduplicate_submissions,
    score_unique_submissions,
)
from staysift.plans.monitoring import check_drift
from staysift.queries.inputs import (
    BASELINE_END,
    WEEK_KEYS,
    split_baseline_and_current,
    load_live_model,
)
from staysift.session import new_scratch_path
from staysift.sources.warehouse import Warehouse

NUMERIC_COLUMNS = ("nights", "price", "rating", "typing_seconds", "form_version")
CATEGORICAL_COLUMNS = ("hotel", "channel", "market", "verified")
PRICE_BANDS = (0, 50, 100, 150, 250, 500)


def baseline_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Count both samples of each numeric column in equal-width bins derived from the baseline."""
    samples = build_numeric_samples(
        *_load_baseline_and_current(spark, root), NUMERIC_COLUMNS
    )
    return psi.build_histogram_rows(samples).drop("psi_term", "psi")


def psi_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric column."""
    samples = build_numeric_samples(
        *_load_baseline_and_current(spark, root), NUMERIC_COLUMNS
    )
    return psi.numeric_psi(samples)


def psi_explicit_edges(spark: SparkSession, root: str) -> DataFrame:
    """Compute the PSI of price using fixed bin edges, including each bin's contribution."""
    samples = build_numeric_samples(*_load_baseline_and_current(spark, root), ["price"])
    return psi.build_histogram_rows(samples, PRICE_BANDS).drop("column_name")


def category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Compute category proportions in both samples, including categories found in only one."""
    samples = build_categorical_samples(
        *_load_baseline_and_current(spark, root), CATEGORICAL_COLUMNS
    )
    return categorical.category_proportions(samples).withColumnRenamed(
        "value", "category"
    )


def psi_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Compute the population stability index (PSI) of each categorical column."""
    samples = build_categorical_samples(
        *_load_baseline_and_current(spark, root), CATEGORICAL_COLUMNS
    )
    return categorical.categorical_psi(samples)


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    """Run the exact Kolmogorov-Smirnov test on each numeric column."""
    samples = build_numeric_samples(
        *_load_baseline_and_current(spark, root), NUMERIC_COLUMNS
    )
    return ks.ks_test(samples)


def ks_statistic_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each numeric column's Kolmogorov-Smirnov statistic to within 0.005 in one scan."""
    return ks.ks_statistic_sketched(
        *_load_baseline_and_current(spark, root), NUMERIC_COLUMNS
    )


def drift_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Write and return a drift report for each monitored column and week since the baseline."""
    columns = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
    output = new_scratch_path(spark, "drift")
    return check_drift(
        *_load_baseline_and_current(spark, root), columns, "submitted_at", output
    )


def drift_between_samples(spark: SparkSession, root: str) -> DataFrame:
    """Compute per-column drift between submissions with and without a verified booking."""
    feed = Warehouse(spark, root).table("review_feed")
    is_verified = F.col("verified")
    columns = [
        name for name in NUMERIC_COLUMNS + CATEGORICAL_COLUMNS if name != "verified"
    ]
    bins = {"price": PRICE_BANDS, "typing_seconds": 20}
    return drift.compute_column_drift(
        feed.where(is_verified), feed.where(~is_verified), columns, bins=bins
    )


def drift_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Compute week-over-week drift of the numeric columns to detect sudden changes."""
    weekly_feed = _with_week_start(Warehouse(spark, root).table("review_feed"))
    return drift.compute_period_over_period_drift(
        weekly_feed, NUMERIC_COLUMNS, "week_start", days=7
    )


def psi_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Compute the PSI of price, rating and channel for each hotel against its own baseline."""
    sample_dfs = _load_baseline_and_current(spark, root, "hotel")
    report = drift.compute_column_drift(
        *sample_dfs, ["price", "rating", "channel"], on=["hotel"], ks=None
    )
    return report.drop("kind", "ks_statistic", "p_value")


def ks_test_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on review typing time for each hotel."""
    samples = build_numeric_samples(
        *_load_baseline_and_current(spark, root, "hotel"),
        ["typing_seconds"],
        on=["hotel"],
    )
    return (
        ks.ks_test(samples).where(F.col("ks_statistic").isNotNull()).drop("column_name")
    )


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compute the weekly drift of the live model's probabilities and predicted labels."""
    model = load_live_model(spark, root)
    week_start = period_start("submitted_at")
    sample_dfs = split_baseline_and_current(Warehouse(spark, root).texts("review_feed"))
    return drift.score_drift(
        *(score_unique_submissions(df, model, [week_start]) for df in sample_dfs),
        WEEK_KEYS,
    )


def training_serving_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compare character and token counts of incoming reviews to the labelled corpus, per channel."""
    warehouse = Warehouse(spark, root)
    tokens = Analyzer(warehouse.stop_words()).tokens()
    length_features = {"n_chars": F.length("text"), "n_tokens": F.size(tokens)}
    corpus = (
        warehouse.texts("hotel_reviews")
        .where("text IS NOT NULL")
        .withColumns(length_features)
    )
    feed = warehouse.texts("review_feed").where(
        "text IS NOT NULL AND channel IS NOT NULL"
    )
    report = drift.compute_column_drift(
        corpus,
        feed.withColumns(length_features),
        list(length_features),
        by=["channel"],
        ks=ks.ks_statistic,
    )
    return report.withColumnRenamed("column_name", "feature").drop("kind", "p_value")


def token_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compute weekly drift in the token distribution and identify the token that drifted most."""
    warehouse = Warehouse(spark, root)
    sample_dfs = split_baseline_and_current(
        _with_week_start(warehouse.texts("review_feed"))
    )
    return drift.token_drift(*sample_dfs, Analyzer(warehouse.stop_words()), WEEK_KEYS)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic for each term in the live model's vocabulary."""
    feed = _with_week_start(Warehouse(spark, root).table("review_feed")).where(
        "text IS NOT NULL"
    )
    is_baseline = (F.col("submitted_at") < timestamp_literal(BASELINE_END)).alias(
        "is_baseline"
    )
    submissions = deduplicate_submissions(feed, [is_baseline])
    return drift.compute_feature_drift(
        submissions, load_live_model(spark, root).vocabulary
    )


def vocabulary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Compute the weekly proportion of term occurrences covered by the live model's vocabulary."""
    feed = _with_week_start(Warehouse(spark, root).table("review_feed")).where(
        has_content("text")
    )
    vocabulary = load_live_model(spark, root).vocabulary
    weekly_coverage = drift.vocabulary_coverage(
        deduplicate_submissions(feed, WEEK_KEYS), vocabulary, WEEK_KEYS
    )
    return weekly_coverage.withColumnRenamed("n_texts", "n_submissions")


def _load_baseline_and_current(
    spark: SparkSession, root: str, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    feed = Warehouse(spark, root).table("review_feed")
    return split_baseline_and_current(
        feed.where(F.col(key).isNotNull()) if key else feed
    )


def _with_week_start(feed: DataFrame) -> DataFrame:
    return feed.where("submitted_at IS NOT NULL").select(
        "*", period_start("submitted_at")
    )
