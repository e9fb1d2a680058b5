"""PSI and KS drift checks for table columns, model scores and text features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from staysift.errors import InvalidSettingsError, UnusableDataError
from staysift.frames import materialize
from staysift.functions.basics import total
from staysift.functions.bins import psi
from staysift.model import Analyzer, Vocabulary
from staysift.operators.categorical import (
    categorical_psi,
    categorical_psi_with_top_category,
)
from staysift.operators.features import count_known_occurrences, tfidf_weights
from staysift.operators.ks import ks_statistic, ks_test
from staysift.operators.psi import DEFAULT_BINS, Bins, build_histograms, numeric_psi
from staysift.operators.samples import (
    Samples,
    build_categorical_samples,
    numbers,
    build_numeric_samples,
)
from staysift.operators.scoring import DISPLAY_DECIMALS
from staysift.session import run_concurrently

NUMERIC, CATEGORICAL = "numeric", "categorical"

_METRIC_TYPES = {
    "n_baseline": "bigint",
    "n_current": "bigint",
    "n_out_of_range": "bigint",
    "psi": "double",
    "ks_statistic": "double",
    "p_value": "double",
}


def infer_column_kind(baseline: DataFrame, current: DataFrame, column: str) -> str:
    """Return ``numeric`` for numbers and ``categorical`` for strings, booleans and datetimes."""
    if column not in baseline.columns or column not in current.columns:
        raise UnusableDataError(f"both tables need a column '{column}'")
    dtypes = [df.schema[column].dataType for df in (baseline, current)]
    kinds = {
        NUMERIC if isinstance(dtype, NumericType) else CATEGORICAL for dtype in dtypes
    }
    if len(kinds) > 1 or not all(isinstance(dtype, AtomicType) for dtype in dtypes):
        baseline_type, current_type = (dtype.simpleString() for dtype in dtypes)
        raise UnusableDataError(
            f"cannot compare '{column}' as {baseline_type} with {current_type}"
        )
    return kinds.pop()


def compute_column_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    on: Sequence[str] = (),
    by: Sequence[str] = (),
    bins: Bins | Mapping[str, Bins] = DEFAULT_BINS,
    ks: Callable[[Samples], DataFrame] | None = ks_test,
) -> DataFrame:
    """Compute one row of drift metrics per comparison and column, based on the column's ``kind``.

    Every column gets sample sizes and ``psi``. Numeric columns also get ``n_out_of_range`` and the
    output of ``ks`` (:func:`ks_test`, :func:`ks_statistic`, or ``None`` to skip). Other metrics are
    null. See :class:`Samples` for ``on`` and ``by``. ``bins`` may be specified per column.
    """
    if not columns:
        raise InvalidSettingsError("name at least one column to check")

    def compute_metrics(kind: str, kind_columns: Sequence[str]) -> DataFrame:
        if kind == CATEGORICAL:
            drift_df = categorical_psi(
                build_categorical_samples(baseline, current, kind_columns, on, by)
            )
        else:
            samples = build_numeric_samples(baseline, current, kind_columns, on, by)
            drift_df = (
                _compute_psi_and_ks(samples, bins, ks)
                if ks
                else _compute_psi(samples, bins)
            )
        metrics = (
            name if name in drift_df.columns else F.lit(None).cast(sql_type).alias(name)
            for name, sql_type in _METRIC_TYPES.items()
        )
        return drift_df.select(
            *by, *on, "column_name", F.lit(kind).alias("kind"), *metrics
        )

    columns_by_kind: dict[str, list[str]] = {}
    for column in columns:
        columns_by_kind.setdefault(
            infer_column_kind(baseline, current, column), []
        ).append(column)
    jobs = [partial(compute_metrics, *group) for group in columns_by_kind.items()]
    return reduce(DataFrame.unionByName, run_concurrently(current.sparkSession, jobs))


def compute_period_over_period_drift(
    df: DataFrame, columns: Sequence[str], period_column: str, days: int
) -> DataFrame:
    """Compute the PSI and KS statistic of numeric columns for each period against the previous one.

    ``period_column`` holds period start dates spaced ``days`` apart. The table is scanned once:
    each period's counts serve as both its current sample and the next period's baseline.
    """
    keys = [period_column, "column_name"]
    per_value = numbers(df, columns, [period_column]).groupBy(*keys, "value")
    counts = materialize(per_value.agg(F.count("value").alias("n_current")))
    shifted_counts = counts.withColumn(period_column, F.date_add(period_column, days))
    combined_df = counts.unionByName(
        shifted_counts.withColumnRenamed("n_current", "n_baseline"),
        allowMissingColumns=True,
    )
    report = _compute_psi_and_ks(
        Samples(combined_df, tuple(keys), is_counted=True), DEFAULT_BINS, ks_statistic
    )
    has_both = (F.count("n_baseline") > 0) & (F.count("n_current") > 0)
    comparable_df = (
        combined_df.groupBy(keys).agg(has_both.alias("has_both")).where("has_both")
    )
    return report.join(comparable_df, keys, "left_semi")


def score_drift(
    baseline: DataFrame, current: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute drift in the predictions and display-rounded probabilities of scored rows.

    Labels are not required. For each current sample, returns the sample sizes, ``flagged_share``
    and ``verdict_psi``, plus ``n_out_of_range``, ``score_psi`` and ``ks_statistic`` for the
    probabilities.
    """
    rounded_score = F.bround("p_deceptive", DISPLAY_DECIMALS)
    rounded_dfs = (
        df.withColumn("p_deceptive", rounded_score) for df in (baseline, current)
    )
    samples = build_numeric_samples(
        *rounded_dfs, ["p_deceptive", "prediction"], by=by
    ).counted()
    is_score = F.col("column_name") == "p_deceptive"
    score_metrics = _compute_psi_and_ks(
        samples.where(is_score), DEFAULT_BINS, ks_statistic
    )
    prediction_metrics = build_histograms(samples.where(~is_score), [0, 0.5, 1]).select(
        *by,
        F.try_divide(F.get("current_counts", 1), "n_current").alias("flagged_share"),
        psi("baseline_counts", "current_counts").alias("verdict_psi"),
    )
    return score_metrics.join(prediction_metrics, list(by)).select(
        *by,
        "n_baseline",
        "n_current",
        "flagged_share",
        "n_out_of_range",
        F.col("psi").alias("score_psi"),
        "ks_statistic",
        "verdict_psi",
    )


def token_drift(
    baseline: DataFrame, current: DataFrame, analyzer: Analyzer, by: Sequence[str]
) -> DataFrame:
    """Compute the PSI of the token distribution of ``text``, treating each token as a category.

    Returns ``n_tokens``, ``n_new``, ``psi`` and ``top_token`` for each current sample with tokens.
    """

    def explode_tokens(df: DataFrame, *keep: str) -> DataFrame:
        token = F.explode(analyzer.tokens()).alias("value")
        return df.select(*keep, F.lit("text").alias("column_name"), token)

    samples = Samples.of(
        explode_tokens(baseline), explode_tokens(current, *by), ["column_name"], by
    )
    return categorical_psi_with_top_category(samples).select(
        *by,
        F.col("n_current").alias("n_tokens"),
        "n_new",
        "psi",
        F.col("top_category").alias("top_token"),
    )


def compute_feature_drift(
    df: DataFrame, vocabulary: Vocabulary, decimals: int = 6
) -> DataFrame:
    """Compute each term's document frequency per sample and the KS statistic of its TF-IDF weight.

    ``df`` must have ``text`` and ``is_baseline``. A text without the term has weight 0. The matrix
    is sparse, so zeros are never materialized: each term gets a single row with its zero counts.
    """
    # Add a sentinel term (index -1) to every text, so its document frequency is the sample size.
    sentinel = F.expr("named_struct('term_index', -1, 'occurrences', 1L, 'weight', 1D)")
    tfidf_df = df.withColumn("entries", tfidf_weights(vocabulary))
    entries = tfidf_df.select(
        "is_baseline", F.inline(F.array_append("entries", sentinel))
    ).select(
        "term_index",
        F.rint(F.col("weight") * 10**decimals).alias("value"),
        F.col("is_baseline").cast("bigint").alias("n_baseline"),
        (~F.col("is_baseline")).cast("bigint").alias("n_current"),
    )
    sparse_samples = Samples(entries, on=("term_index",)).counted()
    frequencies = materialize(
        sparse_samples.rows.groupBy("term_index").agg(
            F.sum("n_baseline").alias("df_baseline"),
            F.sum("n_current").alias("df_current"),
        )
    )
    _, n_baseline, n_current = frequencies.where(F.col("term_index") == -1).first() or (
        -1,
        0,
        0,
    )
    zero_counts = frequencies.select(
        "term_index",
        F.lit(0.0).alias("value"),
        (n_baseline - F.col("df_baseline")).alias("n_baseline"),
        (n_current - F.col("df_current")).alias("n_current"),
    )
    ks_df = ks_statistic(
        replace(sparse_samples, rows=sparse_samples.rows.unionByName(zero_counts))
    )
    unseen_term_ks = F.lit(0.0 if n_baseline and n_current else None)
    return (
        vocabulary.table(df.sparkSession)
        .join(frequencies.join(ks_df, "term_index"), "term_index", "left")
        .fillna(0, ["df_baseline", "df_current"])
        .withColumn("ks_statistic", F.coalesce("ks_statistic", unseen_term_ks))
        .select("term", "df_baseline", "df_current", "ks_statistic")
    )


def vocabulary_coverage(
    df: DataFrame, vocabulary: Vocabulary, by: Sequence[str]
) -> DataFrame:
    """Compute the share of term occurrences in ``text`` that are in the vocabulary, per group.

    ``coverage`` is ``n_known / n_occurrences``. ``n_unknown_terms`` is the exact distinct count of
    out-of-vocabulary terms, and ``n_zero_vectors`` counts texts with no in-vocabulary term.
    """
    occurrences = F.posexplode_outer(vocabulary.analyzer.terms()).alias(
        "position", "term"
    )
    # Count each text at its first term, so a single pass yields both text and term counts.
    is_first = F.zeroifnull("position") == 0
    term_counts = (
        df.withColumn("is_zero", count_known_occurrences(vocabulary) == 0)
        .select(*by, "is_zero", occurrences)
        .groupBy(*by, "term")
        .agg(
            F.count("term").alias("n"),
            F.count_if(is_first).alias("n_texts"),
            F.count_if(is_first & F.col("is_zero")).alias("n_zero"),
        )
    )
    is_known = F.col("term_index").isNotNull()
    n_known = total(F.when(is_known, F.col("n")))
    return (
        term_counts.join(vocabulary.table(df.sparkSession), "term", "left")
        .groupBy(*by)
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.sum("n").alias("n_occurrences"),
            n_known.alias("n_known"),
            F.try_divide(n_known, F.sum("n")).alias("coverage"),
            F.count(F.when(~is_known, F.col("term"))).alias("n_unknown_terms"),
            F.sum("n_zero").alias("n_zero_vectors"),
        )
    )


def _compute_psi(samples: Samples, bins: Bins | Mapping[str, Bins]) -> DataFrame:
    if not isinstance(bins, Mapping):
        return numeric_psi(samples, bins)
    samples, column = samples.counted(), F.col("column_name")
    psi_dfs = (
        numeric_psi(samples.where(column == name), column_bins)
        for name, column_bins in bins.items()
    )
    return reduce(
        DataFrame.union, psi_dfs, numeric_psi(samples.where(~column.isin(*bins)))
    )


def _compute_psi_and_ks(
    samples: Samples,
    bins: Bins | Mapping[str, Bins],
    ks: Callable[[Samples], DataFrame],
) -> DataFrame:
    """Compute PSI and KS metrics from a single scan of the input."""
    samples = samples.counted()
    jobs = [partial(_compute_psi, samples, bins), partial(ks, samples)]
    psi_df, ks_df = run_concurrently(samples.rows.sparkSession, jobs)
    return psi_df.join(ks_df.drop("n_baseline", "n_current"), samples.keys)
