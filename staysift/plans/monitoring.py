"""Periodic drift monitoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staysift.frames import materialize, named
from staysift.functions.basics import period_start
from staysift.operators.drift import compute_column_drift
from staysift.operators.psi import DEFAULT_BINS, Bins
from staysift.sources.stored import StoredTable


def check_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    time_column: str,
    output: str,
    period: str = "week",
    bins: Bins | Mapping[str, Bins] = DEFAULT_BINS,
) -> DataFrame:
    """Compute and store drift from the baseline for each column and period of ``current_df``.

    The report at ``output`` has one row per ``<period>_start`` and column. Recomputed periods are
    overwritten and all others are preserved. Returns the full stored report.
    """
    period_key = f"{period}_start"
    with_period_df = current_df.withColumn(
        period_key, period_start(named(time_column), period)
    ).dropna(subset=period_key)
    drift_df = compute_column_drift(
        baseline_df, with_period_df, columns, by=[period_key], bins=bins
    )
    report_table = StoredTable(current_df.sparkSession, output)
    if report_table.latest():
        drift_df = materialize(drift_df)
        drift_df = drift_df.unionByName(
            report_table.read().join(drift_df, period_key, "left_anti")
        )
    report_table.replace(drift_df)
    return report_table.read()
