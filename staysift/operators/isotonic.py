"""Probability calibration by isotonic regression on held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.errors import UnusableDataError
from staysift.frames import materialize

# Probabilities are rounded to this many places, so a mapping has at most 1,000,001 points.
DECIMAL_PLACES = 6


def raw_probability() -> Column:
    """Round ``p_deceptive`` to the precision of the calibration mapping."""
    return F.bround("p_deceptive", DECIMAL_PLACES).alias("p_raw")


def fit_isotonic_mapping(predictions: DataFrame) -> DataFrame:
    """Fit a non-decreasing mapping from ``p_raw`` to ``p_corrected`` and return its breakpoints.

    Rows are grouped by ``p_raw``, and each group's positive rate is weighted by its row count.
    """
    grouped = predictions.groupBy(raw_probability())
    positive_rates = materialize(
        grouped.agg(F.avg("label").alias("label"), F.count("*").alias("n"))
    )
    if positive_rates.isEmpty():
        raise UnusableDataError("cannot correct probabilities without held-out rows")
    model = IsotonicRegression(featuresCol="p_raw", weightCol="n").fit(positive_rates)
    boundaries = model.boundaries.toArray()
    values = model.predictions.toArray()
    mapping = pa.table({"p_raw": boundaries, "p_corrected": values})
    return predictions.sparkSession.createDataFrame(mapping)


def calibrate_probability(mapping: DataFrame, probability: Column | str) -> Column:
    """Apply the mapping by linear interpolation, clamping to its endpoints outside its range."""
    boundaries, values = (
        column.to_numpy() for column in mapping.toArrow().sort_by("p_raw").columns
    )

    def interpolate(probabilities: pa.Array) -> pa.Array:
        return pa.array(np.interp(probabilities, boundaries, values), from_pandas=True)

    return F.arrow_udf(interpolate, "double")(probability).alias("p_corrected")
