"""Shared model training utilities: bounded sampling and an optimizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError
from staysift.frames import materialize
from staysift.llm.documents import text_or_empty

Parameters = dict[str, np.ndarray]


def bounded_sample(
    df: DataFrame, sample_key: Column | str, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` rows by hashing ``sample_key``, independently of partitioning."""
    if limit < 1:
        raise InvalidSettingsError(
            f"a training sample needs at least one row, not {limit}"
        )
    sample_hash = F.pmod(F.xxhash64(sample_key, F.lit(seed)), F.lit(1 << 53))
    # Pre-filter so the final top-k reads on the order of `limit` rows, regardless of task count.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.where(sample_hash / (1 << 53) < fraction).orderBy(sample_hash).limit(limit)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return ``text``, ``label`` and a text hash ``draw`` for up to ``limit`` labelled documents.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and labels
    without a matching document, are ignored. Texts are deduplicated and labelled 1 if any sampled
    duplicate is labelled 1.
    """
    valid = labels.where(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    matched = valid.distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = bounded_sample(
        materialize(matched), F.struct("doc_id", "label"), limit, seed
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    return deduplicated.withColumn(
        "draw", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 62))
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class Adam:
    """Adam optimizer (Kingma and Ba) with decoupled weight decay. Updates parameters in place."""

    def __init__(self, parameters: Parameters, decay: float = 0.0):
        self.parameters = parameters
        self.decay = decay
        self.steps = 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            mean = self.means[name] / (1 - 0.9**self.steps)
            rms = np.sqrt(self.squares[name] / (1 - 0.99**self.steps)) + 1e-8
            self.parameters[name] -= rate * (
                mean / rms + self.decay * self.parameters[name]
            )
