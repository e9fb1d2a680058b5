"""Training run log and per-run artifact directories for models and training data."""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.frames import create_local_dataframe
from staysift.sources.stored import StoredTable

_SCHEMA = (
    "run_name string, status string, run_id string, problem string, ngram_min int, ngram_max int, "
    "max_features int, max_iter int, n_train bigint, n_classes int, n_terms int, "
    "train_log_loss double, log_loss double, accuracy double, gradient_norm double, "
    "converged boolean"
)


@dataclass(frozen=True)
class Run:
    """A run log record. ``log_loss`` and ``accuracy`` are measured on held-out rows.

    ``status`` is ``finished``, or ``invalid`` with the reason in ``problem``. For a finished run,
    ``converged`` is false if the solver reached ``max_iter`` or stalled while the gradient norm was
    still above the tolerance.
    """

    run_name: str
    status: str = "finished"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    problem: str | None = None
    ngram_min: int | None = None
    ngram_max: int | None = None
    max_features: int | None = None
    max_iter: int | None = None
    n_train: int | None = None
    n_classes: int | None = None
    n_terms: int | None = None
    train_log_loss: float | None = None
    log_loss: float | None = None
    accuracy: float | None = None
    gradient_norm: float | None = None
    converged: bool | None = None


class RunLog:
    """Append-only log of training runs, each with its own isolated artifact directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._table = StoredTable(spark, f"{location}/log")

    def model_location(self, run_id: str) -> str:
        return f"{self.location}/runs/{run_id}/model"

    def training_data(self, run_id: str) -> StoredTable:
        return StoredTable(
            self._table.spark, f"{self.location}/runs/{run_id}/training_data"
        )

    def record(self, run: Run) -> None:
        run_df = create_local_dataframe(self._table.spark, [astuple(run)], _SCHEMA)
        self._table.append(run_df.withColumn("recorded_at", F.current_timestamp()))

    def read(self) -> DataFrame:
        return self._table.read()
