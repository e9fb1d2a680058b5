"""Train a single model on labelled records pooled from multiple sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize
from staysift.functions.labels import LABEL_PAIRS, binary_label
from staysift.model import Model
from staysift.operators.scoring import classify, class_probability
from staysift.operators.training import train
from staysift.sources.models import save_model


def binarize_word_labels(records: DataFrame) -> DataFrame:
    """Encode ``label`` as 1 or 0 using the known label pairs, or null if it is unrecognised.

    Numeric labels also become null, because sources do not specify which is the positive class.
    """
    encoded_labels = (
        binary_label("label", positive_label) for positive_label in LABEL_PAIRS
    )
    return materialize(records.withColumn("label", F.coalesce(*encoded_labels)))


def train_pooled(
    records: DataFrame, stop_words: Sequence[str], model_location: str
) -> Model:
    """Train a model on the records with non-null ``text`` and a 1/0 ``label``, and save it."""
    model = train(records.dropna(subset=["text", "label"]), stop_words, name="pooled")
    save_model(records.sparkSession, model, model_location)
    return model


def compute_loss_by_source(records: DataFrame, model: Model) -> DataFrame:
    """Compute total, usable and deceptive record counts and the mean log loss per ``source_name``.

    Rows with ``is_record`` false are placeholders that keep their source in the output.
    """
    label = F.when(F.col("text").isNotNull(), F.col("label"))
    return (
        classify(records, model)
        .groupBy("source_name")
        .agg(
            F.count_if("is_record").alias("n_records"),
            F.count(label).alias("n_used"),
            F.count_if(label == 1).alias("n_deceptive"),
            F.avg(
                F.when(label.isNotNull(), -F.log(class_probability(model, label)))
            ).alias("log_loss"),
        )
    )
