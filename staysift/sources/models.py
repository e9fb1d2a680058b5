"""Save and load models as Parquet tables.

A model location contains the ``stored_models``, ``stored_terms`` and ``stop_words`` tables, either
at the top level, as in a warehouse, or in the version directories written by :func:`save_model`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError, MissingInputError
from staysift.frames import collect_at_most, create_local_dataframe
from staysift.model import MAX_TERMS, Analyzer, Model, Vocabulary, check_model_size
from staysift.session import run_concurrently
from staysift.sources import files
from staysift.sources.stored import VersionedFolder
from staysift.sources.warehouse import MAX_LIST_ROWS, SCHEMAS, Warehouse


def save_model(spark: SparkSession, model: Model, location: str, tag: str = "") -> None:
    """Save the model atomically, replacing any existing model at the location."""
    analyzer = model.analyzer
    header = (
        model.name,
        list(model.classes),
        model.intercepts.tolist(),
        analyzer.ngram_min,
        analyzer.ngram_max,
        model.released_at,
    )
    tables = {
        "stored_models": create_local_dataframe(
            spark, [header], SCHEMAS["stored_models"]
        ),
        "stored_terms": model.table(spark).select(
            F.lit(model.name).alias("model_name"), "*"
        ),
        "stop_words": create_local_dataframe(
            spark, zip(analyzer.stop_words), SCHEMAS["stop_words"]
        ),
    }
    with VersionedFolder(spark, location).new_version(tag=tag) as folder:
        warehouse = Warehouse(spark, folder)
        writers = {
            warehouse.path(name): df.coalesce(1).write for name, df in tables.items()
        }
        run_concurrently(
            spark, [partial(writer.parquet, path) for path, writer in writers.items()]
        )


def load_model(
    spark: SparkSession,
    location: str,
    name: str | None = None,
    deceptive_class: str | None = None,
) -> Model:
    """Load a model by name. ``name`` is optional if the location contains exactly one model."""
    if name is None:
        models = _load_matching_models(spark, location, F.lit(True))
    else:
        models = load_models(spark, location, [name])
    if len(models) != 1:
        raise InvalidSettingsError(
            f"name one of the models at {location}: {[m.name for m in models]}"
        )
    return replace(models[0], deceptive_class=deceptive_class)


def load_models(
    spark: SparkSession, location: str, names: Sequence[str]
) -> list[Model]:
    """Load the named models in the given order."""
    name_filter = F.col("model_name").isin(*names)
    models_by_name = {
        model.name: model
        for model in _load_matching_models(spark, location, name_filter)
    }
    if missing := [name for name in names if name not in models_by_name]:
        raise MissingInputError(f"no model named '{missing[0]}' at {location}")
    return [models_by_name[name] for name in names]


def load_binary_models(
    spark: SparkSession, location: str, released: bool = False
) -> list[Model]:
    """Load the binary classifiers, sorted by name and optionally limited to released models."""
    is_binary = F.size("classes") == 2
    return _load_matching_models(
        spark,
        location,
        is_binary & F.isnotnull("released_at") if released else is_binary,
    )


def _load_matching_models(
    spark: SparkSession,
    location: str,
    is_wanted: Column,
    names: Sequence[str] | None = None,
) -> list[Model]:
    """Load the models that match the ``is_wanted`` predicate.

    If ``names`` is given, their terms are fetched concurrently with their header rows.
    """
    latest = VersionedFolder(spark, location).latest()
    warehouse = Warehouse(spark, latest.folder if latest else location)
    if not files.exists(spark, warehouse.path("stored_models")):
        raise MissingInputError(f"no saved model at {location}; train one first")
    matched_models = warehouse.table("stored_models").where(is_wanted)
    stored_terms = warehouse.table("stored_terms")
    headers, terms, stop_words = run_concurrently(
        spark,
        [
            partial(collect_at_most, matched_models, MAX_LIST_ROWS, "models"),
            partial(_fetch_terms, stored_terms, names or ()),
            warehouse.stop_words,
        ],
    )
    terms = terms or _fetch_terms(
        stored_terms, [header.model_name for header in headers]
    )
    return [
        _build_model(header, terms[header.model_name], stop_words)
        for header in sorted(headers)
    ]


def _fetch_terms(stored_terms: DataFrame, names: Sequence[str]) -> dict[str, pa.Table]:
    """Collect each model's sorted terms. ``MAX_TERMS`` applies per model, not to the total."""
    if not names:
        return {}
    terms = (
        stored_terms.where(F.col("model_name").isin(*names))
        .limit(MAX_TERMS + 1)
        .toArrow()
    )
    if terms.num_rows > MAX_TERMS and (mid := len(names) // 2):
        return _fetch_terms(stored_terms, names[:mid]) | _fetch_terms(
            stored_terms, names[mid:]
        )
    check_model_size(terms.num_rows)
    return {
        name: terms.filter(pc.field("model_name") == name).sort_by("term")
        for name in names
    }


def _build_model(header: Row, terms: pa.Table, stop_words: tuple[str, ...]) -> Model:
    analyzer = Analyzer(stop_words, header.ngram_min, header.ngram_max)
    return Model(
        name=header.model_name,
        vocabulary=Vocabulary(
            analyzer, terms["term"].combine_chunks(), terms["idf"].to_numpy()
        ),
        classes=tuple(header.classes),
        intercepts=np.array(header.intercepts),
        coefs=pc.list_flatten(terms["coefs"]).to_numpy().reshape(terms.num_rows, -1),
        released_at=header.released_at,
    )
