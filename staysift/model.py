"""A fitted text classifier, including its analyzer, vocabulary and coefficients."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from staysift.errors import SizeLimitExceededError, UnusableDataError
from staysift.functions import text
from staysift.functions.labels import LABEL_ENCODING

# A model is broadcast to every task. Its size depends on its configuration, never on data volume,
# and is checked against these limits on fit and on load. The limits apply per model and allow the
# default vocabulary size with the maximum number of classes.
MAX_TERMS = 2_000_000
MAX_COEFFICIENTS = 20_000_000


def check_model_size(n_terms: int, n_scores: int = 1) -> None:
    """Raise ``SizeLimitExceededError`` if the model is too large to broadcast."""
    if n_terms > MAX_TERMS or n_terms * n_scores > MAX_COEFFICIENTS:
        raise SizeLimitExceededError(
            f"a model holds at most {MAX_TERMS:,} terms and {MAX_COEFFICIENTS:,} coefficients; "
            "lower max_features"
        )


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes text, removes stop words and generates n-gram terms."""

    stop_words: tuple[str, ...]
    ngram_min: int = 1
    ngram_max: int = 2

    def __post_init__(self) -> None:
        object.__setattr__(self, "stop_words", tuple(sorted(set(self.stop_words))))

    def tokens(self, text_col: Column | str = "text") -> Column:
        return text.remove_stop_words(text.tokens(text_col), self.stop_words)

    def terms(self, text_col: Column | str = "text") -> Column:
        return text.ngrams(self.tokens(text_col), self.ngram_min, self.ngram_max)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms and their IDF weights, sorted by code point. A term's position is its feature index."""

    analyzer: Analyzer
    terms: pa.Array
    idf: np.ndarray

    def __post_init__(self) -> None:
        if not len(self):
            raise UnusableDataError(
                "the vocabulary is empty: no text has a term besides stop words"
            )
        check_model_size(len(self))

    def __len__(self) -> int:
        return len(self.terms)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``term_index`` and ``term``, with one row per term."""
        term_indices = np.arange(len(self), dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"term_index": term_indices, "term": self.terms})
        )


@dataclass(frozen=True)
class Convergence:
    """The final gradient norm of a fit, and whether the fit converged."""

    gradient_norm: float
    converged: bool


@dataclass(frozen=True, eq=False)
class Model:
    """A linear classifier over TF-IDF features.

    ``coefs`` has one row per term and one column per score. Binary models have a single score, with
    the second class as the positive class; multiclass models have one score per class.
    ``deceptive_class`` is only required if it cannot be inferred from the class names.
    ``convergence`` is set on newly fitted models.
    """

    name: str
    vocabulary: Vocabulary
    classes: tuple[str, ...]
    intercepts: np.ndarray
    coefs: np.ndarray
    released_at: datetime | None = None
    deceptive_class: str | None = None
    convergence: Convergence | None = None

    def __post_init__(self) -> None:
        expected_shape = (
            len(self.vocabulary),
            1 if self.is_binary else len(self.classes),
        )
        if (
            self.coefs.shape != expected_shape
            or self.intercepts.shape != expected_shape[1:]
        ):
            raise UnusableDataError(
                f"the weights of model '{self.name}' do not match its classes"
            )
        check_model_size(*expected_shape)

    @property
    def analyzer(self) -> Analyzer:
        return self.vocabulary.analyzer

    @property
    def is_binary(self) -> bool:
        return len(self.classes) == 2

    @property
    def deceptive_sign(self) -> float:
        """Return 1 if the deceptive class is the positive (second) class, or -1 if it is the first."""
        if not self.is_binary:
            raise UnusableDataError(
                f"verdicts need two classes; '{self.name}' has {len(self.classes)}"
            )
        if self.deceptive_class is None:
            first, second = (
                LABEL_ENCODING.get(name.lower(), 0.5) for name in self.classes
            )
        else:
            first, second = (name == self.deceptive_class for name in self.classes)
        if first == second:
            raise UnusableDataError(
                f"name the deceptive class of '{self.name}': one of {self.classes}"
            )
        return 1.0 if second > first else -1.0

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``term``, ``idf`` and ``coefs``, with one row per term."""
        offsets = np.arange(0, self.coefs.size + 1, self.coefs.shape[1], dtype=np.int32)
        columns = {
            "term": self.vocabulary.terms,
            "idf": self.vocabulary.idf,
            "coefs": pa.ListArray.from_arrays(offsets, self.coefs.ravel()),
        }
        return spark.createDataFrame(pa.table(columns))
