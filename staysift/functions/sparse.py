"""TF-IDF computation on one Arrow batch of texts that Spark has already normalised.

Spark has no expression for lookups in a large dictionary, and a join would require exploding every
text and shuffling to reassemble it. These functions do the lookup inside the task instead, so
scoring needs no shuffle and works the same for batch and streaming.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TermIndex(NamedTuple):
    """A vocabulary index that looks up n-grams by integer key, without building their strings.

    ``levels[n - 1]`` describes the n-word prefixes of terms: their keys, which pack the parent
    prefix's index with the next word id, and the id of the term that each prefix completes, or -1.
    """

    stop_words: pa.Array
    words: pa.Array
    levels: list[tuple[pa.Array, np.ndarray]]
    idf: np.ndarray


class TfidfMatrix(NamedTuple):
    """A batch's sparse TF-IDF matrix in coordinate (COO) format, sorted by row and term.

    ``n_tokens`` holds each text's token count, including out-of-vocabulary tokens.
    """

    n_rows: int
    row: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray
    weight: np.ndarray
    n_tokens: np.ndarray


def build_term_index(
    terms: pa.Array, idf: np.ndarray, stop_words: Sequence[str], min_n: int, max_n: int
) -> TermIndex:
    """Index the terms that have ``min_n`` to ``max_n`` words."""
    word_lists = pc.split_pattern(terms, " ")
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    lengths = np.diff(offsets)
    prefix_ids = np.zeros(len(terms), np.int64)
    levels = []
    for n in range(1, min(max_n, lengths.max()) + 1):
        active_terms = np.flatnonzero(lengths >= n)
        prefix_keys = (
            prefix_ids[active_terms] << 32 | word_ids[offsets[active_terms] + n - 1]
        )
        keys, prefix_ids[active_terms] = np.unique(prefix_keys, return_inverse=True)
        prefix_to_term = np.full(len(keys), -1)
        if n >= min_n:
            prefix_to_term[prefix_ids[lengths == n]] = np.flatnonzero(lengths == n)
        levels.append((pa.array(keys), prefix_to_term))
    return TermIndex(pa.array(stop_words, terms.type), encoded.dictionary, levels, idf)


def compute_tfidf(index: TermIndex, texts: pa.Array) -> TfidfMatrix:
    """Compute L2-normalised TF-IDF weights for texts of lower-cased, space-separated words."""
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.flatten()
    lookup_ids = _lookup_indices(
        words, pa.concat_arrays([index.stop_words, index.words])
    )
    word_ids = lookup_ids - len(index.stop_words)
    is_token = ((lookup_ids < 0) | (word_ids >= 0)) & (
        pc.utf8_length(words).to_numpy() > 1
    )
    # Append an out-of-vocabulary sentinel so that no n-gram reads past the end of the batch.
    word_ids = np.append(word_ids[is_token], -1)
    row_ids = np.append(pc.list_parent_indices(word_lists).to_numpy()[is_token], -1)
    n_tokens = np.bincount(row_ids[:-1], minlength=len(texts))
    starts = np.flatnonzero(word_ids >= 0)
    prefix_ids = np.zeros(len(starts), np.int64)
    cell_keys = []
    for depth, (keys, prefix_to_term) in enumerate(index.levels):
        prefix_ids = _lookup_indices(
            pa.array(prefix_ids << 32 | word_ids[starts + depth]), keys
        )
        is_match = (prefix_ids >= 0) & (row_ids[starts + depth] == row_ids[starts])
        starts = starts[is_match]
        prefix_ids = prefix_ids[is_match]
        term_ids = prefix_to_term[prefix_ids]
        cell_keys.append((row_ids[starts] << 32 | term_ids)[term_ids >= 0])
    unique_keys, occurrences = np.unique(np.concatenate(cell_keys), return_counts=True)
    row_ids = unique_keys >> 32
    term_ids = unique_keys.astype(np.int32)
    weights = occurrences * index.idf[term_ids]
    weights /= np.sqrt(np.bincount(row_ids, weights * weights))[row_ids]
    return TfidfMatrix(len(texts), row_ids, term_ids, occurrences, weights, n_tokens)


def as_entries(cells: TfidfMatrix) -> pa.Array:
    """Return a list of (term_index, occurrences, weight) for each text."""
    entries = pa.StructArray.from_arrays(
        [cells.term, cells.occurrences, cells.weight],
        ["term_index", "occurrences", "weight"],
    )
    return _to_list_array(cells.n_rows, cells.row, entries)


def as_packed(cells: TfidfMatrix, idf: np.ndarray) -> pa.Array:
    """Return each text's term indices packed as bytes, one index per occurrence, and a ``scale``.

    An occurrence's weight is its term's IDF times the scale. Indices use the smallest unsigned type
    that fits the vocabulary size.
    """
    terms = cells.term.astype(np.min_scalar_type(len(idf))).repeat(cells.occurrences)
    offsets = np.searchsorted(
        cells.row.repeat(cells.occurrences), np.arange(cells.n_rows + 1)
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * terms.itemsize),
        pa.py_buffer(terms),
    ]
    packed = pa.Array.from_buffers(pa.binary(), cells.n_rows, buffers)
    scale = np.zeros(cells.n_rows)
    scale[cells.row] = cells.weight / (cells.occurrences * idf[cells.term])
    return pa.StructArray.from_arrays([packed, scale], ["terms", "scale"])


def as_known_counts(cells: TfidfMatrix) -> pa.Array:
    """Return the number of in-vocabulary term occurrences in each text."""
    return pa.array(
        np.bincount(cells.row, cells.occurrences, cells.n_rows).astype(np.int64)
    )


def as_scores(
    cells: TfidfMatrix, coefs: np.ndarray, intercepts: np.ndarray
) -> pa.Array:
    """Return a list of linear scores for each text, one per column of ``coefs``."""
    sums = [
        np.bincount(cells.row, cells.weight * c[cells.term], cells.n_rows)
        for c in coefs.T
    ]
    scores = np.column_stack(sums) + intercepts
    return _to_list_array(
        cells.n_rows, np.arange(cells.n_rows).repeat(len(intercepts)), scores.ravel()
    )


def as_score_and_known_share(
    cells: TfidfMatrix, coef: np.ndarray, intercept: float, term_lengths: range
) -> pa.Array:
    """Return each text's linear score and its share of in-vocabulary terms (0 with no terms)."""
    score = (
        np.bincount(cells.row, cells.weight * coef[cells.term], cells.n_rows)
        + intercept
    )
    n_terms = sum((cells.n_tokens - length + 1).clip(min=0) for length in term_lengths)
    known_share = np.bincount(
        cells.row, cells.occurrences, cells.n_rows
    ) / n_terms.clip(min=1)
    return pa.StructArray.from_arrays([score, known_share], ["score", "known_share"])


def as_reasons(
    cells: TfidfMatrix, terms: pa.Array, coef: np.ndarray, intercept: float, count: int
) -> pa.Array:
    """Return the top ``count`` positive (term, contribution) pairs of each text scoring above 0."""
    raw_contributions = cells.weight * coef[cells.term]
    is_flagged = np.bincount(cells.row, raw_contributions, cells.n_rows) + intercept > 0
    contributions = raw_contributions.round(9)
    selected = np.flatnonzero(is_flagged[cells.row] & (contributions > 0))
    # The sort is stable, so equal contributions stay in term order.
    selected = selected[np.lexsort((-contributions[selected], cells.row[selected]))]
    row_ids = cells.row[selected]
    selected = selected[
        np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids) < count
    ]
    reasons = pa.StructArray.from_arrays(
        [terms.take(cells.term[selected]), contributions[selected]],
        ["term", "contribution"],
    )
    return _to_list_array(cells.n_rows, cells.row[selected], reasons)


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _to_list_array(
    n_rows: int, row_ids: np.ndarray, values: pa.Array | np.ndarray
) -> pa.Array:
    offsets = np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
