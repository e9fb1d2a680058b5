"""Partial aggregates over Arrow batches for fitting a logistic regression.

Each example has a ``label`` (class index), ``terms`` (one packed term id per occurrence) and a
``scale``. An occurrence's weight is its term's IDF times the scale. A *block* packs many examples
into one row to reduce Spark's serialization overhead on each pass.
*Parameters* are a matrix with one row per logit: a coefficient per term, followed by the intercept.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "labels binary, scales binary, sizes binary, terms binary"

# Term occurrences per block, sized so the working set fits in the CPU cache.
BLOCK_OCCURRENCES = 100_000


def as_blocks(
    batches: Iterable[pa.RecordBatch], n_terms: int
) -> Iterator[pa.RecordBatch]:
    """Pack examples into blocks, using larger blocks when the gradient has more terms."""
    block_bytes = max(BLOCK_OCCURRENCES, n_terms) * np.min_scalar_type(n_terms).itemsize
    for batch in batches:
        terms = batch["terms"].to_pylist()
        sizes = np.array([len(packed_terms) for packed_terms in terms], np.int32)
        labels = batch["label"].to_numpy().astype(np.int32)
        scales = batch["scale"].to_numpy()
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // block_bytes)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            block = {
                "labels": [labels[start:end].tobytes()],
                "scales": [scales[start:end].tobytes()],
                "sizes": [sizes[start:end].tobytes()],
                "terms": [b"".join(terms[start:end])],
            }
            yield pa.record_batch(block)


def moments(blocks: pa.RecordBatch, idf: np.ndarray) -> np.ndarray:
    """Return the per-term sums of weights, followed by the per-term sums of squared weights."""
    sums = np.zeros((2, len(idf)))
    for _, term_ids, weights in _iter_sparse_entries(blocks, idf):
        sums += [np.bincount(term_ids, weights**power, len(idf)) for power in (1, 2)]
    return sums.ravel()


def pair_products(
    blocks: pa.RecordBatch, idf: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of the sorted ``chosen`` terms as a packed lower triangle."""
    term_to_col = np.full(len(idf), -1)
    term_to_col[chosen] = np.arange(len(chosen))
    sums = np.zeros(len(chosen) * (len(chosen) + 1) // 2)
    for row_ids, term_ids, weights in _iter_sparse_entries(blocks, idf):
        is_chosen = term_to_col[term_ids] >= 0
        row_ids = row_ids[is_chosen]
        col_ids = term_to_col[term_ids[is_chosen]]
        weights = weights[is_chosen]
        lengths = np.bincount(row_ids)
        row_offsets = np.cumsum(lengths) - lengths
        tril_offsets = col_ids * (col_ids + 1) // 2
        for length in np.unique(lengths):
            indices = row_offsets[lengths == length] + np.arange(length)[:, None]
            group_offsets = tril_offsets[indices]
            group_cols = col_ids[indices]
            group_weights = weights[indices]
            tril_rows, tril_cols = np.tril_indices(length)
            chunk_size = max(BLOCK_OCCURRENCES // indices.shape[1], 1)
            for start in range(0, len(tril_rows), chunk_size):
                i = tril_rows[start : start + chunk_size]
                j = tril_cols[start : start + chunk_size]
                # Use the built-in dtype: np.add.at is much slower with an unpickled dtype copy.
                products = (group_weights[i] * group_weights[j]).view(np.float64)
                np.add.at(
                    sums, (group_offsets[i] + group_cols[j]).ravel(), products.ravel()
                )
    return sums


def inverse_factor(
    sums: np.ndarray, n_rows: int, variance: float, products: np.ndarray
) -> np.ndarray:
    """Return the packed lower triangle of W, where W'W is the inverse Hessian for the given terms.

    ``variance`` approximates p * (1 - p) for every row. W tolerates low precision: regularization
    bounds its entries to [-1, 1], and W'W stays positive definite, so it gives descent directions.
    """
    hessian = np.outer(sums, sums / -n_rows)
    tril_mask = np.tri(len(sums), dtype=bool)
    hessian[tril_mask] += products
    hessian.T[tril_mask] = hessian[tril_mask]
    hessian *= variance
    hessian[np.diag_indices(len(sums))] += 1
    return np.linalg.inv(np.linalg.cholesky(hessian))[tril_mask]


def loss_and_gradient(
    blocks: pa.RecordBatch, parameters: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the total log loss, followed by its flattened gradient.

    With a single logit (binary classification), the first class's logit is fixed at 0.
    """
    n_logits = len(parameters)
    scaled_coefs = parameters[:, :-1] * idf
    loss, gradient = 0.0, np.zeros(parameters.shape)
    for labels, scales, lengths, term_ids in _unpack_blocks(blocks, len(idf)):
        has_terms = lengths > 0
        row_offsets = (np.cumsum(lengths) - lengths)[has_terms]
        logits = np.zeros((max(n_logits, 2), len(labels)))
        for class_logits, coefs in zip(logits[-n_logits:], scaled_coefs):
            class_logits[has_terms] = np.add.reduceat(coefs.take(term_ids), row_offsets)
        logits[-n_logits:] = logits[-n_logits:] * scales + parameters[:, -1:]

        log_probs = logits - np.logaddexp.reduce(logits)
        true_class_indices = labels, np.arange(len(labels))
        residuals = np.exp(log_probs)
        residuals[true_class_indices] -= 1
        loss -= log_probs[true_class_indices].sum()
        for class_gradient, residual in zip(gradient, residuals[-n_logits:]):
            class_gradient[:-1] += np.bincount(
                term_ids, (residual * scales).repeat(lengths), len(idf)
            )
            class_gradient[-1] += residual.sum()
    gradient[:, :-1] *= idf
    return np.append(loss, gradient)


def add_up(
    batches: Iterable[pa.RecordBatch], of_batch: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Sum the ``of_batch`` vectors over all batches into one row with a binary ``sums`` column."""
    sums = sum(map(of_batch, batches))
    if isinstance(sums, np.ndarray):
        yield pa.record_batch({"sums": [sums.astype(np.float64).tobytes()]})


def merged_sums(batch: pa.RecordBatch) -> np.ndarray:
    """Deserialize and merge the partial sums produced by :func:`add_up`."""
    return sum(map(np.frombuffer, batch["sums"].to_pylist()))


def condensed(
    totals: Iterable[pa.RecordBatch], condense: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Apply ``condense`` to each total from :func:`add_up` and serialize the result as float16."""
    for total in map(merged_sums, totals):
        yield pa.record_batch({"sums": [condense(total).astype(np.float16).tobytes()]})


def _iter_sparse_entries(
    blocks: pa.RecordBatch, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's nonzero entries as (row, term, weight) arrays, sorted by row and term."""
    for _, scales, lengths, term_ids in _unpack_blocks(blocks, len(idf)):
        row_ids = np.arange(len(lengths)).repeat(lengths)
        packed_keys, term_counts = np.unique(
            row_ids << 32 | term_ids, return_counts=True
        )
        row_ids = packed_keys >> 32
        term_ids = packed_keys.astype(np.int32)
        yield row_ids, term_ids, term_counts * idf[term_ids] * scales[row_ids]


def _unpack_blocks(
    blocks: pa.RecordBatch, n_terms: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's per-example labels, scales and lengths, and its concatenated term ids."""
    term_dtype = np.min_scalar_type(n_terms)
    for block in zip(*blocks.columns):
        labels, scales, sizes, terms = (value.as_buffer() for value in block)
        yield (
            np.frombuffer(labels, np.int32),
            np.frombuffer(scales, np.float64),
            np.frombuffer(sizes, np.int32) // term_dtype.itemsize,
            np.frombuffer(terms, term_dtype).astype(np.intp),
        )
