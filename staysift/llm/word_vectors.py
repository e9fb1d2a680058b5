"""Word vectors built with random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Every token has a fixed, sparse *index vector* derived from its hash. Its word vector is the sum of
its neighbours' index vectors across the corpus, so tokens that occur in similar contexts get
similar vectors. Frequent tokens have dedicated vectors; all others are hashed into shared buckets.
The sums use integer arithmetic, so they do not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staysift.llm.batches import (
    DIGITS,
    LETTERS,
    PUNCTUATION,
    Tokens,
    chunk_texts,
    tokenize,
)
from staysift.llm.documents import aggregate_corpus_counts, text_bytes
from staysift.llm.learning import matrix_to_list_array
from staysift.operators.ordering import top_n_by_count

VOCABULARY_SIZE = 10_000
BUCKETS_PER_SHAPE = 1 << 14

# A token's shape is the first of these predicates it matches, or a fallback shape if none match.
# Each shape has its own hash buckets.
_SHAPES = (
    "utf8_is_lower",
    "utf8_is_title",
    "utf8_is_upper",
    "utf8_is_digit",
    "utf8_is_alnum",
)

# Number of nonzero (+1 or -1) entries per index vector. Left and right neighbours use separate
# index vectors.
_NONZEROS = 4


@dataclass(frozen=True)
class WordVectors:
    """A vocabulary, with a unit vector for each token and each out-of-vocabulary hash bucket."""

    vocabulary: pa.Array
    vectors: np.ndarray
    buckets_per_shape: int

    def pool(self, tokens: Tokens) -> np.ndarray:
        """Mean-pool the token vectors of each text. Texts without tokens get a zero vector."""
        vector_indices = _lookup_vector_indices(
            tokens, _hash_tokens(tokens), self.vocabulary, self.buckets_per_shape
        )
        indices_by_text = np.split(vector_indices[tokens.ids], tokens.bounds[1:-1])
        index_counts = (
            np.unique(indices, return_counts=True) for indices in indices_by_text
        )
        sums = np.stack(
            [
                counts.astype(np.float32) @ self.vectors[ids]
                for ids, counts in index_counts
            ]
        )
        return sums / tokens.sizes.clip(min=1)[:, None]


def split_tokens(texts: pa.Array) -> Tokens:
    """Tokenize into case-sensitive words, punctuation runs and line breaks, as all signal quality."""
    return tokenize(texts, LETTERS + DIGITS, PUNCTUATION, b"\n")


def fit_word_vectors(
    docs: DataFrame,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    buckets_per_shape: int = BUCKETS_PER_SHAPE,
    dimensions: int = 64,
    seed: int = 0,
) -> WordVectors:
    """Fit vectors for all tokens, using the full text of every document.

    The ``vocabulary_size`` most frequent tokens get dedicated vectors, with ties broken by
    ascending token order. An empty hash bucket falls back to the aggregate vector for its shape.

    Null texts are ignored, rows are not deduplicated, and an empty corpus yields zero vectors.
    """
    counts_df = aggregate_corpus_counts(docs, _count_tokens, "token string")
    top_tokens = (
        top_n_by_count(counts_df, "n", "token", vocabulary_size)
        .toArrow()
        .sort_by("token")
    )
    vocabulary = top_tokens["token"].cast(pa.string()).combine_chunks()
    n_vectors = len(vocabulary) + (len(_SHAPES) + 1) * buckets_per_shape
    hash_multipliers = (
        np.random.default_rng(seed).integers(2**64, size=(2, _NONZEROS, 1), dtype="u8")
        | 1
    )

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_vectors, dimensions), np.int64)
        for texts in (
            batch[0][rows] for batch in batches for rows in chunk_texts(batch[0])
        ):
            tokens = split_tokens(texts)
            hashes, ids, rows = _hash_tokens(tokens), tokens.ids, tokens.rows
            vector_indices = _lookup_vector_indices(
                tokens, hashes, vocabulary, buckets_per_shape
            )
            nonzero_dims = (hashes * hash_multipliers >> 32).astype(
                np.int64
            ) % dimensions
            is_same_text = rows[:-1] == rows[1:]
            bigram_ids = ids[:-1][is_same_text], ids[1:][is_same_text]
            for token_ids, neighbour_ids, side_dims in zip(
                bigram_ids, bigram_ids[::-1], nonzero_dims
            ):
                row_offsets = vector_indices[token_ids] * dimensions
                for i, dims in enumerate(side_dims):
                    np.add.at(
                        sums.reshape(-1), row_offsets + dims[neighbour_ids], (-1) ** i
                    )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"entry": nonzero_rows, "sums": matrix_to_list_array(sums[nonzero_rows])}
        )

    partial_sums_df = docs.select(text_bytes()).mapInArrow(
        sum_context_vectors, "entry bigint, sums array<bigint>"
    )
    totals_df = partial_sums_df.groupBy("entry").agg(
        *(F.sum(F.col("sums")[i]) for i in range(dimensions))
    )
    entry_ids, *sum_columns = totals_df.toArrow().columns
    sums = np.zeros((n_vectors, dimensions), np.float32)
    for dimension, column in enumerate(sum_columns):
        sums[entry_ids.to_numpy(), dimension] = column.to_numpy()
    is_observed = sums.any(axis=1)
    for buckets in np.split(sums[len(vocabulary) :], len(_SHAPES) + 1):
        buckets[~buckets.any(axis=1)] = buckets.sum(axis=0)
    vectors = _l2_normalize(sums)
    if is_observed.any():
        # All tokens co-occur with the most frequent ones. Subtract the mean so that this shared
        # component does not mask their differences.
        vectors[sums.any(axis=1)] -= vectors[is_observed].mean(axis=0)
    return WordVectors(vocabulary, _l2_normalize(vectors), buckets_per_shape)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)


def _hash_tokens(tokens: Tokens) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, np.asarray(tokens.distinct.view(pa.binary()))), "u8"
    )


def _lookup_vector_indices(
    tokens: Tokens, hashes: np.ndarray, vocabulary: pa.Array, n_buckets: int
) -> np.ndarray:
    """Return each distinct token's row index in the vector matrix."""
    indices = tokens.places_in(vocabulary)
    oov_ids = np.flatnonzero(indices == len(vocabulary))
    oov_tokens = tokens.distinct.take(oov_ids)
    shape_masks = [
        np.asarray(pc.call_function(predicate, [oov_tokens])) for predicate in _SHAPES
    ]
    shape_ids = np.select(shape_masks, range(len(_SHAPES)), len(_SHAPES))
    indices[oov_ids] += shape_ids * n_buckets + (hashes[oov_ids] % n_buckets).astype(
        np.int64
    )
    return indices


def _count_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens = split_tokens(texts)
    return tokens.distinct, np.bincount(tokens.ids)
