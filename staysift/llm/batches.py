"""Array views of a batch of texts as bytes, code points and tokens."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time, to bound task memory. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20

NON_ASCII = bytes(range(0x80, 0x100))
LETTERS = string.ascii_letters.encode() + NON_ASCII
DIGITS = string.digits.encode()
PUNCTUATION = string.punctuation.encode()
NOT_WHITESPACE = bytes(
    byte for byte in range(256) if byte not in string.whitespace.encode()
)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    start, stop = int(offsets[0]), int(offsets[-1])
    return (
        np.frombuffer(data or b"", np.uint8)[start:stop],
        offsets.astype(np.int64) - start,
    )


def unflatten_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``, or of one oversized text."""
    return chunk_by_size(np.diff(flatten_texts(texts)[1]), max_bytes)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``, or of one oversized item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges and return each element's range index and value."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(counts)[:-1])[range_ids],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, including the first row."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def code_points(text: bytes) -> np.ndarray:
    """Decode UTF-8 text into an array of Unicode code points."""
    return np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)


class Tokens(NamedTuple):
    """The dictionary-encoded tokens of a batch of texts."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each token's text."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct token's vocabulary index, or ``len(vocabulary)`` if missing."""
        indices = pc.index_in(self.distinct, value_set=vocabulary)
        return indices.fill_null(len(vocabulary)).to_numpy().astype(np.int64)

    def tally(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count tokens per group, given each text's group id. Return (group, token id, count)."""
        vocab_size = max(len(self.distinct), 1)
        keys = np.repeat(group_ids.astype(np.int64), self.sizes) * vocab_size + self.ids
        keys, counts = np.unique(keys, return_counts=True)
        return keys // vocab_size, keys % vocab_size, counts


def tokenize(texts: pa.Array, *alphabets: bytes, lower: bool = False) -> Tokens:
    """Split texts into maximal runs of bytes from one alphabet. ``lower`` lower-cases A-Z first.

    An alphabet must contain all of ``NON_ASCII`` or none of it, so that multi-byte characters are
    never split.
    """
    byte_to_alphabet = np.zeros(256, np.uint8)
    for alphabet_id, alphabet in enumerate(alphabets, 1):
        byte_to_alphabet[list(alphabet)] = alphabet_id
    data, text_offsets = flatten_texts(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    alphabet_ids = np.frombuffer(raw.translate(byte_to_alphabet.tobytes()), np.uint8)
    is_boundary = np.append(changes(alphabet_ids), True)
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_token = alphabet_ids[run_offsets[:-1]] > 0
    encoded = unflatten_texts(raw, run_offsets).filter(is_token).dictionary_encode()
    token_offsets = np.searchsorted(run_offsets[:-1][is_token], text_offsets)
    ids = encoded.indices.to_numpy().astype(np.int64)
    return Tokens(encoded.dictionary.view(pa.string()), ids, token_offsets)
