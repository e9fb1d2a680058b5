"""Depth-limited radix sort of the suffixes within a single task.

A *window* is a suffix truncated to the depth limit. Its *anchor* is its minimizer: the shorter,
fixed-length substring with the smallest hash, taking the leftmost on ties (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Identical windows have
the same anchor at the same offset, so that pair is a window's most significant digit. Adjacent
windows usually share an anchor, so they are shuffled as one *run* rather than copied individually.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from staysift.llm.batches import changes

DIGIT_BYTES = 8

# Windows per block during anchor selection, sized so that the arrays fit in the CPU cache.
_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_BASE = 0x9E3779B97F4A7C15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows: start offset, window count, anchor offset and anchor hash."""

    first: np.ndarray
    count: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def anchor_length(depth: int) -> int:
    """Return a third of the window size, balancing anchor selectivity against run length."""
    return max(depth // 3, 1)


def find_anchored_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> WindowRuns:
    """Group windows into runs that share an anchor, excluding those that cross a text boundary."""
    anchor_len = anchor_length(depth)
    n_candidates = depth - anchor_len + 1
    size = min(len(data), _BLOCK + depth)
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(size, dtype=np.uint64)
    split_points = np.union1d(offsets, offsets - depth + 1)

    block_runs = [WindowRuns(*np.zeros((4, 0), np.int64))]
    for start in range(0, len(data) - depth + 1, _BLOCK):
        block = data[start : start + _BLOCK + depth - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_len:] - prefix_sums[:-anchor_len]
        hashes *= inverses[: len(hashes)]
        minima = _sliding_minimum(
            hashes & ~_POSITION_MASK | positions[: len(hashes)], n_candidates
        )

        is_run_start = changes(minima)
        low, high = np.searchsorted(split_points, [start, start + len(minima)])
        is_run_start[split_points[low:high] - start] = True
        first = np.flatnonzero(is_run_start)
        anchor_at = (minima[first] & _POSITION_MASK).astype(np.int64)
        count = np.diff(first, append=len(minima))
        block_runs.append(
            WindowRuns(
                start + first,
                count,
                start + anchor_at,
                hashes[anchor_at].view(np.int64),
            )
        )

    runs = WindowRuns(*map(np.concatenate, zip(*block_runs)))
    within_text = (
        runs.first + depth <= offsets[np.searchsorted(offsets, runs.first, "right")]
    )
    return WindowRuns(*(column[within_text] for column in runs))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def is_first_occurrence(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray | int,
    top_digit: np.ndarray,
) -> np.ndarray:
    """Return a mask of first occurrences in ``starts``, comparing suffixes up to their depth.

    Suffixes are initially bucketed by ``top_digit``, and all suffixes in a bucket must have the
    same depth. Each pass reads the next eight bytes and sorts only the buckets whose members differ
    on them. Singleton buckets are pruned. Buckets that reach the depth contain identical windows,
    and because every pass is stable, the first member is the earliest occurrence.
    """
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    digits = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    is_first = np.ones(len(starts), bool)
    members = np.argsort(top_digit, kind="stable")
    is_start = changes(top_digit[members])
    pos = starts[members]
    remaining = np.broadcast_to(depths, len(starts))[members]

    while len(members):
        complete = remaining <= 0
        is_first[members[complete & ~is_start]] = False
        active = ~complete & ~(is_start & np.append(is_start[1:], True))
        if not active.all():
            members = members[active]
            is_start = is_start[active]
            pos = pos[active]
            remaining = remaining[active]
        digit = digits[pos]
        partial_idx = np.flatnonzero(remaining < DIGIT_BYTES)
        digit[partial_idx] <<= (8 * (DIGIT_BYTES - remaining[partial_idx])).astype(
            np.uint64
        )

        splits = changes(digit) & ~is_start
        if splits.any():
            bucket = np.cumsum(is_start)
            needs_sort = np.zeros(bucket[-1] + 1, bool)
            needs_sort[bucket[splits]] = True
            idx = np.flatnonzero(needs_sort[bucket])
            order = idx[np.lexsort((digit[idx].byteswap(), bucket[idx]))]
            members[idx], pos[idx], digit[idx] = (
                members[order],
                pos[order],
                digit[order],
            )
            is_start |= changes(digit)
        pos += DIGIT_BYTES
        remaining -= DIGIT_BYTES
    return is_first
