"""SimHash near-duplicate search that uses the codewords of a covering code as anchor points.

The anchors are the codewords of the Hamming code on a fingerprint's low 63 bits. Its covering
radius is one: every fingerprint has exactly one *nearest* anchor, at most one bit away. If two
fingerprints differ in at most d bits, each is within 1 + d bits of the other's nearest anchor. It
is therefore enough to replicate every fingerprint to all anchors within that distance and compare
it with the fingerprints that decode to them (Afrati et al., "Anchor-points algorithms for Hamming
and edit distances using MapReduce", 2014).

At most 128 distinct fingerprints decode to an anchor regardless of corpus size, so the number of
comparisons is linear in the input. Anchors with the same low bits form a *shard*. A fingerprint is
shuffled once per target shard, and is then replicated to that shard's anchors locally.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from staysift.llm.batches import chunk_by_size, ranges

COVERING_RADIUS = 1
CODE_BITS = 63
SYNDROME_BITS = 6

# Bit i is covered by the parity checks given by the set bits of i + 1.
PARITY_CHECKS = tuple(
    sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
    for check in range(SYNDROME_BITS)
)

_CODE_MASK = (1 << CODE_BITS) - 1
_BYTE_POPCOUNTS = np.array([byte.bit_count() for byte in range(256)], np.uint8)
# Number of replicas or comparisons that a task holds in memory at a time.
_BATCH_SIZE = 1 << 19


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: 0 for an anchor, else the 1-based bit to flip to reach one."""
    return sum(
        (_hamming_weights(words & mask) & 1) << check
        for check, mask in enumerate(PARITY_CHECKS)
    )


def flips(max_distance: int) -> np.ndarray:
    """Return all XOR masks with at most ``COVERING_RADIUS + max_distance`` bits set.

    A mask maps a fingerprint to an anchor if and only if mask and fingerprint have equal syndromes.
    """
    bits = [1 << bit for bit in range(CODE_BITS)]
    counts = range(COVERING_RADIUS + max_distance + 1)
    return np.array(
        [sum(subset) for count in counts for subset in combinations(bits, count)],
        np.int64,
    )


class ShardSearch:
    """Finds near-duplicate fingerprints within one shard."""

    def __init__(self, max_distance: int, shard_bits: int):
        self.max_distance = max_distance
        self.shard_mask = (1 << shard_bits) - 1
        flip_masks = flips(max_distance)
        routes = self._route(flip_masks, compute_syndromes(flip_masks))
        order = np.argsort(routes)
        self.routes = routes[order]
        self.flips = flip_masks[order]

    def shard_flips(self) -> list[tuple[int, int]]:
        """Return the (syndrome, shard XOR mask) pairs that route fingerprints to target shards."""
        routes = np.unique(self.routes).tolist()
        return [
            (route % (1 << SYNDROME_BITS), route >> SYNDROME_BITS) for route in routes
        ]

    def links(self, shard_table: pa.Table) -> pa.Table:
        """Return a spanning forest of the near-duplicate pairs.

        It preserves connectivity with at most one edge per fingerprint.
        """
        shard = shard_table["shard"][0].as_py()
        fingerprints = np.sort(shard_table["fingerprint"].to_numpy())
        syndromes = compute_syndromes(fingerprints)
        nearest_anchors = fingerprints & _CODE_MASK ^ (syndromes > 0) << (
            syndromes - 1
        ).clip(min=0)
        local_idx = np.flatnonzero(nearest_anchors & self.shard_mask == shard)
        local_idx = local_idx[np.argsort(nearest_anchors[local_idx])]
        anchors, bucket_starts, bucket_sizes = np.unique(
            nearest_anchors[local_idx], return_index=True, return_counts=True
        )

        routes = self._route(fingerprints ^ shard, syndromes)
        flip_starts = np.searchsorted(self.routes, routes)
        n_flips = np.searchsorted(self.routes, routes, "right") - flip_starts
        roots = np.arange(len(fingerprints))
        for chunk in chunk_by_size(n_flips, _BATCH_SIZE) if len(anchors) else ():
            query_idx, flip_idx = ranges(flip_starts[chunk], n_flips[chunk])
            query_idx += chunk.start
            probed_anchors = fingerprints[query_idx] & _CODE_MASK ^ self.flips[flip_idx]
            anchor_idx = np.searchsorted(anchors, probed_anchors).clip(
                max=len(anchors) - 1
            )
            is_hit = anchors[anchor_idx] == probed_anchors
            query_idx = query_idx[is_hit]
            anchor_idx = anchor_idx[is_hit]
            for probes in chunk_by_size(bucket_sizes[anchor_idx], _BATCH_SIZE):
                probe_idx, member_idx = ranges(
                    bucket_starts[anchor_idx[probes]], bucket_sizes[anchor_idx[probes]]
                )
                left = query_idx[probes][probe_idx]
                right = local_idx[member_idx]
                is_match = (
                    _hamming_weights(fingerprints[left] ^ fingerprints[right])
                    <= self.max_distance
                )
                roots = _union_sets(roots, left[is_match], right[is_match])
        has_parent = roots != np.arange(len(fingerprints))
        return pa.table(
            {"high": fingerprints[has_parent], "low": fingerprints[roots[has_parent]]}
        )

    def _route(self, flip_masks: np.ndarray, syndromes: np.ndarray) -> np.ndarray:
        return (flip_masks & self.shard_mask) << SYNDROME_BITS | syndromes


def _hamming_weights(words: np.ndarray) -> np.ndarray:
    return (
        _BYTE_POPCOUNTS[words.view(np.uint8)].reshape(-1, 8).sum(axis=1, dtype=np.int64)
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of the given pairs and return each item's root, its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
