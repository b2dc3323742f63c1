"""Verify candidate fingerprints from a join by Hamming distance, without enumerating all pairs in a component.

Only pairs that are not yet connected can change a component. Comparing each fingerprint with its neighbours in sorted
order fully resolves small buckets and connects most near-duplicates in large ones. In a large bucket, only the
*outliers* (members outside its largest component) still need to be compared with the rest. If there are many, the
bucket is first split into pigeonhole blocks again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NEIGHBOURS = 32
# Approximate cost, in direct comparisons, of processing one fingerprint in one additional block.
PAIRS_PER_SPLIT_ROW = 300

_PAIRS_PER_BATCH = 1 << 16
_PROBES = 1000


def find_spanning_edges(
    buckets: np.ndarray, nodes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Connect close pairs in each bucket and return the non-root fingerprints and their roots (component minima)."""
    fingerprints, members = np.unique(nodes, return_inverse=True)
    union_find = _UnionFind(fingerprints.view(np.uint64), max_distance)
    union_find.connect(buckets, members)
    is_non_root = union_find.roots != np.arange(len(fingerprints))
    return fingerprints[is_non_root], fingerprints[union_find.roots[is_non_root]]


class _UnionFind:
    """Union-find over distinct fingerprints. ``roots`` maps each to the index of the smallest in its component."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int) -> None:
        self._bits = fingerprints
        self._max_distance = max_distance
        self.roots = np.arange(len(fingerprints))

    def connect(self, buckets: np.ndarray, members: np.ndarray) -> None:
        """Union all pairs of ``members`` that share a bucket and are within the maximum Hamming distance."""
        order = np.lexsort((members, buckets))
        buckets, members = buckets[order], members[order]
        offsets = np.concatenate(
            [[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(members)]]
        )
        sizes = np.diff(offsets)
        fingerprints = self._bits[members]
        for shift in range(1, min(NEIGHBOURS, sizes.max())):
            match_idx = np.flatnonzero(
                self._are_close(fingerprints[shift:], fingerprints[:-shift])
            )
            self._unite(members[match_idx], members[match_idx + shift])

        root_pairs = [np.empty((2, 0), np.intp)]
        for bucket_idx in np.flatnonzero(sizes > NEIGHBOURS):
            bucket = members[offsets[bucket_idx] : offsets[bucket_idx + 1]]
            outliers = self._outsiders(bucket)
            block_masks = self._worthwhile_blocks(outliers, bucket)
            for mask in block_masks:
                self.connect(self._bits[bucket] & mask, bucket)
            if not block_masks:
                root_pairs += self._close_roots(outliers, bucket)
        self._unite(*np.hstack(root_pairs))

    def _are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(left ^ right) <= self._max_distance

    def _outsiders(self, bucket: np.ndarray) -> np.ndarray:
        roots, sizes = np.unique(self.roots[bucket], return_counts=True)
        return bucket[self.roots[bucket] != roots[sizes.argmax()]]

    def _worthwhile_blocks(
        self, outliers: np.ndarray, bucket: np.ndarray
    ) -> list[np.uint64]:
        """Return ``max_distance + 1`` block masks, with the most selective bits spread evenly across them.

        Returns an empty list if splitting the bucket would not save work.
        """
        n_blocks = self._max_distance + 1
        if len(outliers) <= n_blocks * PAIRS_PER_SPLIT_ROW:
            return []
        bit_masks = np.uint64(1) << np.arange(64, dtype=np.uint64)
        samples = (
            self._bits[members[:: len(members) // _PROBES + 1], None]
            for members in (outliers, bucket)
        )
        outlier_freq, bucket_freq = (
            (sample & bit_masks > 0).mean(axis=0) for sample in samples
        )
        match_prob = outlier_freq * bucket_freq + (1 - outlier_freq) * (1 - bucket_freq)
        blocks = [np.argsort(match_prob)[i::n_blocks] for i in range(n_blocks)]
        saved_comparisons = len(outliers) * (
            1 - sum(match_prob[block].prod() for block in blocks)
        )
        return (
            [bit_masks[block].sum() for block in blocks]
            if saved_comparisons > n_blocks * PAIRS_PER_SPLIT_ROW
            else []
        )

    def _close_roots(
        self, outliers: np.ndarray, bucket: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the root pairs of components connected by an outlier, as arrays of shape (2, n)."""
        fingerprints = self._bits[outliers]
        batch_size = _PAIRS_PER_BATCH // (len(outliers) + 1) + 1
        for start in range(0, len(bucket), batch_size):
            batch = bucket[start : start + batch_size]
            member_idx, outlier_idx = np.divmod(
                np.flatnonzero(self._are_close(self._bits[batch, None], fingerprints)),
                len(fingerprints),
            )
            root_pairs = self.roots[
                np.stack([batch[member_idx], outliers[outlier_idx]])
            ]
            if (roots_differ := root_pairs[0] != root_pairs[1]).any():
                yield root_pairs[:, roots_differ]

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self.roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        self.roots = roots
