"""Task-local steps of a set similarity join: index-level skipping and answer-level skipping.

Both techniques are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (VLDB 2017). Elements are 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from linkloom.llm.batches import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    segment_sums,
)

MAX_FAMILY_SETS = 2048
MAX_CLUSTER_ELEMENTS = 1 << 19
PRODUCT_COLUMNS = 1024


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold as an exact fraction, with the overlap bounds it implies."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap a set of this size needs to match any other set."""
        return -(-size * self.numerator // self.denominator)

    def pair_overlap(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the minimum overlap two sets need to match, given the sum of their sizes."""
        return -(size_sum * -self.numerator // (self.numerator + self.denominator))

    def largest_pair(self, overlap: np.ndarray) -> np.ndarray:
        """Return the largest sum of two set sizes for which ``overlap`` meets the threshold."""
        return overlap * (self.numerator + self.denominator) // self.numerator


def find_candidate_pairs(
    list_bounds: np.ndarray,
    sizes: np.ndarray,
    suffix_lengths: np.ndarray,
    threshold: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of entries in each posting list whose suffixes are long enough to meet the threshold.

    An entry holds its set's size and the length of the suffix starting at the indexed element. Each list
    is sorted by size and then by position, forming blocks of equal size. A probe skips blocks whose sets
    are too large for its own suffix, and stops scanning a block at the first entry whose suffix is too short.
    """
    list_ids = owners(list_bounds)
    entries = np.arange(len(sizes))
    uint32_max = (1 << 32) - 1
    block_bounds = run_bounds(list_ids, sizes)
    block_ids = owners(block_bounds)
    block_keys = (list_ids << 32 | sizes)[block_bounds[:-1]]

    max_match_sizes = np.clip(
        threshold.largest_pair(suffix_lengths) - sizes, 0, uint32_max
    )
    n_blocks = np.maximum(
        np.searchsorted(block_keys, list_ids << 32 | max_match_sizes, "right")
        - block_ids,
        0,
    )
    probes = np.repeat(entries, n_blocks)
    probed_blocks = concat_ranges(block_ids, n_blocks)

    min_overlaps = threshold.pair_overlap(
        sizes[probes] + sizes[block_bounds[probed_blocks]]
    )
    starts = np.maximum(block_bounds[probed_blocks], probes + 1)
    stops = np.searchsorted(
        block_ids << 32 | uint32_max - suffix_lengths,
        probed_blocks << 32 | uint32_max - min_overlaps,
        "right",
    )
    n_candidates = np.maximum(stops - starts, 0)
    return np.repeat(probes, n_candidates), concat_ranges(starts, n_candidates)


@dataclass(frozen=True)
class SetCluster:
    """Similar sets, each stored as its symmetric difference (``changes``) with the sorted ``pivot``.

    ``sizes`` may include elements that were pruned because they occur in no other set.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    n_changes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray

    def to_bytes(self) -> bytes:
        parts = [
            self.ids,
            self.sizes,
            self.copies,
            self.n_changes,
            self.pivot,
            self.changes,
        ]
        return np.concatenate(
            [[len(self.ids), len(self.pivot)], *parts], dtype=np.int64
        ).tobytes()

    @classmethod
    def from_bytes(cls, packed: bytes) -> SetCluster:
        values = np.frombuffer(packed, np.int64)
        n_sets, n_pivot = values[:2].tolist()
        per_set = values[2 : 2 + 4 * n_sets]
        elements = values[2 + 4 * n_sets :]
        return cls(*per_set.reshape(4, n_sets), elements[:n_pivot], elements[n_pivot:])

    def overlaps(self, other: SetCluster) -> np.ndarray:
        """Return the pairwise intersection sizes between the sets in this cluster and those in ``other``.

        Only the pivots are intersected directly. Each pair's overlap is derived from that result by adjusting
        for either set's changes that occur in the opposite pivot, and for the changes common to both sets.
        """
        signs, other_signs = self._signs(), other._signs()
        deltas = segment_sums(
            signs * _isin_sorted(self.changes, other.pivot),
            lengths_to_bounds(self.n_changes),
        )
        other_deltas = segment_sums(
            other_signs * _isin_sorted(other.changes, self.pivot),
            lengths_to_bounds(other.n_changes),
        )
        overlaps = np.add.outer(
            deltas + np.count_nonzero(_isin_sorted(self.pivot, other.pivot)),
            other_deltas,
        )
        common = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(common), PRODUCT_COLUMNS):
            elements = common[start : start + PRODUCT_COLUMNS]
            product = (
                self._change_matrix(signs, elements)
                @ other._change_matrix(other_signs, elements).T
            )
            np.add(overlaps, product, out=overlaps, casting="unsafe")
        return overlaps

    def links(self, other: SetCluster, threshold: JaccardThreshold) -> np.ndarray:
        """Return ``(set id, root id, linked copies)`` rows for the sets that match a set in the opposite cluster.

        Sets in the same connected component share a root, so individual pairs need not be emitted.
        """
        is_linked = self.overlaps(other) >= threshold.pair_overlap(
            np.add.outer(self.sizes, other.sizes)
        )
        if other is self:
            np.fill_diagonal(is_linked, True)
        roots, other_roots = _label_bipartite_components(is_linked)
        rows = np.column_stack(
            [self.ids, self.ids[roots], np.einsum("ij,j->i", is_linked, other.copies)]
        )
        if other is self:
            rows[:, 2] -= self.copies
        else:
            n_linked = np.einsum("ij,i->j", is_linked, self.copies)
            rows = np.concatenate(
                [rows, np.column_stack([other.ids, self.ids[other_roots], n_linked])]
            )
        return rows[rows[:, 2] > 0]

    def _signs(self) -> np.ndarray:
        """Return -1 for each change that removes a pivot element and 1 for each that adds an element."""
        return np.where(_isin_sorted(self.changes, self.pivot), -1, 1)

    def _change_matrix(self, signs: np.ndarray, elements: np.ndarray) -> np.ndarray:
        mask = _isin_sorted(self.changes, elements)
        set_indices = np.repeat(np.arange(len(self.ids)), self.n_changes)
        matrix = np.zeros((len(self.ids), len(elements)), np.float32)
        matrix[set_indices[mask], np.searchsorted(elements, self.changes[mask])] = (
            signs[mask]
        )
        return matrix


class SetClusterBuilder:
    """Builds a cluster of sets similar to a pivot, and its index entries, with limits on set and element counts."""

    def __init__(self, pivot: np.ndarray, threshold: JaccardThreshold):
        self.pivot = np.sort(pivot)
        self.threshold = threshold
        self.members = []
        self.changes = []
        self.prefixes = []
        self.n_elements = 0

    def offer(self, set_id: int, size: int, copies: int, elements: np.ndarray) -> bool:
        """Add a set if the cluster has capacity and the set is similar to the pivot. Return whether it was added.

        ``elements`` holds the elements it shares with other sets, rarest first.
        """
        if (
            len(self.members) == MAX_FAMILY_SETS
            or self.n_elements > MAX_CLUSTER_ELEMENTS
        ):
            return False
        changes = np.setxor1d(self.pivot, elements, assume_unique=True)
        if 3 * len(changes) > len(self.pivot) + len(elements):
            return False
        prefix = elements[
            : len(elements) - self.threshold.least_overlap(size) + 1
        ].copy()
        self.members.append(
            (set_id, size, copies, len(changes), len(elements), len(prefix))
        )
        self.changes.append(changes)
        self.prefixes.append(prefix)
        self.n_elements += len(changes) + len(prefix)
        return True

    def family(self) -> SetCluster:
        return SetCluster(
            *np.array(self.members).T[:4], self.pivot, np.concatenate(self.changes)
        )

    def index_entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct prefix element with the minimum set size and maximum suffix length of its members.

        Two similar sets always share a prefix element, and these bounds never filter out such a pair.
        """
        _, sizes, _, _, lengths, prefix_lengths = np.array(self.members).T
        elements = np.concatenate(self.prefixes)
        order = np.argsort(elements)
        run_starts = run_bounds(elements[order])[:-1]
        return (
            elements[order[run_starts]],
            np.minimum.reduceat(np.repeat(sizes, prefix_lengths)[order], run_starts),
            np.maximum.reduceat(
                -concat_ranges(-lengths, prefix_lengths)[order], run_starts
            ),
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _label_bipartite_components(is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of an adjacency matrix with the first row in its component, or -1 if isolated."""
    row_labels, column_labels = (np.full(size, -1) for size in is_linked.shape)
    for root in np.flatnonzero(is_linked.any(axis=1)):
        rows = [root] if row_labels[root] < 0 else []
        while len(rows):
            row_labels[rows] = root
            columns = np.flatnonzero(is_linked[rows].any(axis=0) & (column_labels < 0))
            column_labels[columns] = root
            rows = np.flatnonzero(is_linked[:, columns].any(axis=1) & (row_labels < 0))
    return row_labels, column_labels
