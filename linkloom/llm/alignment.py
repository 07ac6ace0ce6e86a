"""Compute the longest common subsequence (LCS) of two sequences in linear space."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending positions in ``left`` of an LCS with ``right``. Items must be 64-bit integers."""
    shared = set(left).intersection(right)
    positions = [position for position, item in enumerate(left) if item in shared]
    left, right = [left[position] for position in positions], [
        item for item in right if item in shared
    ]
    if left == right:
        return positions
    if len(right) == len(shared):
        index_by_item = {item: index for index, item in enumerate(right)}
        lcs_indices = _longest_increasing_subsequence(
            [index_by_item[item] for item in left]
        )
    else:
        lcs_indices = _hirschberg_align(np.array(left), np.array(right))
    return [positions[index] for index in lcs_indices]


def _longest_increasing_subsequence(values: list[int]) -> list[int]:
    """Return the indices of a longest increasing subsequence, using patience sorting.

    LCS reduces to this problem when one sequence has no duplicates.
    """
    tails, ranks = [], []
    for value in values:
        ranks.append(bisect_left(tails, value))
        tails[ranks[-1] : ranks[-1] + 1] = [value]
    indices = []
    for position in reversed(range(len(values))):
        if ranks[position] == len(tails) - 1 - len(indices):
            indices.append(position)
    return indices[::-1]


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Align with Hirschberg's algorithm: halve ``left``, find the optimal split of ``right``, and recurse."""
    n_prefix = _common_prefix_length(left, right)
    n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
    prefix = list(range(n_prefix))
    suffix = list(range(len(left) - n_suffix, len(left)))
    left = left[n_prefix : len(left) - n_suffix]
    right = right[n_prefix : len(right) - n_suffix]
    if len(left) <= 1 or not len(right):
        return prefix + [n_prefix] * bool(np.isin(left, right).any()) + suffix
    middle = len(left) // 2
    split = np.argmax(
        _lcs_lengths(left[:middle], right)
        + _lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
    )
    first = _hirschberg_align(left[:middle], right[:split])
    second = _hirschberg_align(left[middle:], right[split:])
    return (
        prefix
        + [n_prefix + index for index in first]
        + [n_prefix + middle + index for index in second]
        + suffix
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.append(left[: len(right)] == right[: len(left)], False).argmin())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``. Each DP row is an integer bit vector."""
    row = mask = (1 << len(right)) - 1
    for item in left:
        matches = row & int.from_bytes(
            np.packbits(right == item, bitorder="little"), "little"
        )
        row = (row + matches | row - matches) & mask
    increments = np.frombuffer(
        (row ^ mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.unpackbits(increments, count=len(right), bitorder="little").cumsum(
            dtype=np.int64
        ),
    )
