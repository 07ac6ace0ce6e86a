"""Vectorized whitespace tokenization and 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import xxhash

from linkloom.llm.batches import lengths_to_bounds, concat_ranges, unpack_ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
SHORT_SPAN_BYTES = 32


class Words:
    """The words in an array of texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``j`` spans the words from ``bounds[j]`` up to
    ``bounds[j + 1]`` and the bytes from ``byte_bounds[j]`` up to ``byte_bounds[j + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_bounds = unpack_ragged(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word sliding window, as a ragged array grouped by text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in full. Short spans are vectorized eight bytes at a time; long ones are hashed in a loop."""
    lengths = ends - starts
    blocks = sliding_uint64(data)
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN
        + (blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                blocks[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each window of ``width`` consecutive hashes, indexed by start position."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
        current_width += step
    return hashes
