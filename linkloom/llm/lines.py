"""Vectorized line-level counts and features for a batch of texts."""

import string

import numpy as np
import pyarrow as pa

from linkloom.llm.batches import range_coverage_mask, owners, run_bounds, segment_sums
from linkloom.llm.words import GOLDEN, Words, ngram_hashes, span_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Character classes counted for each line.
COUNTED_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": SYMBOLS,
    "exclamations": "!?",
    "markup": "+/=@[\\]^_`{}~",
}


class Lines:
    """The non-blank lines of a batch of texts, split on line feeds.

    Text ``j`` spans lines ``bounds[j]`` to ``bounds[j + 1]`` (exclusive).

    ``counts`` holds these per-line values:

    - ``words``: the number of words.
    - ``chars``: the number of code points in those words.
    - ``repeated_words``: the number of words covered by a trigram that repeats within the same text.
    - ``duplicates``: whether the line duplicates an earlier line of the same text.
    - One count for each class in ``COUNTED_CHAR_CLASSES``.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        data = words.data
        newline_offsets = np.flatnonzero(words.data == 0x0A)
        starts = np.sort(np.concatenate([words.byte_bounds[:-1], newline_offsets + 1]))
        ends = np.sort(np.concatenate([words.byte_bounds[1:], newline_offsets]))
        first_words = np.searchsorted(words.starts, starts)
        has_word = np.searchsorted(words.starts, ends) > first_words
        starts, ends, word_bounds = (
            starts[has_word],
            ends[has_word],
            np.append(first_words[has_word], len(words)),
        )
        self.bounds = np.searchsorted(word_bounds, words.bounds)
        self.ends_sentence = np.isin(
            data[words.ends[word_bounds[1:] - 1] - 1], list(b".!?\"'")
        )

        def count_bytes(byte_values: bytes) -> np.ndarray:
            mask = data.tobytes().translate(
                bytes(byte in byte_values for byte in range(256))
            )
            return np.diff(
                np.searchsorted(
                    np.flatnonzero(np.frombuffer(mask, bool)),
                    np.append(starts, len(data)),
                )
            )

        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[
            np.unique(
                _salt_hashes_by_text(span_hashes(data, starts, ends), self.bounds),
                return_index=True,
            )[1]
        ] = False
        self.counts = {
            name: count_bytes(characters.encode())
            for name, characters in COUNTED_CHAR_CLASSES.items()
        } | {
            "words": np.diff(word_bounds),
            "chars": segment_sums(words.ends - words.starts, word_bounds)
            - count_bytes(bytes(range(0x80, 0xC0))),
            "repeated_words": segment_sums(_in_repeated_window(words), word_bounds),
            "duplicates": is_duplicate,
        }

    def totals(self, name: str) -> np.ndarray:
        """Sum the named line count for each text."""
        return segment_sums(self.counts[name], self.bounds)

    def features(self) -> dict[str, np.ndarray]:
        """Return per-line features in [0, 1], computed without language-specific word lists."""
        counts = self.counts
        return {
            "bias": np.ones(len(self.ends_sentence)),
            "ends_sentence": self.ends_sentence,
            "shortness": 1 / counts["words"],
            "capital_share": counts["capitals"] / counts["chars"],
            "digit_share": counts["digits"] / counts["chars"],
            "markup_share": counts["markup"] / counts["chars"],
            "symbols_per_word": np.minimum(counts["symbols"] / counts["words"], 1),
            "exclamations_per_word": np.minimum(
                counts["exclamations"] / counts["words"], 1
            ),
            # Any long text repeats some phrases, so square the ratio to downweight low values.
            "repetition": np.square(counts["repeated_words"] / counts["words"]),
            "is_duplicate": counts["duplicates"],
        }


def _salt_hashes_by_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so they only match within the same text."""
    return hashes + owners(bounds).view(np.uint64) * GOLDEN


def _in_repeated_window(words: Words) -> np.ndarray:
    starts, bounds = words.windows(REPEAT_WINDOW)
    keys = _salt_hashes_by_text(
        ngram_hashes(words.hashes(), REPEAT_WINDOW)[starts], bounds
    )
    order = np.argsort(keys)
    key_counts = np.diff(run_bounds(keys[order]))
    repeated_starts = starts[order[np.repeat(key_counts > 1, key_counts)]]
    return range_coverage_mask(
        len(words), repeated_starts, repeated_starts + REPEAT_WINDOW
    )
