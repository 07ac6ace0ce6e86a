"""Split texts into the pre-tokens that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.batches import lengths_to_bounds, pack_ragged
from linkloom.llm.words import LOW_BYTE_MASKS, sliding_uint64

# The pre-tokenization regex for byte-level vocabularies, and the contraction suffixes it keeps intact.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

OTHER, LETTER, NUMBER, SPACE = range(4)


def character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = pack_ragged(data, lengths_to_bounds(_utf8_lengths(code_points))).view(
        pa.string()
    )
    class_lookup = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (SPACE, pc.utf8_is_space),
    ):
        class_lookup[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    # Arrow treats the four information separators as whitespace, but SPLIT_PATTERN does not.
    class_lookup[0x1C:0x20] = OTHER
    return class_lookup


def pretoken_bounds(
    data: np.ndarray, text_bounds: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Find the boundaries of all ``SPLIT_PATTERN`` matches in UTF-8 texts using vectorized operations.

    A pre-token is a run of characters of the same class, with three exceptions:

    - A whitespace run followed by non-whitespace is split before its last character.
    - If that last character is an ASCII space, it becomes part of the next pre-token.
    - An apostrophe that starts a pre-token is grouped with a following contraction suffix, and the
      pre-token ends there.
    """
    byte_classes = _byte_kinds(data, class_lookup)
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[text_bounds] = True
    is_start = is_text_boundary[: len(data) + 1].copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    is_whitespace = byte_classes == SPACE
    ends_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1 : len(data)]
    )
    is_ascii_space = data[:-1] == 0x20
    is_start[1:-1] &= ~(ends_whitespace & is_ascii_space)
    is_start[:-2] |= ends_whitespace & is_ascii_space
    last_whitespace_offsets = np.flatnonzero(ends_whitespace & ~is_ascii_space)
    while (
        is_continuation_byte := (data[last_whitespace_offsets] & 0xC0) == 0x80
    ).any():
        last_whitespace_offsets -= is_continuation_byte
    is_start[last_whitespace_offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    lookahead = sliding_uint64(data)[apostrophes]
    for contraction in CONTRACTIONS:
        size = len(contraction)
        starts = apostrophes[
            (lookahead & LOW_BYTE_MASKS[size]) == int.from_bytes(contraction, "little")
        ]
        starts = starts[
            ~is_text_boundary[starts + 1] & ~is_text_boundary[starts + size - 1]
        ]
        is_start[starts + 1], is_start[starts + size] = False, True
    return np.flatnonzero(is_start)


def _byte_kinds(data: np.ndarray, class_lookup: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(class_lookup[:256].tobytes()), np.uint8
    )
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii_offsets] = np.repeat(
        class_lookup[code_points], _utf8_lengths(code_points)
    )
    return byte_classes


def _utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return 1 + (code_points >= 0x80) + (code_points >= 0x800) + (code_points >= 0x10000)
