"""Byte-level BPE vocabularies as NumPy lookup tables, read from rank files or tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from linkloom.errors import SettingsError
from linkloom.llm.words import GOLDEN

NO_RANK = np.iinfo(np.int32).max
EMPTY_SLOT = -1


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


class PairRankTable:
    """An open-addressing hash table mapping token id pairs to merge ranks, with vectorized lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self.bits = len(ranks).bit_length() + 2
        self.keys = np.full(1 << self.bits, EMPTY_SLOT, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_free = self.keys[slots] == EMPTY_SLOT
            self.keys[slots[is_free]] = keys[is_free]
            is_inserted = self.keys[slots] == keys
            self.ranks[slots[is_inserted]] = ranks[is_inserted]
            keys = keys[~is_inserted]
            ranks = ranks[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self.keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_RANK`` if it has no merge rule."""
        keys, slots = self._home(left, right)
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != EMPTY_SLOT)]
        return self.ranks[slots]

    def as_dict(self) -> dict[tuple[int, int], int]:
        used = self.keys != EMPTY_SLOT
        return {
            divmod(key, 1 << 32): rank
            for key, rank in zip(self.keys[used].tolist(), self.ranks[used].tolist())
        }

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN >> 64 - self.bits).view(np.int64)


class Vocabulary:
    """The bytes of each token id, and the BPE merge rules as ``(left id, right id, rank, merged id)``.

    With ``whole_pieces``, a piece of text that matches a token is encoded as that token even if no merges
    produce it. A vocabulary is loaded on the driver and uses a few megabytes in each task.
    """

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[int, int, int, int]],
        whole_pieces: bool,
    ):
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise SettingsError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.whole_pieces = whole_pieces
        left, right, ranks, merged = np.array(merges, np.int32).reshape(-1, 4).T
        self.pairs = PairRankTable(left, right, ranks)
        self.id_of_rank = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self.id_of_rank[ranks] = merged


def read_ranks(path: str | Path) -> Vocabulary:
    """Read a tiktoken rank file. A token's rank is its id, and two tokens merge if their concatenation is a token."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (ids[token[:split_index]], ids[token[split_index:]], rank, rank)
        for token, rank in ids.items()
        for split_index in range(1, len(token))
        if token[:split_index] in ids and token[split_index:] in ids
    ]
    return Vocabulary(ids, merges, whole_pieces=True)


def read_tokenizer(path: str | Path) -> Vocabulary:
    """Read a plain byte-level BPE file in Hugging Face tokenizers format, treating special tokens as ordinary text."""
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False,
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [not token["special"] for token in spec.get("added_tokens", [])]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise SettingsError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file encodes printable Latin-1 bytes as themselves and the rest as code points starting at U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(unprintable, 0x100))
    vocab = model["vocab"]
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return Vocabulary(
        {
            token.translate(to_latin_1).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        },
        [
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        ],
        whole_pieces=bool(model.get("ignore_merges")),
    )
