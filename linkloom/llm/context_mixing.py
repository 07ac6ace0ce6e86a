"""A vectorized byte-level context-mixing model, similar to the PAQ family of compressors.

Each byte is modeled as eight binary decisions. For each bit, several predictors look up the counts
of 0s and 1s for their hashed context. A gate selects a set of weights, a logistic mixer uses them to
combine the predictors' log-odds, and an adaptive probability map (APM) refines the result. Within a
block of text, each distinct (history, byte) pair is predicted only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.batches import lengths_to_bounds, segment_sums
from linkloom.llm.words import GOLDEN, LOW_BYTE_MASKS, Words, mix64, sliding_uint64

# Context length in bytes for each predictor. Beyond the nearest four bytes, context stops at the word boundary.
CONTEXT_ORDERS = (2, 4, 5, 7)
CROSS_WORD_ORDER = 4
HISTORY_BYTES = 7

MIN_TABLE_BITS = 22
SAMPLING_FACTOR = 256
BACKOFF_WEIGHT = 3.0
PROBABILITY_FLOOR = 0.001
MAP_STEPS = 24
BLOCK_BYTES = 2 << 20
FIRST_BLOCK_BYTES = 1 << 9
EVENTS_PER_STEP = 2048

BIT_SHIFTS = np.arange(7, -1, -1)[:, None]
HIGH_BYTE_MASKS = LOW_BYTE_MASKS.byteswap()


class EventBatch(NamedTuple):
    """Distinct (history, byte) events at the same offset within their words. The last array axis indexes events."""

    numbers: np.ndarray
    depth: int
    bits: np.ndarray
    partial_bytes: np.ndarray
    cells: np.ndarray


class TokenStream:
    """Normalized model input: ASCII-lowercased texts with a space after each word and a line feed after each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = Words(pc.ascii_lower(texts))
        lengths = np.insert(words.ends - words.starts + 1, words.bounds[1:], 1)
        self.token_bounds = lengths_to_bounds(lengths)
        self.bounds = self.token_bounds[words.bounds + np.arange(len(words.bounds))]
        self.data = np.full(self.bounds[-1], 0x20, np.uint8)
        is_word_byte = np.ones(len(self.data), bool)
        is_word_byte[self.token_bounds[1:] - 1] = False
        self.data[is_word_byte] = np.frombuffer(
            words.data.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8
        )
        self.data[self.bounds[1:] - 1] = 0x0A

    def __len__(self) -> int:
        return len(self.data)

    def keys(self, start: int, end: int) -> np.ndarray:
        """Pack each byte of a block and its visible history into a 64-bit key.

        The lowest byte is the current byte. The other seven hold its history, with the most recent byte highest.
        """
        depths = _distance_from_boundary(self.token_bounds, start, end)
        history_lengths = np.minimum(
            np.clip(depths + 1, CROSS_WORD_ORDER, HISTORY_BYTES),
            _distance_from_boundary(self.bounds, start, end),
        )
        window = np.concatenate(
            [
                np.zeros(max(HISTORY_BYTES - start, 0), np.uint8),
                self.data[max(start - HISTORY_BYTES, 0) : end],
            ]
        )
        return (
            sliding_uint64(window)[: end - start] << 8
            & HIGH_BYTE_MASKS.take(history_lengths)
            | self.data[start:end]
        )


def _distance_from_boundary(bounds: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the distance from each position in a block to the preceding boundary, capped at ``HISTORY_BYTES``."""
    local_bounds = (
        bounds[
            np.searchsorted(bounds, start - HISTORY_BYTES) : np.searchsorted(
                bounds, end
            )
        ]
        - start
        + HISTORY_BYTES
    )
    distances = np.full(end - start + 2 * HISTORY_BYTES, HISTORY_BYTES, np.uint8)
    for distance in reversed(range(HISTORY_BYTES)):
        distances[local_bounds + distance] = distance
    return distances[HISTORY_BYTES:-HISTORY_BYTES]


def empty_counts(table_bits: int) -> np.ndarray:
    """Create an empty count table. Each cell counts the 0s and 1s following one context and partial byte."""
    return np.zeros(((1 << table_bits) + 16, 2), np.float32)


def sample_cell_ids(stream: TokenStream) -> Iterator[np.ndarray]:
    """Yield each block's cell ids for one in ``SAMPLING_FACTOR`` contexts. All streams sample the same contexts."""
    for start in range(0, len(stream), 3 * BLOCK_BYTES):
        keys = pc.unique(
            stream.keys(start, min(start + 3 * BLOCK_BYTES, len(stream)))
        ).to_numpy()
        contexts = _hash_contexts(keys)
        orders, key_indices = np.nonzero(contexts < (1 << 64) // SAMPLING_FACTOR)
        partial_bytes = (keys[key_indices] & 0xFF | 0x100).view(
            np.int64
        ) >> BIT_SHIFTS + 1
        yield np.unique(contexts[orders, key_indices].view(np.int64) + partial_bytes)


def _hash_contexts(keys: np.ndarray) -> np.ndarray:
    """Hash each key's history at every context order."""
    return mix64(
        keys & HIGH_BYTE_MASKS[list(CONTEXT_ORDERS), None]
        | np.array(CONTEXT_ORDERS, np.uint64)[:, None]
    )


def _iter_event_batches(keys: np.ndarray, n_cells: int) -> Iterator[EventBatch]:
    """Yield distinct keys as small event batches. The cells for each context and nibble are contiguous in the table."""
    table_bits = n_cells.bit_length() - 1
    depths = np.full(len(keys), HISTORY_BYTES, np.uint8)
    for depth in reversed(range(HISTORY_BYTES)):
        depths[keys.view(np.uint8)[7 - depth :: 8] | 0x20 == 0x20] = depth
    for depth in range(HISTORY_BYTES + 1):
        indices_at_depth = np.flatnonzero(depths == depth)
        for start in range(0, len(indices_at_depth), EVENTS_PER_STEP):
            key_indices = indices_at_depth[start : start + EVENTS_PER_STEP]
            prefixed_bytes = (keys[key_indices] & 0xFF | 0x100).view(np.int64)
            partial_bytes = prefixed_bytes >> BIT_SHIFTS + 1
            high_nibble_hashes = _hash_contexts(keys[key_indices])
            low_nibble_hashes = (
                high_nibble_hashes + partial_bytes[4].view(np.uint64)
            ) * GOLDEN
            cells = np.empty((8, len(CONTEXT_ORDERS), len(key_indices)), np.int64)
            np.add(
                (high_nibble_hashes >> 64 - table_bits).view(np.int64),
                partial_bytes[:4, None],
                out=cells[:4],
            )
            partial_low_nibbles = (prefixed_bytes & 0xF | 0x10) >> BIT_SHIFTS[4:] + 1
            np.add(
                (low_nibble_hashes >> 64 - table_bits).view(np.int64),
                partial_low_nibbles[:, None],
                out=cells[4:],
            )
            yield EventBatch(
                key_indices,
                depth,
                prefixed_bytes >> BIT_SHIFTS & 1,
                partial_bytes,
                cells,
            )


def _log_odds(counts: np.ndarray, events: EventBatch) -> np.ndarray:
    """Return each predictor's log-odds of a 1, backing off to the next lower order for rare contexts."""
    cell_counts = counts.view(np.uint64).reshape(-1).take(events.cells).view(np.float32)
    odds = np.empty(events.cells.shape, np.float32)
    prior_zeros = prior_ones = BACKOFF_WEIGHT / 2
    for order in range(len(CONTEXT_ORDERS)):
        zeros = cell_counts[:, order, 0::2] + prior_zeros
        ones = cell_counts[:, order, 1::2] + prior_ones
        np.divide(ones, zeros, out=odds[:, order])
        if order + 1 < len(CONTEXT_ORDERS):
            scale = BACKOFF_WEIGHT / (zeros + ones)
            prior_zeros = zeros * scale + PROBABILITY_FLOOR
            prior_ones = ones * scale + PROBABILITY_FLOOR
    return np.log(odds, out=odds)


class Mixer(NamedTuple):
    """Mixer ``weights`` indexed by gate (offset in word, bit), and APM ``corrections`` by partial byte and log-odds."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        weights = np.full(
            (HISTORY_BYTES + 1, 8, len(CONTEXT_ORDERS)),
            1 / len(CONTEXT_ORDERS),
            np.float32,
        )
        return cls(weights, np.zeros(256 * MAP_STEPS, np.float32))

    def predict(
        self, events: EventBatch, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mixed and refined log-odds of a 1 for each bit, and the index of the APM entry used."""
        mixed = np.matmul(self.weights[events.depth, :, None], inputs)[:, 0]
        bins = np.clip(mixed + MAP_STEPS / 2, 0, MAP_STEPS - 1).astype(np.int64)
        map_indices = events.partial_bytes * MAP_STEPS + bins
        return mixed, mixed + self.corrections.take(map_indices), map_indices


class OnlineLearner:
    """Trains online: predicts a block, updates the mixer and APM from the errors, and only then counts the block.

    Blocks start small and grow with the number of bytes processed. Updates are Newton steps with an
    exponentially decaying curvature estimate, so no learning rate is needed.
    """

    def __init__(self, table_bits: int = MIN_TABLE_BITS):
        self.counts = empty_counts(table_bits)
        self.mixer = Mixer.untrained()
        self.n_bytes = 0
        self._curvature = np.zeros((*self.mixer.weights.shape, len(CONTEXT_ORDERS)))
        self._map_curvature = np.zeros(len(self.mixer.corrections))

    def learn(self, stream: TokenStream) -> None:
        start = 0
        while start < len(stream):
            end = min(
                start + min(max(self.n_bytes // 2, FIRST_BLOCK_BYTES), BLOCK_BYTES),
                len(stream),
            )
            self._learn_block(*np.unique(stream.keys(start, end), return_counts=True))
            self.n_bytes += end - start
            start = end

    def _learn_block(self, keys: np.ndarray, frequencies: np.ndarray) -> None:
        weights, corrections = self.mixer
        frequencies = frequencies.astype(np.float32)
        gradient = np.zeros(weights.shape)
        map_gradient = np.zeros(len(corrections))
        self._curvature *= 0.5
        self._map_curvature *= 0.5
        for events in _iter_event_batches(keys, len(self.counts)):
            event_counts = frequencies[events.numbers]
            bits = events.bits.astype(np.float32)
            inputs = _log_odds(self.counts, events)
            mixed, refined, map_indices = self.mixer.predict(events, inputs)
            prob = _sigmoid(mixed)
            refined_prob = _sigmoid(refined)
            gradient[events.depth] += np.matmul(
                inputs, (event_counts * (bits - prob))[..., None]
            )[..., 0]
            self._curvature[events.depth] += np.matmul(
                inputs * (event_counts * prob * (1 - prob))[:, None], inputs.mT
            )
            map_gradient += np.bincount(
                map_indices.ravel(),
                (event_counts * (bits - refined_prob)).ravel(),
                len(corrections),
            )
            variance = event_counts * refined_prob * (1 - refined_prob)
            self._map_curvature += np.bincount(
                map_indices.ravel(), variance.ravel(), len(corrections)
            )
        for events in _iter_event_batches(keys, len(self.counts)):
            event_counts = frequencies[events.numbers]
            count_indices = 2 * events.cells + events.bits[:, None]
            np.add.at(
                self.counts.reshape(-1),
                count_indices.ravel(),
                np.broadcast_to(event_counts, count_indices.shape).ravel(),
            )
        damped_hessian = self._curvature + 20 * np.eye(len(CONTEXT_ORDERS))
        weights += np.clip(
            np.linalg.solve(damped_hessian, gradient[..., None])[..., 0], -0.25, 0.25
        )
        corrections += np.clip(map_gradient / (2 * self._map_curvature + 20), -0.5, 0.5)


def code_lengths(stream: TokenStream, counts: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Return the code length of each text in bits, without updating the model."""
    totals = np.zeros(len(stream.bounds) - 1)
    # Scores are independent of block size, and larger blocks deduplicate more keys.
    block_bytes = 3 * BLOCK_BYTES
    for start in range(0, len(stream), block_bytes):
        end = min(start + block_bytes, len(stream))
        encoded = pa.array(stream.keys(start, end)).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        key_indices = encoded.indices.to_numpy()
        log_losses = np.zeros(len(keys), np.float32)
        sort_order = np.argsort(keys)
        for events in _iter_event_batches(keys[sort_order], len(counts)):
            refined = mixer.predict(events, _log_odds(counts, events))[1]
            error_log_odds = np.clip(
                refined * (1 - 2 * events.bits.astype(np.float32)), -30, 30
            )
            log_losses[sort_order[events.numbers]] = np.log1p(
                np.exp(error_log_odds)
            ).sum(axis=0)
        totals += segment_sums(
            log_losses.take(key_indices),
            np.clip(stream.bounds - start, 0, end - start),
            np.float64,
        )
    return totals / np.log(2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
