"""Byte-level BPE encoding and decoding on padded numpy matrices.

Each task pre-tokenizes a slice of texts into pieces and encodes each distinct piece once. Pieces of
similar length form the rows of a padded matrix. Each step drops finished rows, merges the leftmost
lowest-rank pair in every remaining row, shifts the following tokens left, and looks up only the two
new pairs per row. No shuffle is required.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.batches import (
    lengths_to_bounds,
    select_id_and_text,
    pack_ragged,
    concat_ranges,
    slice_batches,
    segment_sums,
    unpack_ragged,
)
from linkloom.llm.pieces import character_kinds, pretoken_bounds
from linkloom.llm.vocabulary import NO_RANK, Vocabulary

BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
MATRIX_CELLS = 1 << 17


class BpeCodec:
    """Encodes and decodes arrays of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kinds = character_kinds()
        self.padding = len(vocabulary.tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a ragged array of token ids."""
        data, text_bounds = unpack_ragged(texts)
        piece_bounds = pretoken_bounds(data, text_bounds, self.kinds)
        pieces = pack_ragged(data, piece_bounds).dictionary_encode()
        ids, bounds = unpack_ragged(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), "<i4"
        )
        return ids, bounds[np.searchsorted(piece_bounds, text_bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """Decode each segment of a ragged array of token ids into bytes."""
        is_in_range = not len(ids) or 0 <= ids.min() <= ids.max() < self.padding
        if not is_in_range or (tokens := self.vocabulary.tokens.take(ids)).null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_bounds = unpack_ragged(tokens)
        return pack_ragged(data, token_bounds[bounds])

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each piece by overwriting its byte ids with merged ids and padding, then dropping the padding."""
        data, bounds = unpack_ragged(pieces)
        ids = self.vocabulary.byte_ids[data]
        lengths = np.diff(bounds)
        bucket_ids = np.searchsorted(BUCKET_WIDTHS, lengths)
        if self.vocabulary.whole_pieces:
            vocab_ids = (
                pc.index_in(pieces, self.vocabulary.tokens).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(vocab_ids >= 0)
            ids[concat_ranges(bounds[matched], lengths[matched])] = self.padding
            ids[bounds[matched]], bucket_ids[matched] = vocab_ids[matched], -1

        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(bucket_ids == bucket)
            max_rows = MATRIX_CELLS // width
            for start in range(0, len(piece_indices), max_rows):
                rows = piece_indices[start : start + max_rows]
                positions = concat_ranges(bounds[rows], lengths[rows])
                token_mask = np.arange(width + 1) < lengths[rows, None]
                matrix = np.full(token_mask.shape, self.padding, np.int32)
                matrix[token_mask] = ids[positions]
                ids[positions] = self._merge_rows(matrix)[token_mask]

        oversized = np.flatnonzero(bucket_ids == len(BUCKET_WIDTHS))
        ranks = self.vocabulary.pairs.as_dict() if len(oversized) else {}
        for start, end in zip(bounds[oversized], bounds[oversized + 1]):
            ids[start:end] = self._merge_long_piece(ids[start:end].tolist(), ranks)
        is_token = ids != self.padding
        return pack_ragged(
            ids[is_token], lengths_to_bounds(segment_sums(is_token, bounds))
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge until no row has a ranked pair. The last column is padding, a sentinel for both ends of a row."""
        lookup = self.vocabulary.pairs.lookup
        result, row_indices = np.full_like(ids, self.padding), np.arange(len(ids))
        ranks = lookup(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(ids.shape)
        while len(ids):
            columns = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), columns]
            done, active = np.flatnonzero(min_ranks == NO_RANK), np.flatnonzero(
                min_ranks != NO_RANK
            )
            if len(done):
                result[row_indices[done], : ids.shape[1]] = ids[done]
                ids, ranks, row_indices, columns, min_ranks = (
                    a.take(active, 0)
                    for a in (ids, ranks, row_indices, columns, min_ranks)
                )

            width = ids.shape[1] - 1
            shift_mask = np.arange(width) > columns[:, None]
            ids, ranks = (
                np.where(shift_mask, a[:, 1:], a[:, :-1]) for a in (ids, ranks)
            )
            flat_indices = np.arange(len(ids)) * width + columns
            merged = self.vocabulary.id_of_rank[min_ranks]
            ids.put(flat_indices, merged)
            ranks.put(flat_indices, lookup(merged, ids.take(flat_indices + 1)))
            ranks.put(flat_indices - 1, lookup(ids.take(flat_indices - 1), merged))
        return result

    def _merge_long_piece(
        self, ids: list[int], ranks: dict[tuple[int, int], int]
    ) -> list[int]:
        """Merge in the same order as ``_merge_rows``, using a heap to avoid quadratic cost in the piece length."""
        ids = [self.padding, *ids, self.padding]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if ranks.get((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = int(self.vocabulary.id_of_rank[rank]), self.padding
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (ids[left], ids[next_pos[left]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return ids[1:-1]


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Tokenize each row's full ``text`` without special tokens, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an integer array or, if ``packed`` is set, a binary value of little-endian 32-bit
    integers. Null or empty text produces no ids. Each input row produces one output row, even if its
    ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    codec = BpeCodec(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, bounds = codec.encode(batch["text"])
            token_ids = (
                pack_ragged(ids, bounds)
                if packed
                else pa.ListArray.from_arrays(bounds, ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "token_ids": token_ids,
                }
            )

    id_type = "binary" if packed else "array<int>"
    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"doc_id bigint, n_tokens bigint, token_ids {id_type}"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a ``decoded`` column, replacing it if it exists.

    The output is binary because a token sequence may end mid-character. A null list decodes to empty
    bytes, null elements are skipped, and an out-of-vocabulary id fails the job.
    """
    codec = BpeCodec(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for batch_slice in slice_batches(
                [pa.record_batch({"ids": _pack_token_ids(batch["token_ids"])})], "ids"
            ):
                decoded = codec.decode(*unpack_ragged(batch_slice["ids"], "<i4"))
                yield batch.slice(start, len(decoded)).append_column("decoded", decoded)
                start += len(decoded)

    df = df.drop("decoded")
    return df.mapInArrow(
        decode_batches, df.schema.toNullable().add("decoded", "binary")
    )


def _pack_token_ids(token_ids: pa.Array) -> pa.Array:
    if not pa.types.is_list(token_ids.type):
        return token_ids
    ids = token_ids.flatten()
    bounds = lengths_to_bounds(token_ids.value_lengths().fill_null(0).to_numpy())
    non_null_counts = segment_sums(
        ids.is_valid().to_numpy(zero_copy_only=False), bounds
    )
    return pack_ragged(
        ids.drop_null().cast(pa.int32()).to_numpy(), lengths_to_bounds(non_null_counts)
    )
