"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention masked at document boundaries, a segment of n tokens costs ``n + attention_cost * n**2``,
so sequences of equal length can vary widely in compute time. Documents are processed longest first,
and each is assigned to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from linkloom.llm.batches import (
    lengths_to_bounds,
    select_id_and_text,
    pack_ragged,
    concat_ranges,
    slice_batches,
)
from linkloom.llm.bpe import BpeCodec
from linkloom.llm.vocabulary import Vocabulary
from linkloom.runtime.splits import estimate_size_bytes

# A transformer layer of width d takes about 24 * d**2 operations per token and 4 * d per token pair.
ATTENTION_COST = 1 / (6 * 2048)
MIN_PARTITION_BYTES = 1 << 20

SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    attention_cost: float = ATTENTION_COST,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per segment: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, its estimated ``cost``,
    and its ``token_ids`` as little-endian 32-bit integers. Segments are contiguous within a sequence.
    Sequence ids are unique but not consecutive.

    Each task packs batches of a few megabytes of text, so no shuffle is needed. Total padding per batch
    is less than one sequence. A retried task produces the same batches and segments.

    Null or empty text encodes to just ``end_id``. Rows with a null or duplicate ``doc_id`` are packed
    as separate documents, length ties are broken by ``doc_id``, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    codec = BpeCodec(vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = None
        for batch in slice_batches(batches):
            if base_sequence_id is None:
                base_sequence_id = batch["row_id"][0].as_py()
            ids, bounds = codec.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_tokens = np.diff(bounds) + 1
            doc_idx, start, length, seq_idx, offset = np.array(
                assign_segments(doc_tokens.tolist(), capacity, attention_cost)
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": base_sequence_id + seq_idx,
                    "offset": offset,
                    "cost": length + attention_cost * np.square(length, dtype=float),
                    "token_ids": pack_ragged(
                        ids[
                            concat_ranges(
                                lengths_to_bounds(doc_tokens)[doc_idx] + start, length
                            )
                        ],
                        lengths_to_bounds(length),
                    ),
                }
            )
            base_sequence_id += int(seq_idx.max()) + 1

    texts_df = select_id_and_text(docs)
    # Each partition leaves a partially filled sequence, so coalesce small partitions to reduce padding.
    n_partitions = min(
        estimate_size_bytes(texts_df) // MIN_PARTITION_BYTES + 1, 2**31 - 1
    )
    sorted_df = texts_df.coalesce(n_partitions).sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("row_id", monotonically_increasing_id()).mapInArrow(
        pack_partition, SEGMENT_SCHEMA
    )


def assign_segments(
    lengths: Sequence[int], capacity: int, attention_cost: float
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents into the minimum number of sequences.

    Returns segments as ``(doc_idx, start, length, seq_idx, offset)`` tuples.

    A document that does not fit in any sequence is split: it fills the sequence with the most free
    capacity and the remainder is requeued. Lengths are processed in descending order, so a sequence
    that can fit the current document can also fit the next.
    """
    pending = sorted(
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    )
    capacity_heap = [
        (0, 0.0, seq_idx) for seq_idx in range(-(-sum(lengths) // capacity))
    ]
    cost_heap, segments = [], []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        while capacity_heap and capacity_heap[0][0] + length <= capacity:
            used, cost, seq_idx = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, used))
        if cost_heap:
            cost, seq_idx, used = heapq.heappop(cost_heap)
        else:
            used, cost, seq_idx = heapq.heappop(capacity_heap)
            available = capacity - used
            heapq.heappush(pending, (available - length, doc_idx, start + available))
            length = available
        segments.append((doc_idx, start, length, seq_idx, used))
        heapq.heappush(
            capacity_heap,
            (used + length, cost + length + attention_cost * length**2, seq_idx),
        )
    return segments


def assemble_sequences(segments_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``token_ids``, segment ``lengths`` and total ``cost``."""
    sorted_segments = array_sort(collect_list(struct("offset", "length", "token_ids")))
    sequences_df = segments_df.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("cost").alias("cost")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("token_ids")
    return sequences_df.select(
        "sequence_id", token_ids, col("pieces.length").alias("lengths"), "cost"
    )
