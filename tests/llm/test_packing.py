import random
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm.packing import assemble_sequences, assign_segments, pack_documents
from tests.llm.corpora import documents, generate_words, with_edge_case_rows
from tests.llm.libraries import tokenizers_ids
from tests.model.data import group_by_key
from tests.support import assert_rows_equal, get_physical_plan


def pack_by_linear_scan(lengths, capacity, attention_cost):
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    sequences = [
        [0.0, sequence_id, 0] for sequence_id in range(-(-sum(lengths) // capacity))
    ]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            sequence for sequence in sequences if sequence[2] - neg_length <= capacity
        ]
        target = (
            min(candidates)
            if candidates
            else min(sequences, key=lambda sequence: (sequence[2], sequence))
        )
        length = min(-neg_length, capacity - target[2])
        yield doc_index, start, length, target[1], target[2]
        target[0], target[2] = (
            target[0] + length + attention_cost * length**2,
            target[2] + length,
        )
        pending += [(neg_length + length, doc_index, start + length)] * (
            length < -neg_length
        )


@given(st.lists(st.integers(1, 70), max_size=40))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(lengths):
    assert assign_segments(lengths, 32, 0.25) == list(
        pack_by_linear_scan(lengths, 32, 0.25)
    )


def test_packs_each_token_exactly_once_into_contiguous_sequences(
    spark, merged_vocabulary
):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        [" ".join(generate_words(rng, rng.randrange(120))) for _ in range(150)]
        + ["long " * 20_000]
    )
    segments_df = pack_documents(
        documents(spark, rows), merged_vocabulary, end_id=1, capacity=256
    )
    assert "Exchange" not in get_physical_plan(segments_df)
    segments = sorted(segments_df.collect(), key=lambda segment: segment.offset)
    assert_rows_equal(
        [
            (segment.doc_id, segment.doc_tokens, position, token)
            for segment in segments
            for position, token in enumerate(
                np.frombuffer(segment.token_ids, "<u4"), segment.start
            )
        ],
        [
            (doc_id, len(ids), position, token)
            for doc_id, ids in (
                (doc_id, [*tokenizers_ids(text), 1]) for doc_id, text in rows
            )
            for position, token in enumerate(ids)
        ],
    )

    by_sequence = group_by_key((segment.sequence_id, segment) for segment in segments)
    assert 256 * len(by_sequence) - sum(segment.length for segment in segments) < 256
    for sequence in assemble_sequences(segments_df).collect():
        sequence_segments = by_sequence.pop(sequence.sequence_id)
        assert [segment.offset for segment in sequence_segments] == [
            0,
            *accumulate(sequence.lengths),
        ][:-1]
        assert sequence.token_ids == b"".join(
            segment.token_ids for segment in sequence_segments
        )
        assert len(sequence.token_ids) == 4 * sum(sequence.lengths) <= 4 * 256
    assert not by_sequence


def test_packing_is_independent_of_row_order_within_partition(spark, merged_vocabulary):
    rows = [(doc_id, "equal lengths") for doc_id in range(50)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, data), merged_vocabulary, 1, 16)
        for data in (rows, rows[::-1])
    )
    assert_rows_equal(forward_df, reversed_df.collect())
    assert pack_documents(documents(spark, []), merged_vocabulary, 1).collect() == []
