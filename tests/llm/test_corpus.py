import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm.batches import slice_batches, rebatch_by_key
from linkloom.llm.corpus import SCRATCH_SPARK_CONF, Corpus, CorpusScratch
from linkloom.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_words
from tests.support import assert_rows_equal

FRAGMENTS = ["a", "é", "\0", " ", "\n", "\x1c", "12345678" * 2]


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2))
def test_word_splitting_matches_brute_force_and_hashes_are_one_to_one(texts):
    words = Words(pa.array(texts).slice(1))
    expected = [*map(brute_force.words, texts[1:])]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert (actual, words.counts.tolist()) == (sum(expected, []), [*map(len, expected)])
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_slicing_and_rebatching_preserve_all_rows():
    texts = ["", "x" * 25, *["abc"] * 10, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(slices, []) == texts and len(slices) > 3
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4],
    ]


@pytest.mark.parametrize(("is_exact", "at_least"), [(True, 1), (False, 2)])
def test_counts_aggregate_across_chunks_and_map_back_to_documents(
    spark, is_exact, at_least
):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(["hot", *generate_words(rng, 30)])) for doc_id in range(120)
    ]
    counts = Counter(word for _, text in rows for word in text.split())

    def sum_word_counts(chunk, lookup_counts):
        counts_by_doc = lookup_counts(Words(chunk["text"]).hashes()).reshape(
            chunk.num_rows, -1
        )
        return pa.table({"doc_id": chunk["doc_id"], "n": counts_by_doc.sum(axis=1)})

    with CorpusScratch(spark) as scratch:
        corpus = Corpus(
            documents(spark, rows).select("doc_id", "text"), scratch, chunk_bytes=1000
        )
        corpus_counts = corpus.count(
            lambda batch: np.unique_counts(Words(batch["text"]).hashes()),
            at_least,
            is_exact,
        )
        assert corpus.n_chunks > 20
        assert corpus_counts.totals() == (len(counts), counts.total())
        expected = [
            (
                doc_id,
                sum(counts[word] for word in text.split() if counts[word] >= at_least),
            )
            for doc_id, text in rows
        ]
        assert_rows_equal(
            corpus_counts.map_chunks(sum_word_counts, "doc_id bigint, n bigint"),
            expected,
        )
    assert [spark.conf.get(name, None) for name in SCRATCH_SPARK_CONF] == [None, None]
