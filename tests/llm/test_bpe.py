import base64
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.errors import SettingsError
from linkloom.llm.batches import unpack_ragged
from linkloom.llm.bpe import BUCKET_WIDTHS, BpeCodec, decode, encode
from linkloom.llm.pieces import SPLIT_PATTERN, character_kinds, pretoken_bounds
from linkloom.llm.vocabulary import read_ranks, read_tokenizer, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_rows,
)
from tests.llm.libraries import tiktoken_ids, tokenizers_ids
from tests.support import assert_rows_equal, create_df

KINDS = character_kinds()
FRAGMENTS = [
    *"'''   stmdS7²é語🙂.,\n\t\x1c\x85\xa0\x00",
    "re",
    "ve",
    "ll",
    "\N{IDEOGRAPHIC SPACE}",
    "the",
    "ing",
]
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text(ASSIGNED_CHARACTERS),
    max_size=8,
)


@settings(max_examples=500)
@given(TEXTS)
def test_pretokenization_matches_split_pattern(texts):
    data, bounds = unpack_ragged(pa.array(texts, pa.string()))
    pretokens = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(pretoken_bounds(data, bounds, KINDS))
    ]
    assert pretokens == [
        pretoken for text in texts for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("name", "expected"), [("ranked", tiktoken_ids), ("merged", tokenizers_ids)]
)
def test_token_ids_match_reference_libraries(request, name, expected):
    rng = random.Random(0)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(500)),
    ]
    texts += [
        f"{chr(codepoint)}'s 1{chr(codepoint)}"
        for codepoint in range(0, 0x40000, 13)
        if not 0xD800 <= codepoint < 0xE000
    ]
    for length in (width + extra for width in BUCKET_WIDTHS for extra in (0, 1)):
        texts += [
            "".join(generate_words(rng, length))[:length],
            "a" * length,
            " " * length,
            "=" * length,
        ]
    ids, bounds = BpeCodec(request.getfixturevalue(f"{name}_vocabulary")).encode(
        pa.array(texts)
    )
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        *map(expected, texts)
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_every_row_round_trips(spark, ranked_vocabulary, packed):
    rows = with_edge_case_rows(
        [
            " ".join(generate_words(random.Random(1), 200_000)),
            "".join(generate_words(random.Random(2), 3000)),
        ]
    )
    result = decode(
        encode(documents(spark, rows), ranked_vocabulary, packed), ranked_vocabulary
    ).collect()
    actual = [
        (doc_id, n_tokens, tuple(np.frombuffer(ids, "<u4") if packed else ids), text)
        for doc_id, n_tokens, ids, text in result
    ]
    expected = [
        (doc_id, len(ids := tuple(tiktoken_ids(text))), ids, (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(actual, expected)


def test_decode_handles_nulls_and_empty_input_but_rejects_unknown_ids(
    spark, ranked_vocabulary
):
    token_id_lists = [None, [], [None, *tiktoken_ids("é")]]
    encoded_df = create_df(
        spark,
        "token_ids array<bigint>, decoded int",
        *((ids, 0) for ids in token_id_lists),
    )
    assert_rows_equal(
        decode(encoded_df, ranked_vocabulary).select("decoded"),
        [[b""], [b""], ["é".encode()]],
    )
    assert (
        decode(
            encode(documents(spark, []), ranked_vocabulary), ranked_vocabulary
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        BpeCodec(ranked_vocabulary).decode(np.array([10**6]), np.array([0, 1]))


def test_pretoken_in_vocabulary_is_encoded_without_merges(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    assert BpeCodec(read_ranks(tmp_path / "ranks")).encode(pa.array(["abc", "abcd"]))[
        0
    ].tolist() == [256, *b"abcd"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(SettingsError, match="byte-level"):
        read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
