"""Wrappers for the reference tokenizer libraries, whose token ids the encoder must reproduce."""

import base64
from functools import cache

import tiktoken
from tokenizers import Tokenizer

from linkloom.llm.pieces import SPLIT_PATTERN
from linkloom.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from linkloom.llm.vocabulary import resolve_tokenizer_path


@cache
def _build_encoding():
    lines = map(
        bytes.split,
        resolve_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _build_tokenizer():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def tiktoken_ids(text):
    return _build_encoding().encode_ordinary(text or "")


def tokenizers_ids(text):
    return _build_tokenizer().encode(text or "", add_special_tokens=False).ids
