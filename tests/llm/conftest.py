import os

import pytest

from linkloom.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from linkloom.llm.vocabulary import read_ranks, read_tokenizer, resolve_tokenizer_path


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def ranked_vocabulary():
    return read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="session")
def merged_vocabulary():
    return read_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))
