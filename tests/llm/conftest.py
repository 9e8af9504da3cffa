import pytest
from tokenizers import Tokenizer

from vitrine.llm.queries import BYTE_BPE_FILE
from vitrine.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="session")
def bpe_file():
    return tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def tokenizer(bpe_file):
    return Tokenizer.from_file(bpe_file)
