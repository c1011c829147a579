import pytest
from tokenizers import Tokenizer

from shelfwright.llm.queries import BYTE_VOCABULARY_FILE, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return get_tokenizer_path(BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="session")
def token_ids(vocabulary_path):
    """Return a function that computes a document's token IDs directly with `tokenizers`."""
    tokenizer = Tokenizer.from_file(vocabulary_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
