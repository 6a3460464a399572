import pytest
from tokenizers import Tokenizer

from rillstat.llm.bpe import BytePairTokenizer, get_tokenizer_path
from rillstat.llm.queries import BPE_TOKENIZER_FILE, load_bpe_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return load_bpe_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BPE_TOKENIZER_FILE))
