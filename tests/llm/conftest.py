import pytest
from tokenizers import Tokenizer

from pricelens.llm.tokenizing import vocabulary_file


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a document's full text and appends the end-of-text ID."""
    tokenizer = Tokenizer.from_file(str(vocabulary_file("word_bpe_49k.json")))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
