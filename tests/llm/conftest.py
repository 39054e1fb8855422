import os

import pytest
from tokenizers import Tokenizer

from reelwise.llm.bpe import DEFAULT_VOCABULARY, ByteBpe


@pytest.fixture(scope="session")
def vocabulary():
    return ByteBpe.load()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the same vocabulary with ``tokenizers``, the reference implementation our results must match."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
