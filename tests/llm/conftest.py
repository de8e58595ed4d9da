from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from keyloom.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)
