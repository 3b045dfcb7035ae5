"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from yearloom.llm.encoding import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
