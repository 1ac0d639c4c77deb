"""Shared tokenizer path fixtures for the corpus tests."""

import pytest

from daybook.llm.queries import PIECE_MODEL, WORD_TOKENIZER, resolve_tokenizer_path


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)
