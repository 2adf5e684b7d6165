"""Shared tokenizer fixtures for the corpus tests."""

import os

import pytest
import tokenizers

from statecourse.llm.queries import VOCABULARY_FILE, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library():
    """Load the same vocabulary with Hugging Face ``tokenizers``, the reference implementation."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
