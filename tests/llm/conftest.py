"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallymill.llm import bpe


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def vocabulary(tokenizer_file: Path) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(str(tokenizer_file))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="session")
def ids_of(tokenizer: Tokenizer):
    """Return a function that encodes text to token ids with the tokenizers library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def data_dir(table, tmp_path):
    """Return a function that writes (rows, schema) pairs as input for the built-in queries."""

    def write_tables(**tables) -> str:
        for name, (rows, schema) in tables.items():
            table(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
