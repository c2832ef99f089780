"""Fixtures for the corpus operator tests. All text in these tests is synthetic."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture
def documents(table):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    return lambda rows: table(
        "doc_id long, text string",
        [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ],
    )


@pytest.fixture
def prose():
    """Generate random text with the given word count and vocabulary size."""
    rng = random.Random(7)

    def make_word(word_id: int) -> str:
        return "".join(
            "ba de fi go ku la me ni po ru".split()[int(digit)]
            for digit in str(word_id)
        )

    return lambda words, vocabulary=5_000: " ".join(
        make_word(rng.randrange(vocabulary)) for _ in range(words)
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
