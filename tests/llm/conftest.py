"""Tokenizer fixtures shared by the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from salesmill.llm.queries import standard_vocabulary
from salesmill.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return standard_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text directly and appends the end-of-text token id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
