"""Fixtures that load tokenizer definitions and force the large-table code paths."""

from __future__ import annotations

import pytest

from topicmill.llm import frames
from topicmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from topicmill.llm.tokenizer import read_tokenizer_definition


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return read_tokenizer_definition(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return read_tokenizer_definition(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte_bpe", "word_bpe"])
def definition(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat all tables as too large to broadcast, and only groups with over 25% of rows as hot."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(frames, "MAX_HOT_GROUPS", 4)
