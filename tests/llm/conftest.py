"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from basketwood.llm import words


@pytest.fixture(scope="session")
def given_texts(medium_tables) -> dict[int, str]:
    table = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture
def tiny_chunks(monkeypatch):
    """Lower the chunk size so that tasks split their batches every few rows."""
    monkeypatch.setattr(words, "CHUNK_BYTES", 3_000)
