"""Fixtures for the corpus tests."""

import pytest

from geomarts.llm import documents
from geomarts.operators import skew


@pytest.fixture
def shuffled_joins(monkeypatch, as_on_a_cluster):
    """Disable broadcast joins and lower the skew threshold so small groups count as hot keys."""
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 10)


@pytest.fixture(scope="session")
def sample(samples) -> str:
    """Return the directory of the export used for end-to-end plan tests."""
    return str(samples / "sf0.01")
