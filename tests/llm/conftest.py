"""Fixture overrides for the corpus operator tests."""

import pytest

from musterline.llm import frames


@pytest.fixture
def at_scale(at_scale, monkeypatch):
    """Simulate large-table plans in which the number of hot keys exceeds the salted join's limit."""
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(frames, "HOT_KEYS", 3)
