"""Fixtures for the text operator tests."""

import pytest

from taskloom.operators import joins


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Treat every materialized table as too large to broadcast, to simulate a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
