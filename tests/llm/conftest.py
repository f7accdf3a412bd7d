import pytest

from tallyline.operators import joins


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force every size-aware join onto the non-broadcast path used for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
