import pytest

from tallyline.llm import frames, near_dedup


@pytest.fixture
def as_if_huge(as_if_large: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Extend ``as_if_large`` to disable lookup broadcasts and split even small near-duplicate candidate groups into tiles."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 9)
