import pytest

from emberwatch.llm import corpus


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch, like_large_data: None) -> None:
    """Disable size-based broadcasts by setting a threshold that every table exceeds."""
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
