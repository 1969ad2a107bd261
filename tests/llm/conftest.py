import pytest

from foreglass.llm import joins
from foreglass.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable lookup broadcasts and salt every join key that has more than a few rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
