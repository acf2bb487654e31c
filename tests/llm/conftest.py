import pytest

from tillbook.operators import joins


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture
def shuffled_joins(monkeypatch):
    """Force shuffle joins, as if intermediate results were too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
