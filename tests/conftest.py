from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import create_local_session, sample_dir, write_extract

# Every Hypothesis example runs Spark jobs, so use a small, deterministic set.
settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("session"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an extract full of edge cases."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an extract with no rows."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic extract of about 500 wells."""
    return sample_dir("sf0.01")
