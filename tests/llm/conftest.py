"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("blank_corpus"),
        **dict.fromkeys(EDGE_CASE_TABLES, [(1,), (None,)])
    )


@pytest.fixture(params=["sample_data", "odd_corpus", "blank_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case, all-null and empty data directories."""
    return request.getfixturevalue(request.param)
