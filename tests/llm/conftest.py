"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Edge-case corpus with nulls, duplicate rows and IDs, very long texts and conflicting column names."""
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Empty tables with the same schemas as ``odd_corpus``."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), empty=True)


@pytest.fixture(params=["small", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize over all corpora. Broadcasts are disabled for ``odd_corpus`` to exercise large-table joins."""
    if request.param == "odd_corpus":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(request.param)
