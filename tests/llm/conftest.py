"""Shared corpus fixtures for the text processing tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        (6, 1),
        (6, 1),
        (6, None),
        (None, 0),
        (0, 1),
        (13, 0),
        (15, 1),
        (15, 0),
        (99, 1),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd corpus"), EDGE_CASE_ROWS, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["small_folder", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
