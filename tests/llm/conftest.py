"""Fixtures for the corpus operators."""

import pytest

from tests.llm.support import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, sample_dir, tmp_path_factory) -> str:
    """Parametrize over three data directories: sample data, edge cases, and empty tables."""
    if request.param == "sample":
        return sample_dir
    tables = make_edge_case_corpus() if request.param == "odd" else {}
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
