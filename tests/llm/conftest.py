from __future__ import annotations

import pytest

from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(params=["sample", "odd_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample corpus with default settings and the edge-case corpus with broadcast joins disabled."""
    if request.param == "odd_corpus":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(f"{request.param}_dir")
