from __future__ import annotations

import pytest

from tablemend.llm import recipe
from tablemend.llm.pieces import Vocabulary
from tests.llm.corpora import make_labelled_corpus, make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), *make_labelled_corpus())


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), *make_edge_case_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return recipe.load_tokenizer_vocabulary()
