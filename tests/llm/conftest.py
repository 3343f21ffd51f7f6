import pytest

from tests.llm.corpus import write_edge_case_corpus, write_empty_corpus


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward-corpus")
    write_edge_case_corpus(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty-corpus")
    write_empty_corpus(tables_dir)
    return str(tables_dir)
