"""Data directory fixtures for the corpus query tests."""

import os

import pytest

from tests.llm.corpus import SCHEMAS, edge_case_tables, write_tables


@pytest.fixture(scope="session")
def corpus_dirs(tmp_path_factory) -> dict[str, str]:
    """Return corpus directories by name: a typical sample, edge cases and empty datasets."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables()),
        "empty": write_tables(
            tmp_path_factory.mktemp("none"), dict.fromkeys(SCHEMAS, [])
        ),
    }
