"""Shared fixtures for the test corpora."""

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import awkward_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus_dirs(
    spark: SparkSession,
    data_dirs: dict[str, str],
    tmp_path_factory: pytest.TempPathFactory,
) -> dict[str, str]:
    """Map corpus names to directories: a realistic corpus, edge-case rows, and empty tables."""
    return {
        "realistic": data_dirs["realistic"],
        "awkward": awkward_corpus(tmp_path_factory.mktemp("awkward_corpus")),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }
