"""Helpers for loading the corpus tables from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from pawledger.llm.frames import join_lookup_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels, returning the ``text`` and ``quality`` of each labelled document."""
    return join_lookup_table(
        docs.select("doc_id", "text"),
        labels.select("doc_id", "quality").dropna(),
        ["doc_id"],
        "inner",
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
