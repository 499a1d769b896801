"""Training corpus pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes the session, the previous stage's output, and the data directory containing the labels and the
benchmark. All stages except the last preserve the input schema. ``run`` materializes each result as Parquet in the
shared directory, so losing an executor only requires recomputing part of one stage.

Every stage handles null, empty and very long texts, duplicate rows and empty tables, and passes extra columns
through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pawledger.llm.decontamination import drop_contaminated
from pawledger.llm.frames import pack_columns, unpack_columns
from pawledger.llm.jaccard import JaccardJoin
from pawledger.llm.mixing import mix_sources
from pawledger.llm.quality_classifier import score_quality
from pawledger.llm.queries import (
    MIN_QUALITY_SCORE,
    repeating_weights,
    stored_tokens,
    trained_quality_model,
)
from pawledger.llm.tables import read_table
from pawledger.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and identical texts get the same result. If the labels do not include
    both classes, the classifier cannot discriminate and all rows are kept.
    """
    model = trained_quality_model(spark, sf_dir)
    if not model.weights.any():
        return docs
    scored_df = score_quality(pack_columns(docs, text=col("text")), model)
    return unpack_columns(scored_df.filter(col("score") >= MIN_QUALITY_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%. Exact duplicates
    collapse to one row. Rows with no words or a null id are not clustered and are always kept.
    """
    return JaccardJoin(shingle_words=5, min_percent=80).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Rows with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match target weights that cycle through 1, 2, 3.

    Rows are dropped or repeated up to three times with their original id. The result has about the same word count
    as ``docs``. A null source sorts last, and null text counts as zero words.
    """
    packed_df = pack_columns(
        docs, doc_id=col("doc_id"), text=col("text"), source=col("source")
    )
    return unpack_columns(mix_sources(packed_df, repeating_weights).repeated())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every row.

    Each repeated row gets its own offset in the token stream. Null or empty text encodes to just the end token.
    """
    return stored_tokens(docs).documents()


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token ids of the final corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
