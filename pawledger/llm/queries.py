"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

import zlib
from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    assert_true,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    size,
)

from pawledger.llm.decontamination import find_benchmark_items
from pawledger.llm.frames import clean_text
from pawledger.llm.jaccard import JaccardJoin
from pawledger.llm.language import fit_language_model, identify_languages
from pawledger.llm.mixing import Source, Weights, mix_sources
from pawledger.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from pawledger.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from pawledger.llm.ragged import RaggedArray
from pawledger.llm.sharding import shuffle_into_shards
from pawledger.llm.tables import read_table, get_tokenizer_path, with_labels
from pawledger.llm.token_counts import count_tokens
from pawledger.llm.token_store import TokenStore, write_token_store
from pawledger.llm.warc import read_warc, write_warc
from pawledger.llm.workers import Columns, map_batches
from pawledger.storage import scratch_folder

MIN_QUALITY_SCORE = 0.7
NUM_SHARDS = 24
CONTEXT_TOKENS = 512
END_TOKEN_ID = 1

# Per-document overhead in a shard, in addition to the text.
_ID_BYTES = 8


def repeating_weights(sources: list[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def trained_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the 25% holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))
    return fit_quality_model(
        with_labels(read_table(spark, data_dir, "documents"), train_labels_df)
    )


def stored_tokens(docs: DataFrame) -> TokenStore:
    """Write the documents' token ids to a new token store in the shared scratch directory."""
    store_dir = scratch_folder(docs.sparkSession, "tokens")
    return write_token_store(
        docs, store_dir, get_tokenizer_path("word_bpe_49k.json"), END_TOKEN_ID
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality flags, using high-quality documents as the trusted corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_df = with_labels(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return apply_quality_rules(docs, fit_likelihood_ratio(trusted_df, docs)).drop(
        "text"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out of training."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), trained_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with its source's target."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source"),
        repeating_weights,
    )
    quotas_df = broadcast(mix.quotas.withColumnRenamed("source", "quota_of"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    joined_df = mix.documents.join(quotas_df, col("source").eqNullSafe(col("quota_of")))
    return joined_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in shards of equal row count, with its size and checksum after the shuffle."""
    sharded_df = shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(clean_text()).cast("bigint") + _ID_BYTES).alias("size"),
        crc32(clean_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and span count. A third of the documents are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read their records back. The query fails if any record fails validation."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    error_message = concat_ws(" ", "archive", lit("at byte"), "offset", "error")
    validated_df = read_warc(spark, warc_dir).filter(
        assert_true(col("error").isNull(), error_message).isNull()
    )
    return validated_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and near-duplicate count, at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return JaccardJoin(shingle_words=4, min_percent=85).components(docs).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment score."""
    matches_df = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        concat_ws(",", col("matches.item_id").cast("array<string>")).alias("items"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the token stream, read back from the Parquet files."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.astype("<u4"))
                for ids in RaggedArray.of_lists(batch["ids"]).rows()
            ]
            yield {
                **{name: batch[name] for name in ("doc_id", "start", "n_tokens")},
                "ids_crc32": checksums,
            }

    stored_df = stored_tokens(read_table(spark, data_dir, "documents")).documents()
    return map_batches(
        stored_df,
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
