"""Exact map-side token counting using a two-tier cache of token counts per pre-token.

A text's token count is the sum of its pre-tokens' counts. Frequent pre-tokens are looked up in a compact broadcast
hash table. The rest go through a per-worker cache that persists across tasks, and only misses in both tiers are
sent to the tokenizer. Pre-tokens are never shuffled, and both tiers have a fixed size.
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pawledger.llm.frames import clean_text, with_struct_fields
from pawledger.llm.pretokens import (
    PreTokens,
    PreTokenCache,
    encoder_for,
    read_tokenizer,
)
from pawledger.llm.workers import Columns, map_batches, map_texts, slice_texts

WORKER_CACHE_SLOTS = 2**22

# Number of tasks that scan the sample for frequent pre-tokens. Each returns at most as many as the table has slots.
_SAMPLE_TASKS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_slots: int = 2**19,
    sample_documents: int = 10_000,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed over each row's full text.

    Counts match the tokenizers library without added special tokens; a special token's string in a text counts
    as that token. The broadcast table has ``table_slots`` nine-byte slots and is built from a random sample of
    about ``sample_documents`` texts. Both only affect performance. Pre-tokens are identified by 64-bit hashes.

    Null and empty texts count as 0. Rows are counted independently, so ids may be null or duplicated, and empty
    input gives empty output. Other columns pass through unless an output column has the same name.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    frequent_cache = spark.sparkContext.broadcast(
        _build_frequent_pretoken_cache(docs, definition, table_slots, sample_documents)
    )

    def count_batch(texts: pa.Array) -> Columns:
        pretokens = encoder_for(definition.value).split(texts)
        token_counts, misses = frequent_cache.value.get(pretokens.hashes.values)
        token_counts[misses] = _get_cached_token_counts(
            definition.value, pretokens, misses
        )
        n_bytes = np.diff(pretokens.edges[pretokens.hashes.offsets])
        return {
            "n_bytes": n_bytes,
            "n_tokens": pretokens.hashes.with_values(token_counts).sums(),
        }

    return with_struct_fields(
        docs, map_texts(spark, count_batch, "n_bytes bigint, n_tokens bigint")
    )


@lru_cache(maxsize=1)
def _get_worker_cache(definition: str) -> PreTokenCache:
    """Return the process-local cache for the given tokenizer definition."""
    return PreTokenCache(WORKER_CACHE_SLOTS, np.uint16)


def _get_cached_token_counts(
    definition: str, pretokens: PreTokens, indices: np.ndarray
) -> np.ndarray:
    """Return the token counts of the pre-tokens at ``indices``, tokenizing and caching any cache misses."""
    cache = _get_worker_cache(definition)
    hashes = pretokens.hashes.values[indices]
    token_counts, misses = cache.get(hashes)
    new_hashes, first_indices, inverse = np.unique(
        hashes[misses], return_index=True, return_inverse=True
    )
    new_counts = (
        encoder_for(definition)
        .encode(pretokens.spelled(indices[misses[first_indices]]))
        .sizes
    )
    cache.put(new_hashes, new_counts)
    token_counts[misses] = new_counts[inverse]
    return token_counts


def _build_frequent_pretoken_cache(
    docs: DataFrame, definition: Broadcast, slots: int, sample_documents: int
) -> PreTokenCache:
    """Cache the token counts of pre-tokens that recur in a sample. On a slot collision, keep the more frequent one."""

    def find_frequent_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequencies: Counter[tuple[int, int]] = Counter()
        for texts in (
            chunk for batch in batches for chunk in slice_texts(batch["text"])
        ):
            pretokens = encoder_for(definition.value).split(texts)
            hashes, first_indices, counts = np.unique(
                pretokens.hashes.values, return_index=True, return_counts=True
            )
            entries = zip(
                hashes.view(np.int64).tolist(),
                _get_cached_token_counts(
                    definition.value, pretokens, first_indices
                ).tolist(),
            )
            frequencies.update(dict(zip(entries, counts.tolist())))
            if len(frequencies) > slots:
                frequencies = Counter(dict(frequencies.most_common(slots // 2)))
        frequent_entries = np.array(
            [(*entry, count) for entry, count in frequencies.items() if count > 1],
            np.int64,
        ).reshape(-1, 3)
        yield dict(zip(("hash", "length", "uses"), frequent_entries.T))

    sample_df = docs.sample(
        min(1.0, sample_documents / max(docs.count(), 1)), seed=0
    ).select(clean_text().alias("text"))
    frequent_df = map_batches(
        sample_df.repartition(_SAMPLE_TASKS),
        find_frequent_pretokens,
        "hash bigint, length bigint, uses bigint",
    )
    by_frequency = frequent_df.toArrow().sort_by([("uses", "descending")])
    cache = PreTokenCache(slots, np.uint8)
    cache.put(
        by_frequency["hash"].to_numpy().view(np.uint64),
        by_frequency["length"].to_numpy(),
    )
    return cache
