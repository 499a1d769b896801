"""Storage for token ids as a Parquet list column, laid out for predicate pushdown and column pruning.

A store is a directory with two tables:

- ``tokens``: one row per document, sorted by ``doc_id`` within and across files. ``ids`` is dictionary or delta
  encoded, the other columns are delta encoded, and row group and page sizes are bounded. Parquet statistics and page
  indexes can therefore narrow a filter on ``doc_id``, ``part`` or ``offset`` down to a few pages.
- ``parts``: one row per file, with the global offset of its first token. It is written last.

Texts are shuffled once, to range-partition them by id. Tokens are never shuffled, and Spark's commit protocol keeps
the output of failed tasks out of the store.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from pawledger.llm.frames import clean_text
from pawledger.llm.pretokens import PreTokenCache, encoder_for, read_tokenizer
from pawledger.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from pawledger.llm.workers import Columns, map_batches, slice_texts
from pawledger.storage.files import escape_glob

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start bigint, part_tokens bigint, longest bigint"

# Spark's maximum number of shuffle partitions, which bounds the row count and broadcast size of ``parts``.
MAX_FILES = 2**24


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for the token ids.

    Dictionary encoding suits natural text; delta encoding lets a page be read without a dictionary page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 2**25
    page_bytes: int = 2**18
    page_rows: int = 1024
    compression: str = "snappy"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # Parquet v2 delta encodes integer columns that are not dictionary encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store at ``path``."""

    spark: SparkSession
    path: str

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{name}")
        )

    def _with_start(self, tokens_df: DataFrame) -> DataFrame:
        start = (col("part_start") + col("offset")).alias("start")
        return tokens_df.join(
            broadcast(self._table("parts", _PARTS_SCHEMA)), "part"
        ).select("doc_id", start, "n_tokens", "ids")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, which is read only if selected."""
        return self._with_start(self._table("tokens", _TOKENS_SCHEMA))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as each document's ``doc_id`` and the ``start`` and ``ids`` of its slice."""
        part = col("part")
        part_start = col("part_start")
        overlaps = (part_start < stop) & (part_start + col("part_tokens") > start)
        part_info = struct("part", "part_start", "longest")
        first, last = (
            self._table("parts", _PARTS_SCHEMA)
            .filter(overlaps)
            .agg(F.min(part_info), F.max(part_info))
            .first()
        )
        is_candidate = lit(False)
        if first:
            # Compare stored columns with literals so that the predicates can be pushed down to the page indexes.
            above_lower_bound = (part > first.part) | (
                col("offset") > start - first.part_start - first.longest
            )
            below_upper_bound = (part < last.part) | (
                col("offset") < stop - last.part_start
            )
            is_candidate = (
                part.between(first.part, last.part)
                & above_lower_bound
                & below_upper_bound
            )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        sliced_ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        candidates_df = self._with_start(
            self._table("tokens", _TOKENS_SCHEMA).filter(is_candidate)
        )
        return candidates_df.filter(slice_length > 0).select(
            "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    files: int | None = None,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write a store to ``path``, which must not already contain one.

    Token ids match the tokenizers library without added special tokens. ``files`` defaults to the session's
    shuffle partition count, or fewer if small partitions are coalesced.

    A null or empty text is stored as just ``end_id``. Every row is stored: rows sharing a ``doc_id`` are adjacent, in
    a deterministic order, and null ids sort first. Empty input gives an empty store. Other columns are ignored.
    """
    if files is not None and not 1 <= files <= MAX_FILES:
        raise ValueError(f"files must lie between 1 and {MAX_FILES}")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in batches:
            for texts in slice_texts(batch["text"]):
                chunk = batch[: len(texts)]
                batch = batch[len(texts) :]
                text_ids = _get_worker_encoder(definition.value).encode(texts)
                ids = RaggedArray(
                    np.insert(text_ids.values, text_ids.offsets[1:], end_id),
                    sizes_to_offsets(text_ids.sizes + 1),
                )
                index_columns = {
                    "doc_id": chunk["doc_id"],
                    "part": chunk["part"],
                    "offset": tokens_written + ids.offsets[:-1],
                }
                yield {**index_columns, "n_tokens": ids.sizes, "ids": ids.to_lists()}
                tokens_written += len(ids.values)

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("bigint"), clean_text().alias("text"))
    partitioned_df = (
        texts_df.repartitionByRange(files, *sort_keys)
        if files
        else texts_df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "part", spark_partition_id()
    )
    map_batches(sorted_df, encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    tokens_df = spark.read.schema(_TOKENS_SCHEMA).parquet(escape_glob(f"{path}/tokens"))
    parts_df = tokens_df.groupBy("part").agg(
        F.sum("n_tokens").alias("part_tokens"), F.max("n_tokens").alias("longest")
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    parts_df.withColumn("part_start", part_start).write.parquet(f"{path}/parts")
    return TokenStore(spark, path)


class CachingEncoder:
    """Encoder that caches each pre-token's ids as a length-prefixed entry in a pool, which is cleared when full."""

    def __init__(
        self, definition: str, slots: int = 3 * 2**20, pool_ids: int = 2**23
    ) -> None:
        self._encoder = encoder_for(definition)
        self._slots = slots
        self._pool_ids = pool_ids
        self._clear()

    def _clear(self) -> None:
        self._places = PreTokenCache(self._slots, np.uint32)
        self._pool = np.empty(self._pool_ids, np.int32)
        self._used = 0

    def _store(self, ids: RaggedArray) -> np.ndarray:
        """Append the rows of ``ids`` to the pool and return their offsets."""
        entries = np.insert(ids.values, ids.offsets[:-1], ids.sizes)
        start, self._used = self._used, self._used + len(entries)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = entries
        return start + sizes_to_offsets(ids.sizes + 1)[:-1]

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._used + texts.nbytes > self._pool_ids:
            self._clear()
        pretokens = self._encoder.split(texts)
        pool_offsets, misses = self._places.get(pretokens.hashes.values)
        new_hashes, first_indices, inverse = np.unique(
            pretokens.hashes.values[misses], return_index=True, return_inverse=True
        )
        new_offsets = self._store(
            self._encoder.encode(pretokens.spelled(misses[first_indices]))
        )
        self._places.put(new_hashes, new_offsets)
        pool_offsets[misses] = new_offsets[inverse]
        lengths = self._pool.take(pool_offsets)
        return RaggedArray(
            self._pool.take(concat_ranges(pool_offsets + 1, lengths)),
            sizes_to_offsets(lengths)[pretokens.hashes.offsets],
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)
