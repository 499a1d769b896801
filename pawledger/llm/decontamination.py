"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A document contains an item if it includes a given fraction of the item's shingles. Jaccard similarity cannot detect
this when the document is a thousand times longer, so fixed-length signatures would miss the match. Instead:

1. Items are partitioned by size, in powers of two. A partition's maximum size sets the signature length, so that a
   document missing the maximum allowed number of shingles still shares some of the item's min-hashes.
2. A document's signature for a partition consists of its hashes up to the largest hash in that partition's
   signatures. It grows with document length and shrinks as item size increases.
3. Items with enough matching min-hashes become candidates. This step has no false negatives.
4. Candidates are verified against the exact word shingles.

The index is broadcast one size-bounded block at a time. Each block requires one pass over the documents, and all but
the last materialize only their matches. With a single block, nothing is materialized and no documents are shuffled.
"""

import math
import re
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from pawledger.llm.frames import (
    pack_columns,
    clean_text,
    unpack_columns,
    with_struct_fields,
)
from pawledger.llm.ragged import (
    IS_WORDLIKE,
    RaggedArray,
    hash_words,
    concat_ranges,
    shingle_sets,
)
from pawledger.llm.workers import Columns, map_texts, slice_texts
from pawledger.operators.joins import look_up
from pawledger.storage import materialize

# Number of min-hashes in a signature beyond the maximum that a matching document may be missing.
_MIN_GUARANTEED_MATCHES = 3

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_MATCHES_TYPE = "array<struct<item_id bigint, containment double>>"


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.5,
    block_bytes: int = 2**26,
) -> DataFrame:
    """Add a ``matches`` array to each document, and a ``contaminated`` flag that is true if it has any matches.

    An item matches if the full document text contains at least ``min_containment`` (inclusive) of its distinct
    shingles. Each match has ``item_id`` and ``containment`` fields, and matches are sorted by id. Case, ASCII
    punctuation and whitespace are ignored. ``items`` must have ``item_id`` and ``text`` columns, and is indexed in
    blocks of about ``block_bytes``.

    A text with fewer than ``shingle_words`` words is a single shingle, so such an item only matches a document with
    exactly the same words. Null and empty texts never match, on either side. Items are deduplicated. Documents are
    searched independently, so their ids may be null or duplicated. Empty ``items`` yields no matches, and empty
    ``docs`` yields no rows. Other columns pass through unless an output column has the same name.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment above 0 and at most 1"
        )
    spark = docs.sparkSession
    threshold = Fraction(str(min_containment))
    distinct_items = items.select(
        col("item_id").cast("bigint"), clean_text().alias("text")
    ).distinct()
    total_bytes = distinct_items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    packed_df = pack_columns(docs, text=col("text"))
    digest = unhex(sha2(clean_text(), 256))

    def broadcast_index(block_id: int) -> Broadcast:
        block = distinct_items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        return spark.sparkContext.broadcast(
            ContainmentIndex(block, shingle_words, threshold)
        )

    def materialize_matches(block_id: int) -> DataFrame:
        index = broadcast_index(block_id)
        matched_df = with_struct_fields(packed_df, _search_index(spark, index)).filter(
            F.size("matches") > 0
        )
        materialized_df = materialize(
            matched_df.select(digest.alias("digest"), "matches").distinct()
        )
        index.destroy()
        return materialized_df

    result_df = with_struct_fields(
        packed_df, _search_index(spark, broadcast_index(num_blocks - 1))
    )
    if num_blocks > 1:
        union_df = reduce(
            lambda left, right: left.union(right),
            map(materialize_matches, range(num_blocks - 1)),
        )
        prior_df = materialize(
            union_df.groupBy("digest").agg(
                flatten(collect_list("matches")).alias("earlier")
            )
        )
        result_df = look_up(
            result_df.withColumn("digest", digest), prior_df, ["digest"]
        )
        result_df = result_df.withColumn(
            "matches", coalesce(concat("earlier", "matches"), "matches")
        )
    return unpack_columns(
        result_df,
        sort_array("matches").alias("matches"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` flags as contaminated, preserving the input schema."""
    flagged_df = find_benchmark_items(
        pack_columns(docs, text=col("text")), items, **options
    )
    return unpack_columns(flagged_df.filter(~col("contaminated")))


@dataclass(frozen=True)
class _Partition:
    """Inverted index for one size class: sorted min-hashes and the item index for each hash."""

    hashes: np.ndarray
    items: np.ndarray
    has_low_bits: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, items: np.ndarray) -> "_Partition":
        order = np.argsort(hashes)
        has_low_bits = np.zeros(16 << len(hashes).bit_length(), bool)
        has_low_bits[hashes & (len(has_low_bits) - 1)] = True
        return cls(hashes[order], items[order], has_low_bits)

    def collisions(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of document and item indices, with one entry per shared min-hash."""
        in_signature = np.flatnonzero(shingles.values <= self.hashes[-1])
        low_bits = shingles.values[in_signature].view(np.int64) & (
            len(self.has_low_bits) - 1
        )
        prefiltered = in_signature[self.has_low_bits.take(low_bits)]
        starts, ends = (
            np.searchsorted(self.hashes, shingles.values[prefiltered], side)
            for side in ("left", "right")
        )
        doc_indices = np.searchsorted(shingles.offsets, prefiltered, "right") - 1
        return (
            np.repeat(doc_indices, ends - starts),
            self.items[concat_ranges(starts, ends - starts)],
        )


class ContainmentIndex:
    """Size-partitioned MinHash index over a block of items, with their texts for exact verification."""

    def __init__(
        self, items: pa.Table, shingle_words: int, threshold: Fraction
    ) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.texts = items["text"].combine_chunks()
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.partitions: list[_Partition] = []
        if not len(items):
            return
        signatures = (
            self._signatures(self._shingles(batch)) for batch in slice_texts(self.texts)
        )
        hashes, lengths, size_classes, self.needed = map(
            np.concatenate, zip(*signatures)
        )
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        for size_class in np.unique(size_classes[item_indices]):
            in_partition = size_classes[item_indices] == size_class
            self.partitions.append(
                _Partition.of(hashes[in_partition], item_indices[in_partition])
            )

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(
            hash_words(pc.utf8_lower(texts), IS_WORDLIKE), self.shingle_words
        )

    def _may_lack(self, sizes: np.ndarray) -> np.ndarray:
        return np.array(
            [size - math.ceil(self.threshold * size) for size in sizes.tolist()]
        )

    def _signatures(self, shingles: RaggedArray) -> tuple[np.ndarray, ...]:
        """Return the flattened min-hashes and each item's signature length, size class and required match count."""
        size_classes = np.frexp(shingles.sizes)[1].astype(np.int64)
        lengths = np.minimum(
            shingles.sizes,
            self._may_lack(2**size_classes - 1) + _MIN_GUARANTEED_MATCHES,
        )
        return (
            shingles.heads(lengths).values,
            lengths,
            size_classes,
            lengths - self._may_lack(shingles.sizes),
        )

    def candidates(self, texts: pa.Array) -> RaggedArray:
        """Return the candidate item indices for each text."""
        shingles = self._shingles(texts)
        item_count = len(self.texts)
        collisions = (partition.collisions(shingles) for partition in self.partitions)
        pairs = np.concatenate(
            [
                doc_indices * item_count + item_indices
                for doc_indices, item_indices in collisions
            ]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        doc_indices, item_indices = np.divmod(
            pairs[counts >= self.needed[pairs % item_count]], item_count
        )
        return RaggedArray(
            item_indices, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        )

    def _exact_shingles(self, text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = _WORD_PATTERN.findall(pc.utf8_lower(text).as_py().encode())
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, float]]]:
        """Return the id and exact containment score of every matching item, for each text."""
        matches = [[] for _ in range(len(texts))]
        for doc_index, item_indices in enumerate(
            self.candidates(texts).rows() if self.partitions else []
        ):
            doc_shingles = (
                self._exact_shingles(texts[doc_index]) if len(item_indices) else set()
            )
            for item_index in item_indices.tolist():
                item_shingles = self._exact_shingles(self.texts[item_index])
                if (
                    overlap := len(item_shingles & doc_shingles)
                ) >= self.threshold * len(item_shingles):
                    matches[doc_index].append(
                        (
                            self.item_ids[item_index].as_py(),
                            overlap / len(item_shingles),
                        )
                    )
        return matches


def _search_index(spark: SparkSession, index: Broadcast) -> Column:
    def search(texts: pa.Array) -> Columns:
        return {"matches": index.value.search(texts)}

    return map_texts(spark, search, f"matches {_MATCHES_TYPE}")
