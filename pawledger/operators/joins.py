"""Skew-tolerant joins, and Bloom filter and range pruning for joining a batch to a large table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from pawledger.functions.core import any_of

SOURCE_COLUMN = "source_system"

# The default Bloom filter is sized for batches of up to this many keys: one byte per key, with a 4% false positive
# rate at capacity. Only non-zero words are broadcast, so a small batch produces a small filter.
BLOOM_FILTER_MAX_KEYS = 2**26
BLOOM_FILTER_WORDS = BLOOM_FILTER_MAX_KEYS // 8

# A filter sized for a specific batch uses two bytes per key, for a false positive rate under 1%.
_KEYS_PER_WORD = 4
_MIN_FILTER_WORDS = 2**14


def look_up(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table of any size with few rows per key. Join key types must match.

    No broadcast hint is used. Adaptive query execution (AQE) measures ``table`` and broadcasts it if it is
    small; otherwise it splits skewed partitions across tasks. AQE can only split them when both sides
    come directly from a shuffle that no other operator depends on, which is not the case if a side was
    just grouped by the join key. Adding the key's hash to the join keys forces dedicated shuffles.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    return (
        rows.select("*", key_hash)
        .join(table.select("*", key_hash), ["_key_hash", *on], how)
        .drop("_key_hash")
    )


def likely_with_keys_of(
    rows: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows whose key is in ``others``, plus some false positives, without shuffling ``rows``.

    A batch can have too many keys to broadcast, and joining on them would shuffle the entire stored table.
    Instead, a Bloom filter of bounded size is broadcast, in which each key sets four bits of a single word.
    """
    key_hash = xxhash64(*on)
    return rows.join(
        _build_bloom_filter(others, key_hash, words),
        _might_contain(key_hash, words),
        "left_semi",
    )


def split_by_hashes(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose 64-bit ``key_hash`` is definitely not in the single-column ``hashes``, and the rest.

    Uses a Bloom filter like :func:`likely_with_keys_of`, so neither result is shuffled.
    """
    bloom_df = _build_bloom_filter(hashes, col(*hashes.columns), BLOOM_FILTER_WORDS)
    might_match = _might_contain(key_hash, BLOOM_FILTER_WORDS)
    return rows.join(bloom_df, might_match, "left_anti"), rows.join(
        bloom_df, might_match, "left_semi"
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _build_bloom_filter(rows: DataFrame, key_hash: Column, words: int) -> DataFrame:
    word_index = pmod(key_hash, lit(words)).alias("_word")
    return broadcast(
        rows.groupBy(word_index).agg(bit_or(_bloom_bit_mask(key_hash)).alias("_bits"))
    )


def _might_contain(key_hash: Column, words: int) -> Column:
    has_all_bits = bitwise_not("_bits").bitwiseAND(_bloom_bit_mask(key_hash)) == 0
    return (pmod(key_hash, lit(words)) == col("_word")) & has_all_bits


def filter_to_ranges_of(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """Filter rows to the sources in ``others`` and each source's min/max range of a string, numeric or date ``column``.

    Collects one row per source to the driver. Using the bounds as literals lets the scan of ``rows`` prune the
    partitions of other sources and skip files and row groups outside the range.
    """
    return _filter_by_ranges(rows, _collect_source_ranges(others, column), column)


def _collect_source_ranges(
    rows: DataFrame, column: str, *extra_aggs: Column
) -> list[Row]:
    value = col(column)
    bounds = [
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        bool_or(value.isNull()).alias("has_null"),
    ]
    return rows.groupBy(SOURCE_COLUMN).agg(*bounds, *extra_aggs).collect()


def _filter_by_ranges(rows: DataFrame, ranges: Sequence[Row], column: str) -> DataFrame:
    source = col(SOURCE_COLUMN)
    value = col(column)
    non_null_ranges = [row for row in ranges if row.least is not None]
    conditions = [
        (source == row[SOURCE_COLUMN]) & value.isNull()
        for row in ranges
        if row.has_null
    ]
    conditions += [
        (source == row[SOURCE_COLUMN]) & value.between(row.least, row.greatest)
        for row in non_null_ranges
    ]
    return rows.filter(any_of(conditions))


def near_keys_of(stored: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """:func:`likely_with_keys_of` for a stored table, whose scan skips what it can by source and first other key.

    The pass that finds those ranges also estimates the batch's keys, and the filter is made no larger than they need.
    """
    if SOURCE_COLUMN not in on:
        return likely_with_keys_of(stored, batch, on)
    column = next(name for name in on if name != SOURCE_COLUMN)
    ranges = _collect_source_ranges(
        batch, column, approx_count_distinct(xxhash64(*on), rsd=0.15).alias("key_count")
    )
    words = min(
        max(sum(row.key_count for row in ranges) // _KEYS_PER_WORD, _MIN_FILTER_WORDS),
        BLOOM_FILTER_WORDS,
    )
    return likely_with_keys_of(
        _filter_by_ranges(stored, ranges, column), batch, on, words
    )


def with_keys_of(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is in ``others`` (a semi join). Both sides may be skewed."""
    keys_df = others.select(*on).distinct()
    return look_up(near_keys_of(rows, others, on), keys_df, on, "left_semi")
