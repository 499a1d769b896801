"""Edit-distance similarity self-join that avoids comparing all pairs.

Each string is split into segments. Two edits affect at most two segments, so a similar string contains
all the others unchanged, shifted by any insertions or deletions. Two strings are therefore a candidate pair
only if they match outside two segments. This extends the partition filter of Li et al., "Pass-Join" (2011).
There are no false negatives, and every candidate is verified.
"""

import json
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    inline,
    left,
    length,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from pawledger.operators.joins import look_up
from pawledger.storage import materialize

MAX_EDITS = 2

# More segments mean more signatures per string, but fewer false candidates, since more of the string must match.
_DEFAULT_SEGMENTS = 3
_LARGE_BLOCK_SEGMENTS = 6


def _edit_patterns(num_segments: int, with_growth: bool) -> Column:
    """Enumerate every pair of edited segments and their length changes that leave the string no shorter."""
    deltas = range(-MAX_EDITS, MAX_EDITS + 1) if with_growth else [0]
    patterns = [
        {
            "segments": num_segments,
            "first": first,
            "second": second,
            "middle_shift": first_delta,
            "tail_shift": first_delta + second_delta,
        }
        for first, second in combinations(range(num_segments), 2)
        for first_delta, second_delta in product(deltas, deltas)
        if abs(first_delta) + abs(second_delta) <= MAX_EDITS
        and first_delta + second_delta >= 0
    ]
    schema = "array<struct<segments int, first int, second int, middle_shift int, tail_shift int>>"
    return from_json(lit(json.dumps(patterns)), schema)


def _signatures(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str, with_growth: bool
) -> DataFrame:
    """Hash the parts of each string that lie outside each pair of edited segments."""
    default_patterns, large_block_patterns = (
        _edit_patterns(n, with_growth)
        for n in (_DEFAULT_SEGMENTS, _LARGE_BLOCK_SEGMENTS)
    )
    first, second = col("first"), col("second")
    original_length = length(text_col) - col("tail_shift")

    def segment_start(segment: Column) -> Column:
        return floor(segment * original_length / col("segments")).cast("int")

    head = left(text_col, segment_start(first))
    middle = substr(
        text_col,
        segment_start(first + 1) + col("middle_shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    tail = substr(text_col, segment_start(second + 1) + col("tail_shift") + 1)
    return (
        df.select(
            *blocking_keys,
            text_col,
            inline(
                when(col("is_crowded"), large_block_patterns).otherwise(
                    default_patterns
                )
            )
        )
        .filter(original_length >= 0)
        .select(
            xxhash64(original_length, first, second, head, middle, tail).alias(
                "signature"
            ),
            *blocking_keys,
            text_col
        )
    )


def find_similar_texts(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    large_block_threshold: int = 200,
) -> DataFrame:
    """Find the unique pairs of distinct strings in the same block with a Levenshtein distance of at most two.

    Returns the ``blocking_keys``, ``left_text``, ``right_text`` and ``edit_distance``. An edit inserts,
    deletes or replaces one code point. Blocks with more than ``large_block_threshold`` strings use more
    segments, which affects performance but not the result.
    """
    distinct_df = df.select(*blocking_keys, text_col).dropna().distinct()
    block_sizes_df = distinct_df.groupBy(*blocking_keys).count().filter("count > 1")
    blocks_df = block_sizes_df.select(
        *blocking_keys, (col("count") > large_block_threshold).alias("is_crowded")
    )
    texts_df = materialize(look_up(distinct_df, blocks_df, blocking_keys, "inner"))
    shorter_df = _signatures(
        texts_df, blocking_keys, text_col, with_growth=False
    ).withColumnRenamed(text_col, "left_text")
    longer_df = _signatures(
        texts_df, blocking_keys, text_col, with_growth=True
    ).withColumnRenamed(text_col, "right_text")
    # Force a sort-merge join: Spark's size estimates ignore the signature fan-out and could trigger a broadcast.
    return (
        shorter_df.join(longer_df.hint("merge"), ["signature", *blocking_keys])
        .filter("length(left_text) < length(right_text) OR left_text < right_text")
        .withColumn("edit_distance", levenshtein("left_text", "right_text", MAX_EDITS))
        .filter("edit_distance > 0")
        .drop("signature")
        .distinct()
    )
