"""Deduplication and null-key filtering.

Duplicates are reduced map-side before the shuffle, so a record with millions of copies shuffles one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from pawledger.functions.core import all_not_null
from pawledger.operators.joins import split_by_hashes
from pawledger.storage import materialize


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Keys need not be unique."""
    return df.filter(all_not_null(keys))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, treating null keys as equal.

    Spark optimizes the row number filter into a partial window group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique and possible duplicates, treating nulls as equal.

    Only key hashes are shuffled, which saves moving most of the data when rows are wide and duplicates are rare. A hash
    collision only makes a row a duplicate candidate. If ``among`` is given, keys are counted there instead, and it must
    include the keys of all rows in ``df``. ``df`` is re-evaluated for each output, so it must be deterministic.
    """
    key_hash = xxhash64(*keys)
    hash_counts_df = (
        (df if among is None else among).groupBy(key_hash.alias("key_hash")).count()
    )
    return split_by_hashes(
        df, key_hash, materialize(hash_counts_df.filter("count > 1").select("key_hash"))
    )


def deduplicate(
    df: DataFrame, ignoring: Sequence[str] = (), few_duplicates: bool = False
) -> DataFrame:
    """Drop duplicate rows, comparing all columns except those in ``ignoring``.

    The row with the smallest ignored values is kept, so retries are deterministic. On a stream the first row
    to arrive is kept, and state grows with every distinct row. Set ``few_duplicates`` when duplicates are rare
    to apply :func:`split_duplicate_candidates` first, which is faster and gives the same result.
    """
    dedup_columns = [name for name in df.columns if name not in ignoring]
    if few_duplicates and not df.isStreaming:
        unique_df, candidates_df = split_duplicate_candidates(df, dedup_columns)
        return unique_df.unionByName(deduplicate(candidates_df, ignoring))
    if df.isStreaming or not ignoring:
        return df.dropDuplicates(dedup_columns)
    return first_per_key(df, dedup_columns, ignoring)


def validate(
    df: DataFrame,
    keys: Sequence[str],
    ignoring: Sequence[str] = (),
    few_duplicates: bool = False,
) -> DataFrame:
    """Drop rows with a null key, then deduplicate. If ``keys`` is empty, return ``df`` unchanged."""
    return (
        deduplicate(drop_null_keys(df, keys), ignoring, few_duplicates) if keys else df
    )


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``existing_df`` on ``columns``, treating nulls as equal."""
    join_key = struct(*columns)
    return df.join(
        existing_df.select(join_key.alias("_stored")),
        join_key == col("_stored"),
        "left_anti",
    )
