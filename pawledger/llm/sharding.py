"""Uniformly shuffle rows into shards of equal row count using a hypergeometric communication matrix.

Follows Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). The number of rows each
partition sends to each shard is sampled first, from the distribution a uniform permutation would produce.
Each partition then permutes its rows and distributes them by those counts, and each shard permutes the rows it receives.

Only the matrix, whose size is bounded, is sampled outside Spark. Rows are processed with built-in expressions only.
Partitioning and both permutations use seeded hashes, never the physical layout or a random number generator,
so a retried task sends every row to the same position on any cluster.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    explode,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from pawledger.functions.core import quoted
from pawledger.llm.frames import pack_columns, create_literal_df, unpack_columns
from pawledger.storage import materialize

# Limiting the matrix size bounds both broadcasts: the matrix itself and the segment offsets.
MAX_MATRIX_CELLS = 2**22

# A partition larger than this multiple of the mean size is skewed by a hot key and gets rebalanced.
_MAX_IMBALANCE = 4


def shuffle_into_shards(
    df: DataFrame, shards: int, key_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot``, its contiguous zero-based position within that shard.

    Shard sizes differ by at most one row, with the extra rows in the lowest-numbered shards. No task holds a whole
    shard: partitions, and the segments in which a shard is permuted, each hold about sqrt(total rows) rows.

    Rows are partitioned by ``key_cols``, so they can be counted without reading their texts. Rows with null or duplicate
    keys, and fully identical rows, each get an independent slot and may make up any fraction of the input.
    Null, empty and very long texts are left unchanged. With fewer rows than shards, the last shards are empty, and
    empty input gives empty output. Other columns pass through unless they are named ``shard`` or ``slot``.
    """
    if not 1 <= shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must lie between 1 and {MAX_MATRIX_CELLS}")
    num_partitions = min(math.isqrt(df.count()) + 1, MAX_MATRIX_CELLS // shards)
    num_segments = math.ceil(num_partitions / shards)
    partitioned_df, partition_sizes = assign_balanced_partitions(
        df, num_partitions, key_cols, seed
    )
    matrix = sample_communication_matrix(
        [size for _, size in partition_sizes], shards, seed
    )
    shard_bounds_df = create_literal_df(
        df.sparkSession,
        (
            {"partition": partition_id, "ends": shard_counts.cumsum().tolist()}
            for (partition_id, _), shard_counts in zip(partition_sizes, matrix)
        ),
        "partition bigint, ends array<bigint>",
    )

    def assign_shard_and_segment(ranked_df: DataFrame) -> DataFrame:
        shuffle_key = xxhash64(lit(seed), "partition", "rank")
        return _with_shard(ranked_df, shards).withColumns(
            {"draw": shuffle_key, "segment": pmod(shuffle_key, lit(num_segments))}
        )

    # Shard and segment depend only on partition and rank, so segment sizes can be computed without scanning the input.
    all_ranks = explode(sequence(lit(0), element_at("ends", -1) - 1)).alias("rank")
    assignments_df = assign_shard_and_segment(
        shard_bounds_df.repartition(math.isqrt(num_partitions) + 1, "partition").select(
            "*", all_ranks
        )
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("segment")
    ) - col("count")
    segment_offsets_df = (
        assignments_df.groupBy("shard", "segment")
        .count()
        .select("shard", "segment", first_slot.alias("first_slot"))
    )

    routed_df = assign_shard_and_segment(
        _permute_within_partitions(partitioned_df, seed).join(
            broadcast(shard_bounds_df), "partition"
        )
    )
    segment_window = Window.partitionBy("shard", "segment").orderBy(
        "draw", "partition", "rank"
    )
    slot = col("first_slot") + row_number().over(segment_window) - 1
    return unpack_columns(
        routed_df.join(broadcast(segment_offsets_df), ["shard", "segment"]).withColumn(
            "slot", slot
        ),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` to a new directory per shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_balanced_partitions(
    df: DataFrame, num_partitions: int, key_cols: Sequence[str], seed: int
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the packed rows with their ``partition`` and ``content`` hash, and each non-empty partition's size."""

    def collect_partition_sizes(partitioned_df: DataFrame) -> list[tuple[int, int]]:
        return sorted(partitioned_df.groupBy("partition").count().collect())

    partition = pmod(xxhash64(lit(seed), *map(quoted, key_cols)), lit(num_partitions))
    partitioned_df = pack_columns(
        df, partition=partition, content=xxhash64(lit(seed), struct("*").cast("string"))
    )
    partition_sizes = collect_partition_sizes(partitioned_df)
    skew_threshold = (
        _MAX_IMBALANCE * sum(size for _, size in partition_sizes) / num_partitions
    )
    if skewed_partitions := [
        partition_id for partition_id, size in partition_sizes if size > skew_threshold
    ]:
        is_skewed = col("partition").isin(skewed_partitions)
        partitioned_df = partitioned_df.filter(~is_skewed).union(
            _rebalance_by_content(partitioned_df.filter(is_skewed), num_partitions)
        )
        partition_sizes = collect_partition_sizes(partitioned_df)
    return partitioned_df, partition_sizes


def _rebalance_by_content(partitioned_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition rows by content hash. Duplicate rows are shuffled as a count, then distributed round-robin."""
    distinct_df = materialize(
        partitioned_df.groupBy(*map(quoted, partitioned_df.columns)).agg(
            count("*").alias("copies")
        )
    )
    salted_df = distinct_df.withColumn(
        "turn", explode(sequence(lit(0), least("copies", lit(num_partitions)) - 1))
    )
    reassigned_df = salted_df.withColumn(
        "partition",
        (pmod("content", lit(num_partitions)) + col("turn")) % num_partitions,
    )
    # An explicit partition count stops AQE from coalescing these few rows into one task before they are exploded.
    repartitioned_df = reassigned_df.repartition(
        int(partitioned_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "partition",
    )
    copy_index = explode(
        sequence("turn", col("copies") - 1, lit(num_partitions).cast("bigint"))
    )
    return repartitioned_df.withColumn("copy", copy_index).drop(
        "copies", "turn", "copy"
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard, drawing slots without replacement."""
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(sum(partition_sizes), shards)
    free_slots = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(partition_sizes), shards), np.int64)
    for shard_counts, size in zip(matrix, partition_sizes):
        shard_counts += _sample_hypergeometric(rng, free_slots, size)
        free_slots -= shard_counts
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample from a population of any size; NumPy's limit is one billion.

    Selecting each item with equal probability gives a uniform subset of random size. Any surplus is removed, or
    shortfall added, in the same way, which reduces the size error to about its square root on each iteration.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _permute_within_partitions(partitioned_df: DataFrame, seed: int) -> DataFrame:
    """Add each row's shuffled ``rank`` in its partition. Duplicates are numbered first so they do not stay adjacent."""
    copy_number = row_number().over(
        Window.partitionBy("partition", "content").orderBy("content")
    )
    shuffle_window = Window.partitionBy("partition").orderBy(
        xxhash64("content", "copy"), "content"
    )
    rank = row_number().over(shuffle_window).cast("bigint") - 1
    return (
        partitioned_df.repartition("partition")
        .withColumn("copy", copy_number)
        .withColumn("rank", rank)
    )


def _with_shard(ranked_df: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``, the index of the first entry in ``ends`` greater than ``rank``, using binary search."""
    result_df = ranked_df.withColumn("shard", lit(0))
    for bit in reversed(range((shards - 1).bit_length())):
        candidate_shard = col("shard") + 2**bit
        should_advance = get("ends", candidate_shard - 1) <= col("rank")
        result_df = result_df.withColumn(
            "shard", when(should_advance, candidate_shard).otherwise(col("shard"))
        )
    return result_df
