"""Tests for uniformly shuffling rows into shards."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from pawledger.llm.sharding import (
    assign_balanced_partitions,
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import to_sorted_tuples


def test_communication_matrix_has_exact_marginals_above_one_billion_rows():
    sizes = [7 * 10**10, 0, 1, 3 * 10**10 + 4]
    matrix = sample_communication_matrix(sizes, shards=10, seed=3)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == 5 * [10**10 + 1] + 5 * [10**10]


def test_communication_matrix_follows_hypergeometric_distribution():
    observed = Counter(
        int(sample_communication_matrix([3, 5, 4], shards=2, seed=seed)[1, 0])
        for seed in range(4000)
    )
    for num_rows in range(6):
        expected = (
            4000
            * math.comb(6, num_rows)
            * math.comb(6, 5 - num_rows)
            / math.comb(12, 5)
        )
        assert abs(observed[num_rows] - expected) < 4 * math.sqrt(expected)


def test_positions_are_contiguous_uncorrelated_with_ids_and_independent_of_partitioning(
    spark,
):
    df = spark.range(3001).toDF("doc_id")
    assignments = to_sorted_tuples(shuffle_into_shards(df, 7, seed=1))
    assert sorted((slot, shard) for _, shard, slot in assignments) == [
        divmod(position, 7) for position in range(3001)
    ]
    assert np.abs(np.corrcoef(np.transpose(assignments))[0, 1:]).max() < 0.06
    shard_pair_counts = Counter(
        (row[1], next_row[1]) for row, next_row in zip(assignments, assignments[1:])
    )
    assert len(shard_pair_counts) == 49 and max(shard_pair_counts.values()) < 95
    assert (
        to_sorted_tuples(shuffle_into_shards(df.repartition(5), 7, seed=1))
        == assignments
    )
    assert to_sorted_tuples(shuffle_into_shards(df, 7, seed=2)) != assignments


def test_duplicate_rows_are_sharded_independently(spark):
    assignments = to_sorted_tuples(
        shuffle_into_shards(
            spark.range(2000).select((col("id") % 1000).alias("doc_id")), 4
        )
    )
    same_shard_count = sum(
        first[1] == second[1]
        for first, second in zip(assignments[::2], assignments[1::2])
    )
    assert same_shard_count == pytest.approx(250, abs=55)


def test_hot_key_and_duplicate_rows_do_not_skew_partitions(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS doc_id", "IF(id % 3 = 1, -1, id) AS copies"
    )
    _, sizes = assign_balanced_partitions(df, 95, ["doc_id"], seed=0)
    assert max(size for _, size in sizes) < 2 * 9000 / 95
    sharded = shuffle_into_shards(df, 4).toArrow()
    assert to_sorted_tuples(sharded, "doc_id", "copies") == to_sorted_tuples(df)
    assert to_sorted_tuples(sharded, "slot", "shard") == [
        divmod(position, 4) for position in range(9000)
    ]
    duplicates_per_shard = Counter(
        shard
        for copies, shard in to_sorted_tuples(sharded, "copies", "shard")
        if copies == -1
    )
    assert list(duplicates_per_shard.values()) == pytest.approx(4 * [750], abs=80)
    assert to_sorted_tuples(
        shuffle_into_shards(df.repartition(5), 4).toArrow()
    ) == to_sorted_tuples(sharded)


@pytest.mark.parametrize(
    ("shards", "places"), [(1, [(0, 0), (0, 1)]), (5, [(0, 0), (1, 0)])]
)
def test_write_shards_round_trip(spark, tmp_path, shards, places):
    write_shards(
        shuffle_into_shards(documents(spark, [None, "é"]), shards),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        to_sorted_tuples(written_df, "doc_id", "text"),
        to_sorted_tuples(written_df, "shard", "slot"),
    ) == ([(0, None), (1, "é")], places)
