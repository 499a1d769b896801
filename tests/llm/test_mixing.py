"""Tests for weighted source mixing."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit, when

from pawledger.llm.mixing import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    greedy_subset_sum,
    min_cost_flow,
    mix_sources,
)
from pawledger.storage import materialize
from tests.support import make_df, to_sorted_tuples, values


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 12, "c": 80, None: 0, "unweighted": 7}
    weights = {"a": 3, "b": 2, "c": 1, None: 1}
    assert compute_capped_targets(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 36,
        "c": 61,
        None: 0,
        "unweighted": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_finds_cheapest_maximum_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    supply = {pattern: rng.randint(0, 4) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts: tuple[int, ...]) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(
            outflow[pattern] > 2 * supply[pattern] for pattern in patterns
        ) or inflow - Counter(quotas):
            return -1, 0
        unit_costs = [
            -(-COST_STEPS_PER_PASS * (n + 1) // supply[p])
            for p in patterns
            for n in range(outflow[p])
        ]
        return sum(amounts), -sum(unit_costs)

    flows = min_cost_flow(supply, quotas, max_passes=2)
    candidate_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    assert score_flow(tuple(flows[source][pattern] for pattern, source in arcs)) == max(
        map(score_flow, candidate_flows)
    )


@pytest.mark.parametrize(
    ("sizes", "room", "total"),
    [
        ([4, 90, 3, 3], 10, 10),
        ([4, 3, 3, 90], 94, 94),
        ([10, 10], 16, 20),
        ([10, 10], 14, 10),
        ([], 0, 0),
    ],
)
def test_greedy_subset_sum_approximates_target(sizes, room, total):
    assert sum(sizes[i] for i in greedy_subset_sum(sizes, room)) == total


def test_shared_documents_are_assigned_to_minimize_repetition(spark):
    memberships = (
        60 * [["web"]]
        + 20 * [["code", "web"]]
        + 10 * [["web", "code", "web"]]
        + 10 * [["code"]]
        + [[], None]
    )
    docs = make_df(
        spark, "doc_id bigint, tags array<string>", enumerate(memberships)
    ).withColumn("text", lit(""))
    size = when(col("doc_id") < 100, 10)
    mix = mix_sources(docs, {"web": 3, "code": 2}, memberships=col("tags"), size=size)
    assert to_sorted_tuples(mix.routes) == [
        (("code",), "code", 100),
        (("code", "web"), "code", 300),
        (("web",), "web", 600),
    ]
    assert to_sorted_tuples(mix.quotas) == [
        ("code", 400, 400, 400),
        ("web", 900, 600, 600),
    ]
    assert values(mix.repeated(), "doc_id") == list(range(100))


def test_sampling_is_uniform_meets_targets_and_is_deterministic_per_seed(spark):
    source = when(col("id") % 10 == 0, "small").otherwise("large").alias("source")
    docs = spark.range(5000).select(
        col("id").alias("doc_id"), expr("repeat('w ', 1 + id % 7) AS text"), source
    )

    def sample_documents(df, seed: int) -> list[tuple]:
        mix = mix_sources(df, {"large": 2, "small": 1}, budget_share=0.75, seed=seed)
        return to_sorted_tuples(mix.repeated(), "doc_id", "source", "size")

    sample = sample_documents(docs, seed=1)
    assert (
        sample_documents(docs.repartition(5), seed=1)
        == sample
        != sample_documents(docs, seed=2)
    )
    word_counts = Counter(source for _, source, size in sample for _ in range(size))
    assert word_counts == pytest.approx(
        {"large": 19_995 / 2, "small": 19_995 / 4}, abs=2
    )
    assert set(Counter(row for row in sample if row[1] == "small").values()) == {2, 3}
    counts_by_half = Counter(
        doc_id < 2500 for doc_id, source, _ in sample if source == "large"
    )
    assert counts_by_half[True] == pytest.approx(counts_by_half[False], rel=0.1)


def test_unweighted_source_gets_zero_copies_even_for_empty_texts(spark):
    docs = spark.range(600).select(
        col("id").alias("doc_id"), lit("").alias("text"), lit("a").alias("source")
    )
    assert values(mix_sources(materialize(docs), {}).documents, "copies") == [0] * 600
