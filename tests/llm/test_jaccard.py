"""Tests for the Jaccard similarity join, checked against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from pawledger.llm.jaccard import JaccardJoin, overlap_counts
from pawledger.llm.ragged import RaggedArray, sizes_to_offsets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, prose, words_of
from tests.support import make_df, to_sorted_tuples, values


def shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def links(
    shingle_sets: list[frozenset], min_percent: int
) -> list[tuple[int, int, int, int]]:
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    return [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= min_percent * pair[3]
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate texts with similarities both above and below the tested thresholds.

    Includes near-duplicates, a chain of overlapping texts, exact duplicates, shared boilerplate and short texts.
    """
    rng = random.Random(7)
    base_text = prose(1, 120)
    boilerplate = prose(2, 70)
    chain_words = prose(3, 400).split()
    texts = [
        *(
            replace_words(base_text, rng.sample(range(120), n % 5), f"v{n % 40}_")
            for n in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(f"{prose(seed, seed % 25)} {boilerplate}" for seed in range(100, 160)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)),
        *30 * [prose(4).upper(), prose(4)],
        *EDGE_CASE_TEXTS[:-1],
        prose(5, 3000),
        replace_words(prose(5, 3000), range(0, 3000, 90)),
    ]
    rng.shuffle(texts)
    return texts


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(3)
    incidence = (rng.random((90, 9000)) < rng.choice([0.02, 0.5], 9000)).astype(int)
    matrix = RaggedArray(
        np.nonzero(incidence)[1] * 7919, sizes_to_offsets(incidence.sum(axis=1))
    )
    left = np.arange(0, 90, 2)
    right = np.arange(30, 90)
    assert np.array_equal(
        overlap_counts(matrix, left, right), incidence[left] @ incidence[right].T
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 85),
        JaccardJoin(5, 80, block_rows=7),
        JaccardJoin(2, 8, block_entries=900),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    shingle_sets = [
        shingles(text, join.shingle_words) for text in make_near_duplicate_texts()
    ]
    component_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j, _, _ in links(shingle_sets, join.min_percent):
        link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
        merged_ids = {component_ids[i], component_ids[j]}
        component_ids = [
            min(merged_ids) if label in merged_ids else label for label in component_ids
        ]
    result_df = join.components(
        documents(spark, make_near_duplicate_texts()).repartition(3)
    ).drop("text")
    assert to_sorted_tuples(result_df) == list(
        zip(
            range(len(shingle_sets)), map(len, shingle_sets), component_ids, link_counts
        )
    )


@pytest.mark.parametrize(("width", "percent", "entries"), [(5, 80, 200), (2, 60, 40)])
def test_deduplicate_keeps_lowest_id_per_component_with_large_clusters(
    spark, width, percent, entries
):
    join = JaccardJoin(
        width, percent, block_rows=1, block_entries=entries, crowd_blocks=8
    )
    shingle_sets = [
        shingles(text, join.shingle_words) for text in make_near_duplicate_texts()
    ]
    component_ids = list(range(len(shingle_sets)))
    for i, j, _, _ in links(shingle_sets, join.min_percent):
        merged_ids = {component_ids[i], component_ids[j]}
        component_ids = [
            min(merged_ids) if label in merged_ids else label for label in component_ids
        ]
    assert values(
        join.deduplicate(documents(spark, make_near_duplicate_texts())), "doc_id"
    ) == sorted(set(component_ids))


def test_deduplicate_avoids_all_pairs_comparison_in_large_cluster(spark):
    comparison_counts = []

    class CountingJoin(JaccardJoin):
        def _links_in(self, tiles):
            pair_count = count_if(col("block") == col("low")) * count_if(
                col("block") == col("high")
            )
            comparison_counts.extend(
                row[-1]
                for row in tiles.groupBy("low", "high").agg(pair_count).collect()
            )
            return super()._links_in(tiles)

    near_duplicates = [
        replace_words(prose(1, 150), [i % 150], f"v{i}_") for i in range(3000)
    ]
    join = CountingJoin(block_rows=2, crowd_blocks=8)
    assert values(
        join.deduplicate(documents(spark, [*near_duplicates, prose(2)])), "doc_id"
    ) == [0, 3000]
    assert sum(comparison_counts) < 100 * len(near_duplicates)


def test_pairs_link_similar_distinct_sets_and_each_duplicate_to_its_first_occurrence(
    spark,
):
    shingle_sets = [shingles(text, 5) for text in make_near_duplicate_texts()]
    first_index = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = [
        pair
        for pair in links(shingle_sets, 80)
        if first_index[pair[0]] == pair[0] and first_index[pair[1]] in pair[:2]
    ]
    assert (
        to_sorted_tuples(
            JaccardJoin(block_rows=16).pairs(
                documents(spark, make_near_duplicate_texts())
            )
        )
        == expected
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled_per_row(spark):
    def make_text(num_words: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    expected = [
        (None, make_text(20, "a"), None, 0),
        (1, make_text(17, "a"), 1, 1),
        (2, make_text(20, "a"), 1, 1),
        (2, make_text(90, "z"), 2, 0),
        (3, make_text(16, "b"), 3, 0),
        (4, make_text(19, "b"), 4, 1),
        (4, make_text(19, "b"), 4, 1),
        (5, None, 5, 0),
        (5, None, 5, 0),
    ]
    docs = make_df(spark, "doc_id int, text string", [row[:2] for row in expected])
    join = JaccardJoin(1, 85)
    assert (
        to_sorted_tuples(
            join.components(docs), "doc_id", "text", "component_id", "n_links"
        )
        == expected
    )
    assert to_sorted_tuples(join.deduplicate(docs)) == [
        row[:2] for i, row in enumerate(expected) if i not in (2, 6)
    ]
