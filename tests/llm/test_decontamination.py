"""Tests for the containment search, checked against a brute-force comparison of all documents and benchmark items."""

import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest

from pawledger.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, replace_words, prose
from tests.support import make_df, values

# Synthetic benchmark items of varying length.
BENCHMARK_ITEMS = [
    *(
        prose(1000 + num_words, num_words)
        for num_words in (3, 5, 6, 9, 12, 20, 36, 37, 70, 300)
    ),
    None,
    "",
    "?!",
]


def shingles(text: str | None) -> set:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def make_contaminated_texts() -> list[str | None]:
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *BENCHMARK_ITEMS,
        f"{LONG_TEXT} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[5]}",
    ]
    for seed, item in enumerate(15 * BENCHMARK_ITEMS[:10]):
        words = replace_words(
            item, rng.sample(range(len(item.split())), seed % 3)
        ).split()
        texts.append(
            " ".join(
                [
                    prose(seed),
                    *words[rng.randrange(len(words)) // 2 :],
                    prose(-seed - 500),
                ]
            )
        )
    return texts


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.5, 2**20), (0.1, 1000), (0.8, 2**20), (1, 2**20)]
)
def test_containment_search_matches_brute_force(spark, threshold, block_bytes):
    items = make_df(
        spark, "item_id int, text string", 2 * list(enumerate(BENCHMARK_ITEMS))
    )
    result_df = find_benchmark_items(
        documents(spark, make_contaminated_texts()), items, 5, threshold, block_bytes
    )
    rows = result_df.toArrow().sort_by("doc_id").to_pylist()
    for row, doc_shingles in zip(
        rows, map(shingles, make_contaminated_texts()), strict=True
    ):
        scores = [
            len(item_shingles & doc_shingles) / max(len(item_shingles), 1)
            for item_shingles in map(shingles, BENCHMARK_ITEMS)
        ]
        expected = [
            {"item_id": item_id, "containment": score}
            for item_id, score in enumerate(scores)
            if score >= threshold
        ]
        assert (row["matches"], row["contaminated"]) == (expected, bool(expected))


def test_index_is_partitioned_and_compact_and_prunes_clean_documents():
    items = pa.table({"item_id": range(10), "text": BENCHMARK_ITEMS[:10]})
    index = ContainmentIndex(items, shingle_words=5, threshold=Fraction(4, 5))
    assert len(index.partitions) == 8
    assert (
        sum(len(partition.hashes) for partition in index.partitions)
        < sum(len(shingles(item)) for item in BENCHMARK_ITEMS) / 2
    )
    assert index.candidates(
        pa.array([LONG_TEXT, f"{LONG_TEXT} {BENCHMARK_ITEMS[4]}"])
    ).sizes.tolist() == [0, 1]


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    reformatted_item = BENCHMARK_ITEMS[5].upper().replace(" ", ",\n ")
    docs = documents(spark, [prose(1), f"{prose(1)}({reformatted_item})", None])
    items = make_df(spark, "item_id int, text string", [(None, BENCHMARK_ITEMS[5])])
    assert values(drop_contaminated(docs, items, min_containment=1), "doc_id") == [0, 2]
    assert values(drop_contaminated(docs, items.limit(0)), "doc_id") == [0, 1, 2]
