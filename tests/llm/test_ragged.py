"""Tests for the ragged array kernels against pure Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm.ragged import IS_SPACE, hash_words, shingle_sets
from pawledger.llm.workers import slice_texts
from tests.llm.corpus import words_of

text_batches = st.lists(st.text("ab\x00é \n", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(text_batches)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(["skipped", *texts])[1:], ~IS_SPACE)
    words = [word for text in texts for word in words_of(text)]
    assert hashed.sizes.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashed.values))
        == len(set(zip(words, hashed.values)))
    )


@settings(deadline=None, database=None)
@given(text_batches, st.integers(1, 5))
def test_shingle_set_intersection_sizes_match_reference(texts, width):
    expected = [
        set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
        for words in map(words_of, texts)
    ]
    actual = [
        row.tolist()
        for row in shingle_sets(hash_words(pa.array(texts), ~IS_SPACE), width).rows()
    ]
    assert all(row == sorted(set(row)) for row in actual)
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_texts_never_splits_a_text():
    slices = slice_texts(pa.array(["ab", "", "cd", "too long", "", "e"]), max_bytes=4)
    assert [batch.to_pylist() for batch in slices] == [
        ["ab", "", "cd"],
        ["too long"],
        ["", "e"],
    ]
