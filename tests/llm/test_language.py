"""Tests for language identification."""

from itertools import product

import numpy as np
import pytest

from pawledger.llm.language import fit_language_model, identify_languages, viterbi
from pawledger.llm.ragged import sizes_to_offsets
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.support import make_df


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        make_df(spark, "text string, lang string", [*rows, (None, "ka"), ("zzz", None)])
    )


def predict_languages(spark, model, texts, **options) -> list[dict]:
    return (
        identify_languages(documents(spark, texts), model, **options)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.mark.parametrize("penalty", [0, 0.7, 3, 100])
def test_viterbi_finds_highest_scoring_path(penalty):
    offsets = sizes_to_offsets(np.array([3, 0, 7, 1, 6, 0, 7, 2]))
    scores = np.random.default_rng(5).normal(size=(3, offsets[-1]))
    states = viterbi(scores, offsets, penalty)
    for start, end in zip(offsets, offsets[1:]):
        paths = product(range(3), repeat=end - start)
        path_scores = {
            p: scores[list(p), range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(p))
            for p in paths
        }
        assert tuple(states[start:end]) == max(path_scores, key=path_scores.get)


def test_mixed_language_spans_use_code_point_offsets(spark, model):
    segments = [
        (prose(11, 30, "ka"), "ka"),
        (prose(12, 80, "lo"), "lo"),
        ("мыже", "ру"),
        (prose(13, 20, "ka"), "ka"),
    ]
    text = "🙂 " + " 🙂 ".join(segment for segment, _ in segments)
    (row,) = predict_languages(spark, model, [text])
    assert [
        (text[span["start"] : span["end"]], span["lang"]) for span in row["spans"]
    ] == segments
    expected_score = sum(map(str.isalpha, segments[1][0])) / sum(map(str.isalpha, text))
    assert (row["lang_pred"], row["score"]) == ("lo", pytest.approx(expected_score))


def test_high_switch_penalty_merges_single_foreign_word_into_surrounding_span(
    spark, model
):
    text = f"{prose(21)} kiku {prose(22)}"
    assert [
        len(predict_languages(spark, model, [text], switch_penalty=penalty)[0]["spans"])
        for penalty in (3, 40)
    ] == [3, 1]


def test_falls_back_to_script_for_unseen_ngrams(spark, model):
    cyrillic, embedded_greek, uppercase = predict_languages(
        spark, model, ["щёъ фэю", "kiku λόγος tatu", "KIKU TATU"]
    )
    assert (cyrillic["lang_pred"], cyrillic["score"]) == ("ру", 1)
    assert embedded_greek["spans"] == [{"start": 0, "end": 15, "lang": "ka"}]
    assert uppercase["lang_pred"] == "ka"


def test_language_is_undetermined_without_letters_or_training_data(spark, model):
    untrained_model = fit_language_model(
        make_df(spark, "text string, lang string", [("kiku", None)])
    )
    rows = predict_languages(
        spark, model, [None, "", "12 + 3 🙂", "́́"]
    ) + predict_languages(spark, untrained_model, ["kiku"])
    assert [(row["lang_pred"], row["score"], row["spans"]) for row in rows] == 5 * [
        ("und", 0, [])
    ]
