"""Tests for the quality rules and the quality classifier."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from pawledger.llm.quality_classifier import (
    NUM_FEATURES,
    dual_coordinate_descent,
    fit_quality_model,
    extract_features,
    log_count_ratios,
    score_quality,
)
from pawledger.llm.quality_rules import (
    LikelihoodRatioModel,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from tests.llm.corpus import documents, junk, prose
from tests.support import make_df, to_sorted_tuples, values

NEUTRAL_MODEL = LikelihoodRatioModel((0, 0))


def make_numbered_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


def test_text_statistics_and_base_rule_thresholds(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "é🙂 <a>\n \n \né🙂 <a>\né🙂 <a>\r\né🙂 <a>": (8, 20, 8, 2, 8, True),
        make_numbered_words(9): (9, 18, 0, 0, 0, True),
        make_numbered_words(10): (10, 20, 0, 0, 0, False),
        "a b c d 1 a b c d 2": (10, 10, 0, 0, 0, False),
        "z " * 6 + make_numbered_words(24): (30, 68, 0, 0, 6, False),
        "z " * 6 + make_numbered_words(23): (29, 65, 0, 0, 6, True),
        "a b c d e f 1 b c d e f 2 a b c d e": (18, 18, 0, 0, 16, True),
    }
    rows = to_sorted_tuples(
        apply_quality_rules(documents(spark, expected), NEUTRAL_MODEL)
    )
    assert {row[1]: row[2:8] for row in rows} == expected
    assert [kept for *_, kept, _ in rows] == [
        not stats[-1] for stats in expected.values()
    ]


def test_score_is_mean_log_likelihood_ratio(spark):
    trusted, corpus = ["a b, a b c", "b a"], [
        "a b, a b c",
        "b a",
        "c ## c ##",
        "c ## c ##",
    ]

    def count_ngrams(*texts: str) -> Counter:
        word_ngrams = [
            ngram
            for words in map(str.split, texts)
            for ngram in [*words, *zip(words, words[1:])]
        ]
        return Counter([*word_ngrams, *re.findall("[,#]+", " ".join(texts))])

    def log_ratio(ngram: object) -> float:
        corpus_prob = (count_ngrams(*corpus)[ngram] + 2**-14) / (
            count_ngrams(*corpus).total() + 1
        )
        return math.log(
            (count_ngrams(*trusted)[ngram] + corpus_prob)
            / (count_ngrams(*trusted).total() + 1)
            / corpus_prob
        )

    model = fit_likelihood_ratio(
        documents(spark, trusted), documents(spark, corpus), smoothing=2**-14
    )
    actual = [
        score
        for _, score in to_sorted_tuples(
            apply_quality_rules(documents(spark, corpus), model), "doc_id", "log_ratio"
        )
    ]
    assert actual == pytest.approx(
        [
            np.mean(list(map(log_ratio, count_ngrams(text).elements())))
            for text in corpus
        ],
        abs=1e-4,
    )


def test_keeps_unseen_prose_and_rejects_junk_at_any_length(spark):
    texts = [
        *map(prose, range(200, 260)),
        prose(1, 5000),
        *map(junk, range(10)),
        junk(11, 5000),
    ]
    model = fit_likelihood_ratio(
        documents(spark, map(prose, range(2, 200))),
        documents(spark, texts),
        bucket_bits=10,
    )
    rows = to_sorted_tuples(
        apply_quality_rules(documents(spark, texts), model), "doc_id", "kept"
    )
    assert [kept for _, kept in rows] == 61 * [True] + 11 * [False]


def test_empty_trusted_corpus_applies_only_base_rules_and_threshold_is_inclusive(spark):
    docs_df = documents(spark, [junk(1), "short"])
    result_df = apply_quality_rules(
        docs_df, fit_likelihood_ratio(docs_df.limit(0), docs_df), min_log_ratio=0
    )
    assert to_sorted_tuples(result_df, "doc_id", "kept", "log_ratio") == [
        (0, True, 0),
        (1, False, 0),
    ]


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [2, -1, 0] + 0.5 + rng.normal(size=60))
    features = [np.arange(3)] * 60
    costs = np.full(60, 0.5)
    weights, bias = dual_coordinate_descent(
        features, points, labels, costs, tolerance=1e-9, max_passes=20_000
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5 * np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    solution = np.array([*weights[:3], bias])
    assert all(
        objective(solution) <= objective(solution + step)
        for step in rng.normal(size=(500, 4)) / 100
    )


def test_log_count_ratio_sign_matches_dominant_class():
    only_bad, unseen, only_good = log_count_ratios(
        np.array([[5, 0, 0], [0, 0, 50]]), smoothing=1
    )
    assert only_bad < 0 == unseen < only_good


def test_ratios_use_all_labelled_rows_when_svm_trains_on_sample(spark):
    good = list(map(prose, range(90)))
    bad = list(map(junk, range(90, 120)))
    rows = [
        *((text, 1) for text in good),
        *((text, 0) for text in bad),
        (junk(0), None),
        (junk(1), 7),
    ]
    model = fit_quality_model(
        make_df(spark, "text string, quality int", rows).repartition(3), max_examples=40
    )
    counts = [
        np.bincount(extract_features(pa.array(texts)).values, minlength=NUM_FEATURES)
        for texts in (bad, good)
    ]
    assert np.array_equal(model.ratios, log_count_ratios(np.array(counts), smoothing=1))

    unseen = [
        *map(prose, range(200, 220)),
        prose(1, 20_000),
        *map(junk, range(220, 240)),
        junk(2, 20_000),
    ]
    scores = [
        score
        for _, score in to_sorted_tuples(
            score_quality(documents(spark, unseen), model), "doc_id", "score"
        )
    ]
    assert min(scores[:21]) > 0.7 and max(scores[21:]) < 0.3


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([1, 1, 1], 4 / 5), ([0, None], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    labelled_df = make_df(
        spark,
        "text string, quality int",
        [(prose(seed), label) for seed, label in enumerate(labels)],
    )
    scored_df = score_quality(
        documents(spark, [None, junk(1), prose(1)]), fit_quality_model(labelled_df)
    )
    assert values(scored_df, "score") == pytest.approx(3 * [score])


def test_classifier_is_independent_of_partitioning(spark):
    labelled_df = make_df(
        spark,
        "text string, quality int",
        [((junk, prose)[n % 2](n), n % 2) for n in range(30)],
    )
    model_a, model_b = (
        fit_quality_model(df)
        for df in (labelled_df.coalesce(1), labelled_df.repartition(4, length("text")))
    )
    assert (
        np.array_equal(model_a.weights, model_b.weights)
        and model_a.bias == model_b.bias
    )


def test_filter_on_kept_splits_words_only_once(spark, corpus_dirs, capsys):
    docs_df = spark.read.parquet(f"{corpus_dirs['awkward']}/documents.parquet")
    apply_quality_rules(docs_df, NEUTRAL_MODEL).filter("kept").select(
        "doc_id"
    ).explain()
    assert capsys.readouterr().out.count("array_remove(split(") == 1
