"""End-to-end tests of each corpus query against reference SQL, a brute-force implementation or held-out labels."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pawledger.definitions import load_sql_definition
from pawledger.llm import queries
from pawledger.llm.tables import get_tokenizer_path
from tests.support import assert_matches, run_sql, to_sorted_tuples

DATASET_KINDS = ["realistic", "awkward", "empty"]
QUERIES = [
    queries.jaccard_components,
    queries.quality_rules,
    queries.quality_classifier,
    queries.source_mix,
    queries.shuffled_shards,
    queries.language_id,
    queries.warc_round_trip,
    queries.token_counts,
    queries.benchmark_contamination,
    queries.token_store_round_trip,
]


@pytest.fixture(scope="module", params=DATASET_KINDS)
def folder(request, results, corpus_dirs) -> str:
    for kind in DATASET_KINDS:
        for query in QUERIES:
            results.start(query, corpus_dirs[kind])
    return corpus_dirs[request.param]


def column(data_dir: str, table: str, column_name: str) -> dict:
    return dict(
        to_sorted_tuples(
            pq.read_table(f"{data_dir}/{table}.parquet"), "doc_id", column_name
        )
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("function", "sql"),
    [
        (queries.quality_rules, "text_statistics"),
        (queries.source_mix, "source_sizes"),
        (queries.warc_round_trip, "warc_round_trip"),
        (queries.jaccard_components, "jaccard_components"),
        (queries.benchmark_contamination, "benchmark_contamination"),
    ],
)
def test_result_matches_reference_sql(results, folder, function, sql):
    assert_matches(
        results.of(function, folder), run_sql(load_sql_definition(sql), folder)
    )


def test_quality_rules_keep_only_good_documents_that_pass_base_rules(results, folder):
    quality = column(folder, "labels", "quality")
    for doc_id, base_failed, kept in to_sorted_tuples(
        results.of(queries.quality_rules, folder), "doc_id", "base_failed", "kept"
    ):
        assert not (base_failed and kept)
        if quality.get(doc_id) is not None and not base_failed:
            assert kept == bool(quality[doc_id])


def test_classifier_predicts_held_out_labels(results, folder):
    quality = column(folder, "labels", "quality")
    scored_rows = to_sorted_tuples(results.of(queries.quality_classifier, folder))
    assert [row[0] for row in scored_rows] == list(column(folder, "documents", "text"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert (held_out, 0 <= score <= 1, predicted) == (
            assign_fold(doc_id, 4) == 2,
            True,
            score >= 0.7,
        )
    held_out_pairs = [
        (quality.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out
    ]
    matches = [
        label == predicted for label, predicted in held_out_pairs if label is not None
    ]
    assert matches.count(False) <= 1 + 0.01 * len(matches)


def test_source_mix_is_within_tolerance_of_targets(results, folder):
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    max_doc_sizes = Counter()
    mix = results.of(queries.source_mix, folder)
    for source, size, target, num_words in to_sorted_tuples(
        mix, "source", "size", "target", "taken"
    ):
        assert num_words in (0, size, 2 * size, 3 * size)
        sizes[source], sampled_words[source], targets[source] = (
            sizes[source] + size,
            sampled_words[source] + num_words,
            target,
        )
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    expected = {}
    while weights:
        per_weight = (sizes.total() - sum(expected.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if per_weight * weights[source] > 3 * sizes[source]
        }
        expected |= capped or {
            source: per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in expected
        }
    assert targets == pytest.approx(expected)
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2 + 1
        for source, target in targets.items()
    )


def test_shards_are_balanced_and_contiguous_and_contain_each_document_once(
    results, folder
):
    result = results.of(queries.shuffled_shards, folder)
    encoded = {
        doc_id: (text or "").encode()
        for doc_id, text in column(folder, "documents", "text").items()
    }
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded.items()
    ]
    assert (
        to_sorted_tuples(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert to_sorted_tuples(result, "slot", "shard") == [
        divmod(position, 24) for position in range(len(encoded))
    ]


def test_language_id_predicts_held_out_languages(results, folder):
    texts = column(folder, "documents", "text")
    languages = column(folder, "documents", "lang")
    rows = to_sorted_tuples(
        results.of(queries.language_id, folder),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert [row[0] for row in rows] == list(texts)
    matches_by_language = defaultdict(list)
    for doc_id, held_out, predicted, score in rows:
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (held_out, predicted != "und", 0 <= score <= 1) == (
            assign_fold(doc_id, 3) == 1,
            has_letter,
            True,
        )
        if held_out and has_letter and languages[doc_id]:
            matches_by_language[languages[doc_id]].append(
                predicted == languages[doc_id]
            )
    assert all(np.mean(matches) >= 0.97 for matches in matches_by_language.values())


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_counts_match_reference_tokenizer(results, folder):
    texts = column(folder, "documents", "text")
    counts = map(
        len, encode_with_reference_tokenizer("byte_bpe_50k.json", list(texts.values()))
    )
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), n, n > 512)
        for doc_id, n in zip(texts, counts)
    ]
    assert to_sorted_tuples(results.of(queries.token_counts, folder)) == expected


def test_stored_token_ids_match_reference_tokenizer_in_doc_id_order(results, folder):
    texts = column(folder, "documents", "text")
    token_ids = [
        np.array([*row, 1], "<u4")
        for row in encode_with_reference_tokenizer(
            "word_bpe_49k.json", list(texts.values())
        )
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert to_sorted_tuples(results.of(queries.token_store_round_trip, folder)) == list(
        expected
    )
