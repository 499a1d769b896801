"""Per-stage and end-to-end tests for the corpus pipeline. All documents are synthetic."""

from collections import Counter
from functools import partial
from itertools import accumulate

import pytest

import corpus_pipeline
from pawledger.llm.tables import read_table
from pawledger.session import run_concurrently
from pawledger.storage import materialize
from tests.llm.corpus import (
    replace_words,
    junk,
    make_edge_case_documents,
    prose,
    words_of,
    write_corpus,
)
from tests.support import to_sorted_tuples, values

BENCHMARK_ITEM = prose(900, 25)
CLEAN = range(90)
JUNK = range(90, 120)
COPIES = range(120, 123)
LEAKS = range(123, 125)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    duplicates = [prose(0), prose(0).replace(" ", "\n"), replace_words(prose(1), [59])]
    texts = [
        *map(prose, CLEAN),
        *map(junk, JUNK),
        *duplicates,
        *(f"{prose(seed)} {BENCHMARK_ITEM}" for seed in LEAKS),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "lo", "abc"[doc_id % 3], len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(doc_id in CLEAN), 0) for doc_id in range(0, 120, 2)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_expected_documents_and_full_run_matches(spark, folder):
    docs = input_docs = read_table(spark, folder, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        outputs.append(docs := materialize(stage(spark, docs, folder)))
        assert docs.dtypes == input_docs.dtypes
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        values(output, "doc_id") for output in outputs
    )
    assert (filtered_ids, deduplicated_ids, decontaminated_ids) == (
        [*CLEAN, *COPIES, *LEAKS],
        [*CLEAN, *LEAKS],
        [*CLEAN],
    )
    word_counts = Counter(
        source
        for source, text in to_sorted_tuples(docs, "source", "text")
        for _ in words_of(text)
    )
    assert word_counts == {"a": 900, "b": 1800, "c": 2700}

    tokenized_df = corpus_pipeline.run(spark, folder)
    offsets, doc_ids, lengths, token_ids = zip(
        *to_sorted_tuples(tokenized_df, "start", "doc_id", "n_tokens", "ids")
    )
    assert (list(doc_ids), list(offsets)) == (
        mixed_ids,
        list(accumulate(lengths[:-1], initial=0)),
    )
    assert [(len(row), row[-1]) for row in token_ids] == [
        (length, 1) for length in lengths
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, folder, name, stage
):
    docs = make_edge_case_documents(spark)

    def run_stage(df):
        return stage(spark, df, folder).toArrow()

    output, empty_output = run_concurrently(
        spark, [partial(run_stage, docs), partial(run_stage, docs.limit(0))]
    )
    assert (empty_output.num_rows, empty_output.column_names) == (
        0,
        output.column_names,
    )
    input_rows = to_sorted_tuples(docs.toArrow())
    if name == "token_output":
        assert values(output, "doc_id") == values(docs, "doc_id")
    elif name == "decontamination":
        assert to_sorted_tuples(output) == input_rows
    elif name == "near_duplicates":
        assert to_sorted_tuples(output) == [
            row for row in dict.fromkeys(input_rows) if row[1] != "ONE"
        ]
    else:
        assert output.column_names == docs.columns and set() < set(
            to_sorted_tuples(output)
        ) <= set(input_rows)


def test_quality_classifier_keeps_all_documents_without_labels(
    spark, folder, corpus_dirs
):
    docs = read_table(spark, folder, "documents")
    assert (
        corpus_pipeline.keep_good_documents(spark, docs, corpus_dirs["empty"]).count()
        == docs.count()
    )
