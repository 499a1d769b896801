"""Contract tests for operators that add columns: edge-case rows, column name collisions and empty input."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pawledger.llm.decontamination import find_benchmark_items
from pawledger.llm.jaccard import JaccardJoin
from pawledger.llm.language import fit_language_model, identify_languages
from pawledger.llm.mixing import mix_sources
from pawledger.llm.quality_classifier import fit_quality_model, score_quality
from pawledger.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from pawledger.llm.queries import repeating_weights
from pawledger.llm.sharding import shuffle_into_shards
from pawledger.llm.tables import get_tokenizer_path
from pawledger.llm.token_counts import count_tokens
from pawledger.llm.warc import read_warc, write_warc
from pawledger.session import run_concurrently
from tests.llm.corpus import make_edge_case_documents
from tests.support import to_sorted_tuples, values


def rules(docs: DataFrame) -> DataFrame:
    return apply_quality_rules(
        docs, fit_likelihood_ratio(docs.where("doc_id < 9"), docs)
    )


def classifier(docs: DataFrame) -> DataFrame:
    return score_quality(
        docs, fit_quality_model(docs.withColumn("quality", col("doc_id") % 2))
    )


def mix(docs: DataFrame) -> DataFrame:
    return mix_sources(docs, repeating_weights).documents


def shards(docs: DataFrame) -> DataFrame:
    return shuffle_into_shards(docs, 3)


def languages(docs: DataFrame) -> DataFrame:
    return identify_languages(docs, fit_language_model(docs))


def counts(docs: DataFrame) -> DataFrame:
    return count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json"))


def components(docs: DataFrame) -> DataFrame:
    return JaccardJoin().components(docs)


def leaks(docs: DataFrame) -> DataFrame:
    return find_benchmark_items(docs, docs.withColumn("item_id", col("doc_id")))


@pytest.mark.parametrize(
    ("operator", "result"),
    [
        (rules, "kept"),
        (classifier, "score"),
        (mix, "copies"),
        (shards, "slot"),
        (languages, "lang_pred"),
        (counts, "n_tokens"),
        (components, "n_links"),
        (leaks, "contaminated"),
    ],
)
def test_operator_preserves_rows_and_columns_and_overwrites_existing_output_column(
    spark, operator, result
):
    docs = make_edge_case_documents(spark).withColumn(result.upper(), lit("stale"))

    def run_operator(df: DataFrame):
        return operator(df).toArrow()

    output, empty_output = run_concurrently(
        spark, [partial(run_operator, docs), partial(run_operator, docs.limit(0))]
    )
    passthrough_columns = [
        name
        for name in docs.columns
        if name in output.column_names and name not in ("size", result)
    ]
    assert len(passthrough_columns) == len(docs.columns) - 2
    assert to_sorted_tuples(output, *passthrough_columns) == to_sorted_tuples(
        docs.toArrow(), *passthrough_columns
    )
    assert not {None, "stale"} & set(values(output, result))
    assert (empty_output.num_rows, empty_output.schema.types) == (
        0,
        output.schema.types,
    )


def test_write_warc_ignores_extra_columns(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    pages = docs.withColumnsRenamed(
        {"doc_id": "page_id", "source": "url", "text": "html"}
    )
    write_warc(pages, str(tmp_path / "out"))
    assert values(read_warc(spark, str(tmp_path / "out")), "page_id") == values(
        docs, "doc_id"
    )


@pytest.mark.parametrize(
    ("operator", "absent"),
    [
        (rules, "Python|Arrow|Pandas|Exchange"),
        (shards, "Python|Arrow|Pandas|SinglePartition"),
        (classifier, "Exchange"),
        (languages, "Exchange"),
        (counts, "Exchange"),
        (leaks, "Exchange"),
    ],
)
def test_physical_plan_has_no_unnecessary_shuffles_or_python_udfs(
    spark, corpus_dirs, capsys, operator, absent
):
    operator(
        spark.read.parquet(f"{corpus_dirs['awkward']}/documents.parquet")
    ).explain()
    assert not re.search(absent, capsys.readouterr().out)
