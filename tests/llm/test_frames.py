"""Tests for the DataFrame helpers."""

import pytest

from pawledger.llm.frames import join_lookup_table
from tests.llm.corpus import documents
from tests.support import make_df, to_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    spark, how, max_broadcast_rows
):
    docs = documents(spark, ["a", "b", "c", None])
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(0, 1), (1, None), (3, 0), (9, 1), (None, 1)],
    )
    assert to_sorted_tuples(
        join_lookup_table(docs, labels, ["doc_id"], how, max_broadcast_rows)
    ) == to_sorted_tuples(docs.join(labels, "doc_id", how))
