"""Tests for token counts and the token store, using the tokenizers library as the reference."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from pawledger.llm.pretokens import PreTokenCache, encoder_for, read_tokenizer
from pawledger.llm.tables import get_tokenizer_path
from pawledger.llm.token_counts import count_tokens
from pawledger.llm.token_store import CachingEncoder, StorageLayout, write_token_store
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import make_df, to_sorted_tuples

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u3000",
    *"'sAé\u0301\u0338İΣ漢🙂7².,=<|",
    *["re", "ll", "word", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def definition(path) -> str:
    return read_tokenizer(path)


def encode_text(definition: str, text: str | None) -> list[int]:
    return (
        encoder_for(definition)
        .tokenizer.encode(text or "", add_special_tokens=False)
        .ids
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_reference_despite_cache_overflow(definition, texts):
    encoder = CachingEncoder(definition, slots=8, pool_ids=20)
    expected = [encode_text(definition, text) for text in texts]
    for _ in range(2):
        assert [
            row.tolist() for row in encoder.encode(pa.array(texts)).rows()
        ] == expected


def test_trailing_whitespace_encoding_is_unaffected_by_next_text(definition):
    texts = ["", "\n\n", "'", "a  ", "", "b", ""]
    encoded = CachingEncoder(definition, slots=8, pool_ids=20).encode(pa.array(texts))
    assert [row.tolist() for row in encoded.rows()] == [
        encode_text(definition, text) for text in texts
    ]


def test_splits_plain_text_into_pre_tokens(definition):
    pre_tokens = encoder_for(definition).split(pa.array(["Ten cats, 12 dogs.\n\nNo"]))
    assert pre_tokens.spelled(np.arange(9)) == [
        "Ten",
        " cats",
        ",",
        " 12",
        " dogs",
        ".",
        "\n",
        "\n",
        "No",
    ]


def test_cache_skips_out_of_range_values_and_keeps_first_key_on_collision():
    cache = PreTokenCache(4, np.uint8)
    keys = np.array([1, 2, 2**63], np.uint64)
    cache.put(keys, np.array([7, 8, 256]))
    lengths, misses = cache.get(keys)
    assert (lengths[0], misses.tolist()) == (7, [1, 2])


def test_rejects_context_dependent_tokenizer(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across words"):
        read_tokenizer(str(tmp_path / "changed.json"))


@pytest.mark.parametrize("tier", [{"sample_documents": 0}, {"table_slots": 16}])
def test_token_counts_are_independent_of_broadcast_cache_contents(
    spark, path, definition, tier
):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), path, **tier)
    assert to_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (n, len(encode_text(definition, t))) for n, t in enumerate(EDGE_CASE_TEXTS)
    ]


def test_invalid_utf8_counts_as_replacement_character(spark, path, definition):
    docs_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert to_sorted_tuples(count_tokens(docs_df, path), "n_bytes", "n_tokens") == [
        (5, len(encode_text(definition, "a�b")))
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_writes_ordered_stream_in_bounded_indexed_row_groups(
    spark, tmp_path, encoding, stored_as
):
    path = get_tokenizer_path("word_bpe_49k.json")
    definition = read_tokenizer(path)
    rows = [
        (None, "no id"),
        (-1, None),
        (-1, None),
        *((i, prose(i)) for i in range(400)),
    ]
    layout = StorageLayout(encoding, row_group_bytes=2**13, page_bytes=2**11)
    docs_df = make_df(spark, "doc_id int, text string", reversed(rows))
    store = write_token_store(
        docs_df, str(tmp_path), path, end_id=9, layout=layout, files=3
    )

    expected_tokens = [
        token for _, text in rows for token in [*encode_text(definition, text), 9]
    ]
    stored_rows = to_sorted_tuples(
        store.documents(), "start", "doc_id", "n_tokens", "ids"
    )
    assert [row[1] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [token for *_, ids in stored_rows for token in ids] == expected_tokens
    assert all(
        list(ids) == expected_tokens[start : start + count]
        for start, _, count, ids in stored_rows
    )
    for start, stop in [
        (0, 1),
        (777, 780),
        (5000, len(expected_tokens) - 100),
        (len(expected_tokens), len(expected_tokens) + 5),
    ]:
        slices = to_sorted_tuples(store.token_range(start, stop), "start", "ids")
        assert [token for _, ids in slices for token in ids] == expected_tokens[
            start:stop
        ]

    files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row[0] for row in rows]
    for file in files:
        doc_id_chunk, *_, ids_chunk = (
            file.metadata.row_group(0).column(i) for i in range(5)
        )
        assert file.metadata.num_row_groups > 1 and stored_as in ids_chunk.encodings
        assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index


def test_metadata_read_pushes_down_filter_and_prunes_ids_column(
    spark, tmp_path, capsys
):
    store = write_token_store(
        documents(spark, ["a", "b"]),
        str(tmp_path),
        get_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    store.documents().filter("doc_id = 1").select("start", "n_tokens").explain(
        mode="formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,1)" in plan and "ids:array" not in plan
