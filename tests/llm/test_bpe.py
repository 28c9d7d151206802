from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from keepline.llm import bpe, queries
from keepline.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, expected_token_ids, tokenizer
from tests.support import data_folder, explain_plan


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("aab e'st\n\t1é語!.", max_size=40)
        | st.text(st.characters(max_codepoint=0x52F)),
        max_size=6,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(texts):
    encoded = tokenizer().encode(texts)
    assert encoded.to_pylist() == [expected_token_ids(text) for text in texts]
    assert tokenizer().decode(encoded).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [5, 31, 255, 256, 257, 20_000])
def test_equal_rank_pairs_merge_left_to_right(length):
    texts = [
        "a" * length,
        "ab" * length,
        " " * length + "x",
        "=-" * length,
        "語" * length,
    ]
    assert tokenizer().encode(texts).to_pylist() == [
        expected_token_ids(text) for text in texts
    ]


def test_exact_vocabulary_match_is_used_without_a_merge_path():
    custom_tokenizer = bpe.Tokenizer.from_ranks(
        {**{bytes([byte]): byte for byte in range(256)}, b"abc": 256}
    )
    assert custom_tokenizer.encode(["abc", "abcd"]).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer.from_ranks({b"a": 0})


def test_round_trips_edge_case_duplicate_and_long_rows_with_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "same", "same", "long text, " * 100_000]
    docs = documents(spark, texts, [None] * len(texts)).withColumns(
        {"token_ids": lit("x"), "decoded": lit(1)}
    )
    result = bpe.decode(bpe.encode(docs, tokenizer()), tokenizer())
    assert result.columns == docs.columns
    assert [(row.token_ids, row.decoded) for row in result.collect()] == [
        (expected_token_ids(text), (text or "").encode()) for text in texts
    ]
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer()), tokenizer()).count() == 0
    fused_result = bpe.encode_and_decode(docs, tokenizer())
    assert (
        fused_result.collect() == result.collect()
        and explain_plan(fused_result).count("ArrowEvalPython") == 1
    )


def test_decode_skips_null_and_unknown_ids(spark):
    known_ids = expected_token_ids("ok")
    token_ids_df = create_local_dataframe(
        spark,
        [(None,), ([],), ([None, -1, *known_ids, 10**6],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, tokenizer()).collect()] == [
        b"",
        b"",
        b"ok",
    ]


def test_tokenize_documents_hashes_full_texts_without_a_shuffle(spark):
    folder = data_folder("sf0.001")
    result = queries.tokenize_documents(spark, folder)
    assert "Exchange" not in explain_plan(result)
    actual = {row.doc_id: tuple(row[1:]) for row in result.collect()}
    for doc in queries.read_table(spark, folder, "documents").collect():
        ids = expected_token_ids(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        )
        assert actual[doc.doc_id] == (len(ids), *digests)
