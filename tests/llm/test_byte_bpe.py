import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode,
    encode,
    read_ranks,
    round_trip,
)
from firmatlas.llm.queries import token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import as_dicts, index_by_key, read_rows


@pytest.fixture(scope="module")
def ranks(tokenizers_folder):
    return read_ranks(tokenizers_folder / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(ranks):
    return BpeCodec(ranks, SPLIT_PATTERN)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x500)) | st.text("an 'st\n1!😀"),
        min_size=1,
        max_size=20,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    token_ids, _ = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(token_ids) == [text.encode() for text in texts]


@pytest.mark.parametrize("long_word_bytes", [0, 256])
def test_merges_leftmost_lowest_rank_pair_first_with_shuffled_ranks(
    monkeypatch, long_word_bytes
):
    monkeypatch.setattr("firmatlas.llm.byte_bpe.LONG_WORD_BYTES", long_word_bytes)
    monkeypatch.setattr("firmatlas.llm.byte_bpe.REMEMBERED_WORDS", 150)
    rng = random.Random(1)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    codec = BpeCodec(ranks, SPLIT_PATTERN)
    expected_ids = make_reference_encoder(ranks)
    for _ in range(4):
        texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(100)]
        assert codec.encode(pa.array(texts))[0].to_pylist() == [
            expected_ids(text) for text in texts
        ]


def test_edge_case_and_long_texts_round_trip(spark, ranks, expected_ids):
    rng = random.Random(2)
    long_texts = [
        "a" * 100_001,
        "".join(rng.choices("etaoin", k=30_000)),
        " " * 5_000 + "x",
        random_text(rng, 200_000),
    ]
    docs_df = documents(
        spark,
        [
            (None, text)
            for text in [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "<|endoftext|>",
                *long_texts,
            ]
        ],
        2,
    )
    rows = as_dicts(
        round_trip(with_conflicting_columns(docs_df, "n_tokens", "decoded"), ranks)
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 5
    for row in rows:
        assert row["token_ids"] == expected_ids(row["text"])
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]) // 4,
            (row["text"] or "").encode(),
        )
    assert_conflicting_columns_preserved(rows)
    assert as_dicts(round_trip(docs_df.limit(0), ranks)) == []


def test_decodes_stored_ids_and_returns_null_for_unknown_id(spark, ranks):
    encoded_df = encode(documents(spark, [(1, "Hello, world")], 1), ranks).select(
        "token_ids"
    )
    edge_case_df = spark.createDataFrame(
        [(None,), (np.array([13, 99_999], "<u4").tobytes(),)], "token_ids binary"
    )
    decoded_df = decode(encoded_df.union(edge_case_df).coalesce(1), ranks)
    assert [row["decoded"] for row in as_dicts(decoded_df)] == [
        b"Hello, world",
        b"",
        None,
    ]


def test_token_digests_match_tiktoken(spark, small_tables, expected_ids):
    token_ids_by_doc = {
        doc["doc_id"]: expected_ids(doc["text"])
        for doc in read_rows(small_tables, "documents")
    }
    expected = {
        doc_id: (len(packed) // 4, hashlib.sha256(packed).hexdigest())
        for doc_id, packed in token_ids_by_doc.items()
    }
    assert (
        index_by_key(
            token_digests(spark, small_tables), "doc_id", "n_tokens", "ids_sha256"
        )
        == expected
    )
