"""Test BPE encoding against tiktoken and check encode/decode round trips. Edge-case texts are synthetic."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spendsieve.llm.bpe import (
    DEFAULT_VOCABULARY,
    ByteBpe,
    Encoder,
    decode_documents,
    encode_documents,
)
from spendsieve.runtime import create_local_dataframe
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import values

# Pre-tokenization regex for the default vocabulary.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0  　'sd1é€«あ\U0001f337",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def encoder(codec):
    return Encoder(lambda: codec.tokenizer, codec.spellings)


@pytest.fixture(scope="module")
def independent():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(TEXTS)
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_batch_encoding_matches_per_text_encoding(codec, encoder, independent, texts):
    encoded = encoder(pa.array(["cut off", *texts], pa.string())[1:])
    decoded_batch = codec.spellings.decode(encoded.field("token_ids"))
    for text, actual, decoded in zip(
        texts, encoded.to_pylist(), decoded_batch.to_pylist(), strict=True
    ):
        assert actual["token_ids"] == independent.encode_ordinary(text or "")
        assert (
            list(zip(actual["token_starts"], actual["token_ends"]))
            == codec.tokenizer.encode(text or "").offsets
        )
        assert decoded == (text or "").encode()


@pytest.mark.parametrize("remembered", [0, 5, 1000])
def test_cache_eviction_does_not_change_token_ids(
    codec, independent, monkeypatch, remembered
):
    monkeypatch.setattr("spendsieve.llm.bpe.REMEMBERED_TOKENS", remembered)
    encode = Encoder(lambda: codec.tokenizer, codec.spellings, with_offsets=False)
    for texts in (
        ["kalo mi kalo"],
        [],
        ["mi néturaso, kalo", ""],
        ["kalo mi kalo"],
        ["kalo mi kalo"],
    ):
        actual = encode(pa.array(texts, pa.string())).field("token_ids").to_pylist()
        assert actual == [independent.encode_ordinary(text) for text in texts]


def test_rebuilds_tokenizer_from_vocabulary_with_id_gaps():
    sparse_codec = ByteBpe(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 300, b"abc": 305}
    )
    rebuilt = sparse_codec.spellings.tokenizer()
    assert rebuilt.get_vocab() == sparse_codec.tokenizer.get_vocab()
    assert rebuilt.encode("abcab").ids == [305, 300]


def test_round_trip_preserves_documents(spark, codec, independent):
    rows = [*edge_case_rows(), (1, "x" * 50_000), (2, " " * 3000 + "end")]
    docs = with_clashing_columns(documents(spark, rows))
    result = decode_documents(encode_documents(docs, codec), codec).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.token_ids, row.decoded_text) == (
            independent.encode_ordinary(row.text or ""),
            row.text or "",
        )
    assert_preserves_columns(result, "token_ids")


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, codec, independent
):
    emoji_ids = independent.encode_ordinary("\U0001f337")
    tokens_df = create_local_dataframe(
        spark,
        [(emoji_ids,), (emoji_ids[:-1],), ([64, -1, None, 10**6],), (None,)],
        "token_ids array<int>",
    )
    decoded_df = decode_documents(tokens_df, codec)
    assert values(decoded_df, "decoded_text") == ["\U0001f337", "�", "a" + "�" * 3, ""]
    assert values(decoded_df, "decoded_bytes")[1] == independent.decode_bytes(
        emoji_ids[:-1]
    )


def test_round_trip_handles_invalid_utf8_and_empty_input(spark, codec):
    corrupted_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert values(
        decode_documents(encode_documents(corrupted_df, codec), codec), "decoded_text"
    ) == ["a�b"]
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )
