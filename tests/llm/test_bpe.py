"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import sys
from itertools import batched

import pytest

from duecast.llm import bpe, queries
from duecast.llm.bpe import BytePairTokenizer
from tests.llm.support import documents, load_sample_texts, with_extra_columns
from tests.support import executed_plan, values

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_texts(spark, tokenizer: BytePairTokenizer, texts) -> list[list[int]]:
    encoded_df = documents(spark, texts).select("doc_id", tokenizer.encode("text"))
    return [ids for _, ids in sorted(encoded_df.collect())]


def test_query_matches_tiktoken_and_encodes_once(spark, folders, library_encoder):
    expected = []
    for doc_id, text in load_sample_texts(folders["sf0.01"]).items():
        ids = library_encoder(text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        )
    result_df = queries.token_round_trip(spark, folders["sf0.01"])
    assert values(result_df) == expected
    plan = executed_plan(result_df)
    assert plan.count("tokenize(") == 1 and "Exchange" not in plan


def test_edge_case_texts_match_tiktoken(spark, tokenizer, library_encoder, monkeypatch):
    monkeypatch.setattr(bpe, "TEXT_BYTES_PER_STEP", 2000)
    rng = random.Random(4)
    parts = list("aab e0 7'.\n\t\r\x00\x1c\x85\xa0é\u0301中🙂²")
    parts += ["'s", "'LL", "  ", "<|endoftext|>", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(500)]
    texts += ["a" * n for n in range(70)] + [
        "ab" * 5000,
        " " * 3000 + "x",
        "some words " * 100_000,
    ]
    assert encode_texts(spark, tokenizer, texts) == list(map(library_encoder, texts))


@pytest.mark.parametrize("n_pieces, length", [(1, 300_000), (5, 900), (60, 900)])
def test_long_equal_length_pieces_match_tiktoken(
    spark, tokenizer, library_encoder, n_pieces, length
):
    rng = random.Random(n_pieces)
    text = " ".join(
        "".join(rng.choices("aaeehnrst", k=length)) for _ in range(n_pieces)
    )
    assert encode_texts(spark, tokenizer, [text]) == [library_encoder(text)]


def test_pretokenization_matches_tiktoken_for_every_code_point(
    spark, tokenizer, library_encoder
):
    # The "'s" suffix is a separate token after a letter or number, but not after a symbol.
    characters = map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    texts = ["'s".join(batch) for batch in batched(characters, 20_000)]
    pairs = zip(texts, encode_texts(spark, tokenizer, texts), strict=True)
    assert [
        hex(ord(text[0])) for text, ids in pairs if ids != library_encoder(text)
    ] == []


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    tokenizer = BytePairTokenizer(
        BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 300}
    )
    assert encode_texts(spark, tokenizer, ["aaa", "aab", "abcab"]) == [
        [258, 97],
        [97, 257],
        [300, 257],
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairTokenizer({b"a": 0})


def test_decode_returns_bytes_or_null_for_invalid_ids(spark):
    tokenizer = BytePairTokenizer(BYTE_VOCAB | {b"ab": 300})
    id_lists = [[300, 195], [], None, [1, None], [299], [301], [-1], [97]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<bigint>"
    ).coalesce(1)
    decoded = [data for _, data in values(df.select("n", tokenizer.decode("ids")))]
    assert decoded == [b"ab\xc3", b"", None, None, None, None, None, b"a"]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, tokenizer):
    rows = [None, "", *[{"doc_id": None, "text": "hi"}] * 2]
    docs = with_extra_columns(documents(spark, rows), "token_ids", "n_tokens", "ids")
    assert values(
        queries.with_tokens(docs, tokenizer), "n_tokens", "decoded_sha256", "ids"
    ) == [
        *[(0, sha256(""), "my ids")] * 2,
        *[(1, sha256("hi"), "my ids")] * 2,
    ]
    assert encode_texts(spark, tokenizer, []) == []
