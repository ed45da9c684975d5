"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
import sys
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import bpe, queries
from cartlake.llm.bpe import SPLIT_PATTERN, Encoder, Tokenizer, parse_ranks
from tests.llm.corpus import (
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

EDGE_CASE_CHARS = "ae   rnt's\n\t\x1c0=-é\x85\xa0\u1680\u2003\u3000…"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'LL\t\n\n  x \x00\x1c\x85\xa0 　 12³4",
    "<|endoftext|>",
    "naïve 你好世界 🧑‍🚀 é",
    "a" * 20_001,
    " " * 3000 + "!" * 3000,
    random_text(1, 200_000),
    "twice",
    "twice",
]


@cache
def ranks() -> dict[bytes, int]:
    return parse_ranks(
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes()
    )


@cache
def encoders() -> tuple[Encoder, tiktoken.Encoding]:
    return Encoder(ranks()), tiktoken_encoding(ranks())


def tiktoken_encoding(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )


def encode(encoder: Encoder, text: str) -> list[int]:
    """Return the token IDs of a text encoded in the middle of a sliced Arrow batch."""
    return encoder.encode(pa.array(["skipped", "end ", text, "s"])[1:])[1].as_py()


@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text(EDGE_CASE_CHARS))
@settings(max_examples=500, deadline=None)
def test_token_ids_match_tiktoken_for_arbitrary_text(text):
    encoder, reference = encoders()
    assert encode(encoder, text) == reference.encode_ordinary(text)


def test_splitting_of_new_unicode_letters_and_digits_matches_tiktoken():
    unassigned = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) == "Cn"
    ]
    text = "".join(
        f"{char}'s " for char in regex.findall(r"[\p{L}\p{N}]", "".join(unassigned))
    )
    encoder, reference = encoders()
    assert encode(encoder, text) == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_vocabularies_with_unreachable_and_unordered_tokens(seed, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PAIRS", 100)
    monkeypatch.setattr(bpe, "_REMEMBERED_SEGMENTS", 5)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    vocabulary = {
        t: n for n, t in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    encoder = Encoder(vocabulary)
    reference = tiktoken_encoding(vocabulary)
    for length in range(1, 120):
        text = "".join(rng.choices("abc", k=length))
        assert encode(encoder, text) == reference.encode_ordinary(text)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    tokenizer = queries.default_tokenizer(spark)
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids decoded _text"
    )
    encoded = tokenizer.encode(docs, keep=docs.columns, round_trip=True)
    rows = encoded.withColumn("decoded_later", tokenizer.decode("token_ids")).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(EDGE_CASE_TEXTS)))
    for row in rows:
        assert row.token_ids == encoders()[1].encode_ordinary(row.text or "")
        assert row.decoded == row.decoded_later == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[ranks()[b"a"]], None, [], [-1], [10**6], [1, None]]
    decoded = queries.default_tokenizer(spark).decode("ids")
    rows = (
        make_df(spark, "ids array<int>", zip(id_lists))
        .coalesce(1)
        .select(decoded)
        .collect()
    )
    assert [row[0] for row in rows] == [b"a", None, b"", None, None, None]


def test_empty_input_and_null_only_text(spark):
    tokenizer = queries.default_tokenizer(spark)
    assert tokenizer.encode(documents(spark, [])).collect() == []
    assert_same_rows(
        tokenizer.encode(documents(spark, [None]), round_trip=True), [(0, [], b"")]
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer(spark, str(tmp_path / "ranks"))


def test_sample_data_digests_match_reference(spark, medium_dir):
    expected = []
    for doc in read_table_rows(medium_dir, "documents"):
        token_ids = encoders()[1].encode_ordinary(doc["text"])
        contents = ",".join(map(str, token_ids)), doc["text"]
        digests = [hashlib.sha256(content.encode()).hexdigest() for content in contents]
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, medium_dir), expected)
