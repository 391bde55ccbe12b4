"""Token ids against the tiktoken library, and back to the bytes. The texts are made up for the tests."""

from __future__ import annotations

import random
from array import array

import pytest
import regex
import tiktoken

from waterlens.llm.byte_pairs import SPLIT_PATTERN, decoded_text, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_random_texts_equal_the_library(vocabulary, library):
    rng, split = random.Random(0), regex.compile(SPLIT_PATTERN)
    alphabets = ["ab", "a", "the ing", "aeiou rstln", "éèà日本🙂 a1", "' sStt", "  \n\tx\r \u0085\x1c", "0123456789", "=-_*#"]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60)))
        assert array("i", vocabulary.encode(text, split)).tolist() == library.encode_ordinary(text), text


def test_joined_tokens_equal_the_library(vocabulary, library):
    rng, tokens = random.Random(1), list(vocabulary.ranks)
    for _ in range(20_000):
        piece = b"".join(rng.choices(tokens, k=rng.randint(1, 5)))
        assert list(vocabulary.encode_piece(piece)) == library._encode_single_piece(piece), piece


def test_encode_and_decode_whole_tables(spark, vocabulary, library):
    rng = random.Random(2)
    texts = [None, "", " ", "One two", "One two", "a" * 200_000, "".join(rng.choices("abcdefgh", k=100_000)), "<|endoftext|>", "é́ 漢字 🙂\x00\n\n "]
    docs = spark.createDataFrame([(None if k == 3 else k // 2, t, k, 1) for k, t in enumerate(texts)], "doc_id long, text string, ids int, token int")
    encoded = encode_texts(docs, vocabulary)
    got = encoded.select("doc_id", "ids", decoded_text("ids", vocabulary).alias("bytes")).collect()
    want = [(None if k == 3 else k // 2, library.encode_ordinary(t or ""), (t or "").encode()) for k, t in enumerate(texts)]
    assert sorted(map(repr, (tuple(r[:2]) + (bytes(r[2]),) for r in got))) == sorted(map(repr, want))
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_rank_file_read_by_spark(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\nYWI= 2\n")
    assert read_vocabulary(spark, f"file://{tmp_path}/ranks").ranks == {b"a": 0, b"b": 1, b"ab": 2}
