"""Encoding by backtracking gives the ids of the sentencepiece library, and decoding its texts."""

import os
import random

import numpy as np
import pytest

from logloom.llm import pieces
from logloom.llm.packing import tokenizer_file

# Invented texts with odd spacing, control strings, rare characters and long runs.
TEXTS = ["", " ", "  a  b ", " x", "a▁b", "▁▁a", "\x00 \x01", "日本語のテキスト 漢字", "<s> </s> <0x0A> <unk>", "\n\n\t x",
         "é̀ 𝒳 🎉🎉", "a" * 3000, " " * 501, "the" * 2000, "ǅ ﬁ \r\n", "don't \"quote\" a_.b x². 12,345 67.89 www.x.com."]


@pytest.fixture(scope="module")
def encoder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.PieceEncoder(tokenizer_file("piece_bpe_32k.model"), cached=40)


def random_texts():
    rng = random.Random(3)
    parts = ["the", "in", "ing", "er", "tion", " ", " ", "  ", "a", "s", "X", "é", ".", ",", "\n", "漢", "_", "9", "ab", "▁"]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]


def test_ids_and_texts_equal_the_library(encoder):
    for text in TEXTS + random_texts():
        ids = encoder.model.encode(text)
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(encoder.encode(text)) == encoder.model.decode(ids)


def test_any_ids_decode_as_in_the_library(encoder):
    rng = random.Random(4)
    for _ in range(300):
        ids = [rng.randrange(32000) if rng.random() < 0.6 else rng.randrange(259) for _ in range(12)]
        assert encoder.decode(np.array(ids, np.int32)) == encoder.model.decode(ids)


def test_splitting_equals_merging(encoder):
    for text in random_texts():
        assert encoder.split(text) == encoder.merge(text)


def test_rows_keep_their_ids(spark, encoder):
    rows = [(7, None, 1), (7, "two words", 2), (None, "two words", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    found = pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))
    ids = encoder.model.encode("two words")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(7, [], ""), (7, ids, "two words"), (None, ids, "two words")], key=str)
    assert pieces.encode(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0
