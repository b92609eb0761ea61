"""Packed sequences hold every token once, in place, with no padding but at the very end."""

import os
import zlib

import pytest
from tokenizers import Tokenizer

from logloom.llm.packing import OpenWindows, SegmentTokenizer, pack, tokenizer_file

# Invented texts with unusual spacing and a control string.
TEXTS = ["", " ", "  two  spaces ", "tab\t then space", "a\n b \n c", "don't stop", " lead", "trail ", "é ß ü  x",
         "　 wide", "<|endoftext|> x", "x" * 5000, "word " * 9000, "1234 5678", "a\x1c b", "a \r\n b", "\n\n  \n x"]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_50k.json")


def ids_of(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_segments_give_the_tokenizers_ids(tokenizer):
    encoder = SegmentTokenizer(tokenizer, cached=3)
    for _ in range(2):
        for text in TEXTS:
            assert list(memoryview(encoder.encode(text)).cast("I")) == ids_of(tokenizer, text)


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000, "a" * 1_000_000, "a  b" + "\t" * 1_000_000 + "\r\n c"])
def test_a_million_equal_characters(tokenizer, text):
    assert list(memoryview(SegmentTokenizer(tokenizer).encode(text)).cast("I")) == ids_of(tokenizer, text)


def test_best_fit_and_topping_up():
    windows = OpenWindows(length=10, count=2)
    ids = bytes(4 * 10)
    assert windows.add(1, ids[:4 * 7]) == [] and windows.add(2, ids[:4 * 5]) == []
    assert windows.add(3, ids[:4 * 4]) == []  # only the second window has room
    assert [[(d, s, len(i) // 4, o) for d, s, i, o in p] for p in windows.add(4, ids[:4 * 6])] == [
        [(2, 0, 5, 0), (3, 0, 4, 5), (4, 0, 1, 9)]]  # the fullest window takes what fits


@pytest.mark.parametrize("with_ids", [True, False])
def test_every_token_lies_in_one_place(spark, tokenizer, with_ids):
    texts = [None, *TEXTS, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, -5) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int")
    rows = pack(docs.repartition(4), tokenizer, length=64, open_windows=3, with_ids=with_ids).collect()
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids, at = [*ids_of(tokenizer, text), 1], 0
        for r in sorted(documents[i], key=lambda r: r.start):
            piece = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(piece))
            assert not with_ids or r.ids == piece
            at += r.length
        assert at == len(ids)
    lengths = []
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        lengths.append(at)
    assert sorted(lengths)[1:] == [64] * (len(lengths) - 1) and min(lengths) > 0


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(docs, tokenizer).count() == 0
