"""Word counts and subword lattices against brute force, and held-out texts scored better than noise."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from logloom.llm import lm_score
from logloom.llm.packing import tokenizer_file

# Invented texts; some are odd on purpose.
TEXTS = [None, "", " \n", "a B c a", "The cat sat", "the cat sat", "日本 x", "🎉 the", "y" * 300, "cat " * 3000, "cat\tdog\x0bcat"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("piece_bpe_32k.model")


def all_ways(pieces, word, at=0):
    """Log probabilities of all segmentations, one by one."""
    if at == len(word):
        return [0.0]
    found = []
    for end in range(at + 1, len(word) + 1):
        part = word[at:end]
        if part in pieces.pieces:
            found += [pieces.logp[pieces.pieces[part]] + rest for rest in all_ways(pieces, word, end)]
        elif end == at + 1:
            found += [pieces.logp[pieces.byte] * len(part.encode()) + rest for rest in all_ways(pieces, word, end)]
    return found


def test_lattice_sums_all_segmentations(monkeypatch):
    rng = np.random.default_rng(0)
    names = ["▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab", "bb", "é"]
    p = rng.dirichlet(np.ones(len(names) + 2))
    pieces = lm_score.Pieces(names, np.log(p))
    words = ["▁" + "".join(rng.choice(list("abéz漢"), n)) for n in (0, 1, 2, 3, 3, 5, 7, 7, 8)]
    weights = rng.random(len(words))
    exact = [math.log(sum(map(math.exp, all_ways(pieces, w)))) for w in words]
    scores, counts = pieces.score(words, weights)
    assert np.allclose(scores, exact)
    monkeypatch.setattr(lm_score, "_SHORT", 0)  # the path for long words
    again = pieces.score(words, weights)
    assert np.allclose(again[0], exact) and np.allclose(again[1], counts)
    # The expected counts are the derivatives of the log probabilities by the pieces' log probabilities.
    step = 1e-6
    for i in range(len(names)):
        moved = lm_score.Pieces(names, np.log(p) + step * (np.arange(len(p)) == i))
        assert np.isclose(((moved.score(words)[0] - exact) / step) @ weights, counts[i], atol=1e-4)


@pytest.mark.parametrize("frequent_words", [0, 3, 1000])
def test_word_scores_equal_brute_force(spark, model, frequent_words):
    rows = list(enumerate(TEXTS * 2)) + [(None, "cat"), (3, "cat")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, n int").repartition(3)
    tokens = [[*(w for w in (t or "").lower().encode().split()), b"\n"] for _, t in rows]
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    counts = Counter(w for words, out in zip(tokens, held) if not out for w in words)
    total, different = sum(counts.values()), len(counts)
    found = lm_score.score_texts(docs, model, frequent_words=frequent_words, steps=1).collect()
    expected = sorted((str(i), out, len(words), sum(counts[w] > 0 for w in words), total, round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words), 6))
        for (i, _), out, words in zip(rows, held, tokens))
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_held_out_texts_score_better_than_noise(spark, model):
    rng = random.Random(0)
    words = ["".join(rng.choices("aeiorst", k=rng.randrange(2, 7))) for _ in range(80)]
    rows = [(i, " ".join(rng.choices(words, k=40))) for i in range(200)]
    noise = [(i, " ".join("".join(rng.choices("qxzkwvj", k=5)) for _ in range(40)))
             for i in range(200, 300) if zlib.crc32(str(i).encode()) % 5 == 1]
    found = lm_score.score_texts(spark.createDataFrame(rows + noise, "doc_id bigint, text string"), model).collect()
    good = [r.score for r in found if r.held_out and r.doc_id < 200]
    assert min(good) > max(r.score for r in found if r.doc_id >= 200)
    # Subwords also give the unseen words of noise some probability, less than the corpus's own.
    assert all(np.isfinite(r.score) for r in found)


def test_empty_table(spark, model):
    assert lm_score.score_texts(spark.createDataFrame([], "doc_id bigint, text string"), model).count() == 0
