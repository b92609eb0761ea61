"""The lexicon automaton against edit distances, and held-out accuracy on invented texts."""

import random
import zlib

import pytest

from logloom.llm.toxicity import EDIT_LETTERS, Lexicon, score_toxicity

# Made-up insults for the test.
INSULTS = ["grobnak", "flurbing", "zottel"]
STEM = "krampf"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_match(entries, word):
    found = [0 for e in entries if e[-1] != "$" and word.startswith(e)]
    for entry in entries:
        letters = entry.rstrip("$")
        edits = edit_distance(letters, word)
        if edits <= (len(letters) >= EDIT_LETTERS):
            found.append(edits)
    return min(found, default=None)


def test_automaton_equals_edit_distances():
    rng = random.Random(0)
    entries = sorted({"".join(rng.choices("abc", k=rng.randrange(3, 8))) + rng.choice(["", "$", "$"]) for _ in range(12)})
    lexicon = Lexicon(entries)
    for _ in range(4000):
        word = "".join(rng.choices("abcd", k=rng.randrange(10)))
        assert lexicon.match(word) == plain_match(entries, word), (entries, word)


def test_context_separates_quotation_from_abuse():
    lexicon = Lexicon(["grobnak$"])
    assert lexicon.features("a clean text") == [0, 0, 0, 0]
    assert lexicon.features("what a Grobnak, he is") == [1, 0, 0, 0]
    assert lexicon.features("what a gr0bnak he is") == [0, 1, 0, 0]
    assert lexicon.features('the word " grobnak " is rude') == [0, 0, 1, 0]
    assert lexicon.features("you grobnak you gröbnak") == [1, 1, 0, 3]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    words = ["".join(rng.choices("aeionrst", k=rng.randrange(2, 9))) for _ in range(300)]
    docs, labels = [], []
    for i in range(800):
        text = rng.choices(words, k=rng.randrange(5, 60))
        if toxic := int(i % 5 == 0):
            for _ in range(rng.randrange(1, 4)):
                insult = rng.choice([*INSULTS, STEM + rng.choice(["er", "ig", "los", "t"])])
                if rng.random() < 0.2:
                    insult = insult[:3] + "x" + insult[4:]
                text.insert(rng.randrange(len(text)), insult)
        docs.append((i, " ".join(text), 0.5))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_accuracy(spark, corpus):
    docs, labels = corpus
    odd = [(10_000, None, None), (10_001, "", None), (10_001, "", None), (None, "x " * 50_000, None)]
    found = score_toxicity(spark.createDataFrame(docs + odd, "doc_id bigint, text string, score double").repartition(4),
                           spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id bigint, toxic int")).collect()
    assert len(found) == len(docs) + len(odd)
    truth = dict(labels)
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held) > 100
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in found)
    assert all(r.predicted == 0 for r in found if r.doc_id not in truth)


def test_without_labels_or_rows(spark, corpus):
    docs = spark.createDataFrame(corpus[0][:5], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {(r.score, r.predicted) for r in score_toxicity(docs, labels).collect()} == {(0.0, 0)}
    some = spark.createDataFrame(corpus[1], "doc_id bigint, toxic int")
    assert score_toxicity(docs.limit(0), some).count() == 0
