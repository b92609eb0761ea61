"""Text statistics against a plain count, and robust estimates that junk doesn't shift."""

import random
from itertools import combinations

import numpy as np

from logloom.llm import quality

SCHEMA = "doc_id bigint, text string, lang string, source string, kept int"
ODD_TEXTS = [None, "", " \n\t", "a b c", "é ü #x\n\n é ü #x\né ü #x ", "w " * 5000, "x" * 50_000,
             "a b c d e f g h i a b c d e f g h", "a b c d e f g h a b c d e f g h a", " ".join("abcdefgh" * 2) + "\n" + "a\nb\na"]


def plain(text):
    text = text or ""
    for c in "\t\x0b\x0c\r":
        text = text.replace(c, " ")
    words = text.replace("\n", " ").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def good(rng, words):
    return " ".join("".join(rng.choices("aeionrst", k=rng.randrange(2, 9))) for _ in range(words))


def corpus():
    rng = random.Random(1)
    rows = [(i, good(rng, rng.randrange(80, 900)), "en", f"s{i % 2}", 0) for i in range(600)]
    # A third of the rows are invented junk: symbols between all words.
    junk = [(1000 + i, good(rng, 200).replace(" ", " ### "), "en", f"s{i % 2}", 0) for i in range(200)]
    return rows, junk


def test_statistics_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(ODD_TEXTS):
        r, expected = found[i], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or expected[4] > 0.3 * expected[0])
        assert r.kept == (not r.base_failed)  # too few texts for estimates


def test_junk_is_rejected_and_does_not_shift_the_estimates(spark):
    rows, junk = corpus()
    docs = spark.createDataFrame(rows + junk, SCHEMA)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows}


def test_small_sources_are_judged_together(spark):
    rows, junk = corpus()
    spread = [(i, t, "en", f"s{i}", 0) for i, t, *_ in rows + junk[:50]]
    kept = quality.keep_good(spark.createDataFrame(spread, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows}


def test_few_texts_of_rare_languages_are_judged_by_all(spark):
    rows, junk = corpus()
    rare = [(i + 5000, t, f"l{i % 7}", "s", 0) for i, t, *_ in rows[:20] + junk[:10]]
    kept = quality.keep_good(spark.createDataFrame(rows + rare, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows + rare[:20]}


def test_a_small_corpus_is_judged(spark):
    rows, junk = corpus()
    kept = quality.keep_good(spark.createDataFrame(rows[:100] + junk[:10], SCHEMA))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows[:100]}


def test_rows_without_or_with_equal_ids_are_judged_one_by_one(spark):
    rows, junk = corpus()
    shared = [(None if i % 2 else 7, *row[1:]) for i, row in enumerate(rows[:100] + junk[:10])]
    kept = quality.keep_good(spark.createDataFrame(shared, SCHEMA))
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in rows[:100])


def test_no_verdict_turns_on_the_size_of_a_group(spark):
    rows, _ = corpus()
    distances = []
    for more in range(4):
        small = [(i + 9000, t, "en", "small", 0) for i, t, *_ in rows[:48 + more]]
        found = quality.judge(spark.createDataFrame(rows[100:] + small, SCHEMA)).where("doc_id >= 9000 and doc_id < 9048")
        distances.append(np.array([r.distance for r in found.orderBy("doc_id").collect()]))
    assert max(np.abs(a - b).max() for a, b in zip(distances, distances[1:])) < 0.3


def test_estimates_equal_the_core_of_the_data(spark):
    rng = np.random.default_rng(2)
    p = len(quality.FEATURES)
    x = np.concatenate([rng.normal(size=(3000, p)) * 2 + 5, rng.normal(size=(600, p)) + 60])
    vectors = spark.createDataFrame([("g", row.tolist()) for row in x], "grp string, x array<double>")
    found = quality.robust_estimates(vectors).first()
    assert np.abs(np.array(found.centre) - 5).max() < 0.3
    off = np.linalg.inv(np.array(found.inverse).reshape(p, p)) - np.diag(np.diag(np.linalg.inv(np.array(found.inverse).reshape(p, p))))
    assert np.abs(off).max() < 0.5


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge(docs).count() == 0 and quality.keep_good(docs).count() == 0


def test_estimates_equal_an_exhaustive_search_where_outliers_lie_apart(spark):
    rng = np.random.default_rng(4)
    p = len(quality.FEATURES)
    floor = np.diag([spread ** 2 for _, spread in quality.FEATURES])
    groups = {f"g{g}": np.vstack([rng.normal(size=(9, p)), rng.normal(far, 1, size=(3, p))]) for g, far in enumerate((-15, -10, -5, 5, 10, 15))}
    rows = [(name, x.tolist()) for name, vectors in groups.items() for x in vectors]
    found = {r.grp: r for r in quality.robust_estimates(spark.createDataFrame(rows, "grp string, x array<double>")).collect()}
    for name, vectors in groups.items():
        sizes = {core: np.linalg.det(np.cov(vectors[list(core)].T, bias=True) + floor) for core in combinations(range(12), 9)}
        best = min(sizes, key=sizes.get)
        assert np.allclose(found[name].centre, vectors[list(best)].mean(axis=0))
        assert np.isclose(1 / np.linalg.det(np.reshape(found[name].inverse, (p, p))), sizes[best])
