"""Exact and near-duplicate search against brute force over small tables with odd rows."""

import hashlib
import random
from itertools import combinations

import pytest
import xxhash

from logloom.llm import exact_dedup, simhash

COLUMNS = "doc_id bigint, text string, keep_id string, digest string"

ODD_TEXTS = [None, "", " \t\n", "a b c", "a  b\nc", "ab c ", "é ü", "é ü", "x" * 200_000, "x " * 100_000,
             " ", "a b c"]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in rows], COLUMNS).repartition(5)


def squeeze(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def expected_duplicates(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(squeeze(text), []).append((-len(text or ""), i))
    return {(i, min(groups[squeeze(t)])[1], len(groups[squeeze(t)]), hashlib.sha256(squeeze(t).encode()).hexdigest())
            for i, t in rows}


@pytest.mark.parametrize("fan_in", [2, 8])
def test_duplicates_equal_brute_force(spark, fan_in):
    rows = list(enumerate(ODD_TEXTS * 3 + ["only once"]))
    found = exact_dedup.find_duplicates(table(spark, rows), fan_in=fan_in).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected_duplicates(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found) and len(found) == len(rows)


def test_one_row_of_each_text_stays_with_all_columns(spark):
    docs = table(spark, list(enumerate(ODD_TEXTS * 2)))
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(squeeze, (r.text for r in left.collect()))) == sorted({squeeze(t) for t in ODD_TEXTS})


def test_repeated_rows_leave_one(spark):
    docs = table(spark, [(1, "same words"), (1, "same words"), (1, "other words"), (None, "same  words"), (None, None)])
    left = exact_dedup.drop_duplicates(docs).collect()
    assert sorted((r.doc_id is None, squeeze(r.text)) for r in left) == [
        (False, "otherwords"), (True, ""), (True, "samewords")]


def test_empty_tables(spark):
    docs = table(spark, [(1, "a")]).where("doc_id > 1")
    assert exact_dedup.find_duplicates(docs).count() == 0
    assert exact_dedup.drop_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, max_bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(600)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"New{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"v{rng.randrange(900)}" for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    rows = list(enumerate(texts))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    labels = plain_components(prints, 3)
    assert found == {i: (prints[i], labels[i]) for i in prints}
    assert len(set(labels.values())) < len(labels) - 40


@pytest.mark.parametrize(("max_bits", "segments"), [(0, 2), (1, 2), (3, 2), (3, 3), (4, 4), (2, 5)])
def test_every_pair_within_the_distance_is_found(spark, max_bits, segments):
    rng = random.Random(max_bits * 7 + segments)
    values = {0}
    while len(values) < 150:
        value = rng.choice(sorted(values)) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randrange(1, 5)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    found = {frozenset((r.src, r.dst)) for r in simhash.similar_fingerprints(df, max_bits, segments).collect()}
    assert found == {frozenset(p) for p in combinations(signed, 2)
                     if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= max_bits}


def test_smallest_id_of_each_near_group_stays(spark):
    docs = table(spark, [(3, "one two three four"), (2, "ONE two three  four"), (9, "else"), (None, "else")])
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, 9, None}
