"""Shards hold every row once, are alike in bytes, tokens and rows, and keep small groups of equal texts together."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from logloom.llm import sharding

SCHEMA = "doc_id bigint, text string, shard string, extra int"


def check(rows, found, shards):
    """All rows once, numbered without gaps in each shard."""
    assert Counter((r.doc_id, r.text, r.extra) for r in found) == Counter((i, t, e) for i, t, _, e in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))


def test_shards_are_balanced_though_a_third_of_the_rows_are_copies(spark):
    rng = random.Random(0)
    rows = [(i, "same text " * 5 if i % 3 == 0 else "word, " * rng.randrange(1, 60) + str(i // 2), "old", i) for i in range(6000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(7), shards=8, bundles=64).collect()
    check(rows, found, 8)
    sizes = np.zeros((8, 2))
    for r in found:
        sizes[r.shard] += len(r.text) + sharding.ROW_BYTES, 1
    assert (abs(sizes / sizes.mean(axis=0) - 1) < 0.02).all()
    shards = defaultdict(set)
    for r in found:
        shards[r.text].add(r.shard)
    assert len(shards.pop("same text " * 5)) == 8 and max(map(len, shards.values())) == 1


def test_cells_number_rows_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "WINDOW_ROWS", 10)
    rows = [(i, str(i), None, 0) for i in range(500)]
    check(rows, sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), shards=3).collect(), 3)


def test_placing_follows_the_highest_dot_product():
    rng = np.random.default_rng(1)
    shares = rng.random((200, 3)) ** 3
    shares /= shares.sum(axis=0)
    left, expected = [[1 / 5] * 3 for _ in range(5)], {}
    for item in sorted(range(200), key=lambda i: -sum(shares[i] * sharding.WEIGHTS)):
        dots = [sum(a * b * w for a, b, w in zip(capacity, shares[item], sharding.WEIGHTS)) for capacity in left]
        expected[item] = dots.index(max(dots))
        left[expected[item]] = [a - b for a, b in zip(left[expected[item]], shares[item])]
    assert list(sharding.place_items(shares, 5)) == [expected[i] for i in range(200)]


@pytest.mark.parametrize("rows", [
    [], [(None, None, None, 1)], [(None, None, "x", 1), (None, "", "x", 1), (1, "a", None, None), (1, "a", None, None), (1, "b", "y", 2)],
    [(1, "long " * 400_000, None, 0), (2, "short", None, 0)]])
def test_odd_rows(spark, rows):
    result = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), shards=4)
    assert result.columns == ["doc_id", "text", "extra", "shard", "slot"]
    check(rows, result.collect(), 4)
