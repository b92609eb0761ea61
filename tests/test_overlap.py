"""The most similar sets equal those of comparing all sets, with any items treated as busy."""

import random

import pytest

from logloom.operators.overlap import most_similar_sets


@pytest.mark.parametrize("busy", [0, 4, 15, 1000])
def test_most_similar_sets(spark, busy):
    rng = random.Random(7)
    sets = {f"s{i:02d}": {rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(1, 7))} | set("XY"[:i % 3]) for i in range(60)}
    sets |= {"alone": {"nobody else"}, "": {"X"}}
    rows = [(name, item) for name, items in sets.items() for item in items] * 2
    found = {}
    for r in most_similar_sets(spark.createDataFrame(rows, "name string, item string"), 5, busy).collect():
        found.setdefault(r.name, {})[r.rank] = (r.other, r.shared, r.similarity)
    for name, items in sets.items():
        others = [(-len(items & more) / len(items | more), other, len(items & more)) for other, more in sets.items() if other != name and items & more]
        assert found.get(name, {}) == {i + 1: (other, shared, -s) for i, (s, other, shared) in enumerate(sorted(others)[:5])}
