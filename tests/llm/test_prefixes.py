"""Tries equal plain ones over made-up conversations, with a sketch of any size and conversations cut anywhere."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from logloom.llm import prefixes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected(rows, ids=()):
    """All nodes by walking every conversation."""
    conversations = {conv: [] for conv in ids}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations, key=lambda c: (c is not None, c)):
        path = tuple(turn[2:] for turn in sorted(conversations[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append("" if conv is None else str(conv))
    children, leaves, saved = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return Counter((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path],
                    hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path, convs in members.items())


def made_up(seed, convs):
    """Conversations that share beginnings, many whole copies of one, and a long one and its copy."""
    rng, rows = random.Random(seed), []
    for conv in [None, *range(convs)]:
        words = ["same"] * 4 if conv and conv % 3 == 0 else [rng.choice(["a", "b", "é", None]) for _ in range(rng.randrange(1, 7))]
        words = [str(i) for i in range(90)] + [str(conv)] if conv in (1, 2) else words
        rows += [(conv, None if i == 0 else i, rng.choice(["user", None]) if conv == 4 else "user", word) for i, word in enumerate(words)]
    return rows


@pytest.mark.parametrize("counters", [1 << 27, 1 << 8, 1])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, counters):
    monkeypatch.setattr(prefixes, "MAX_COUNTERS", counters)
    rows, ids = made_up(counters, 200), [3, 3, 1000, 1001, None]
    table = spark.createDataFrame([(*row, "clashing") for row in rows], SCHEMA).repartition(6)
    found = prefixes.prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert Counter(map(tuple, found.collect())) == expected(rows, ids)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)], [(1, 0, "user", "x")] * 2, [(7, 0, "user", "long " * 300_000), (8, 0, "user", "")]])
def test_odd_rows(spark, rows):
    found = prefixes.prefix_trie(spark.createDataFrame([(*row, None) for row in rows], SCHEMA))
    assert Counter(map(tuple, found.collect())) == expected(rows)


def test_most_beginnings_are_proven_to_be_alone(spark):
    turns = spark.range(2000).selectExpr("id div 4 as conv_id", "id % 4 as turn", "'user' as role", "if(id % 4 = 0, 'hello', string(id)) as text")
    marked = prefixes._mark_alone(prefixes._join_parts(prefixes.ordered_turns(turns).select("conv_id", "role", "text").mapInArrow(
        prefixes._digest_turns, prefixes._ddl(prefixes._TURNS))))
    assert marked.where("depth = 1 and alone").count() == 0
    assert marked.where("depth > 1 and alone").count() > 1400
