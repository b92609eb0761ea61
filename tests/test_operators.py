"""Operators against brute-force versions on small rows built here."""

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.operators import components
from logloom.operators.aggregates import (count_by_key, distinct_values, first_rows, salted_aggregate,
                                          top_n_per_group, word_count)
from logloom.operators.components import connected_components, linked_items
from logloom.operators.keyed import delete_rows, insert_rows, latest_per_key, update_rows, upsert_rows
from logloom.operators.numbering import with_position
from logloom.operators.range_join import BlockPlan, range_anti_join, range_join

ranges_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-5, 300_000)), st.one_of(st.none(), st.integers(-5, 300_000))),
    min_size=0, max_size=12)
points_strategy = st.lists(st.one_of(st.none(), st.integers(-10, 310_000)), min_size=0, max_size=20)


def brute_join(points, ranges, left):
    out = []
    for i, p in enumerate(points):
        hits = [(j, lo, hi) for j, (lo, hi) in enumerate(ranges)
                if p is not None and lo is not None and hi is not None and lo <= p <= hi]
        if hits:
            out.extend((i, p, j) for j, _, _ in hits)
        elif left:
            out.append((i, p, None))
    return sorted(out, key=str)


@settings(max_examples=25, deadline=None)
@given(points=points_strategy, ranges=ranges_strategy)
def test_range_join_equals_theta_join(spark, points, ranges):
    pts = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "pid int, p bigint")
    rng = spark.createDataFrame([(j, lo, hi) for j, (lo, hi) in enumerate(ranges)], "rid int, lo bigint, hi bigint")
    for how, left in (("left", True), ("inner", False)):
        for plan in (None, BlockPlan(2, 10_000_000)):
            got = range_join(pts, rng, "p", "lo", "hi", how=how, plan=plan).select("pid", "p", "rid").collect()
            assert sorted((tuple(r) for r in got), key=str) == brute_join(points, ranges, left)
    anti = sorted(r[0] for r in range_anti_join(pts, rng, "p", "lo", "hi").select("pid").collect())
    assert anti == sorted(i for i, _, j in brute_join(points, ranges, True) if j is None)


def test_range_join_plan_has_no_nested_loop(spark):
    pts = spark.range(100).select(F.col("id").alias("p"))
    rng = spark.createDataFrame([(0, 10), (5, 70000)], "lo bigint, hi bigint")
    plan = range_join(pts, rng, "p", "lo", "hi")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastHashJoin" in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b", None, ""]),
                          st.one_of(st.none(), st.integers(0, 50).map(float))), max_size=40),
       st.integers(1, 7))
def test_salted_equals_plain(spark, rows, salts):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["events"], r["total"]) for r in salted_aggregate(df, "k", "v", salts).collect()}
    plain = {r["k"]: (r["events"], r["total"]) for r in
             df.groupBy("k").agg(F.count(F.lit(1)).alias("events"), F.sum("v").alias("total")).collect()}
    assert got == plain
    counts = {r["k"]: r["cnt"] for r in count_by_key(df, "k").collect()}
    assert {k: v[0] for k, v in got.items()} == counts


def test_word_count_jvm_rules(spark):
    df = spark.createDataFrame([("Game,game, travel,,",), ("",), (",,,",), ("a,,b",), (None,)], "kw string")
    got = {r["word"]: r["cnt"] for r in word_count(df, "kw").collect()}
    assert got == {"Game": 1, "game": 1, " travel": 1, "": 2, "a": 1, "b": 1}


def test_distinct_values_upper_without_placeholder(spark):
    df = spark.createDataFrame([("beta ",), ("BETA",), ("为空",), (None,), ("",), ("straße",), ("Beta ",)], "v string")
    got = sorted(r[0] for r in distinct_values(df, "v").collect())
    assert got == sorted(["BETA ", "BETA", "", "STRASSE"])


def test_top_n_and_first_rows(spark):
    df = spark.createDataFrame([("p", "x", 5), ("p", "y", 5), ("p", None, 5), ("p", "z", 1), ("q", "w", 2)],
                               "g string, c string, n bigint")
    top = top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("c").asc_nulls_last()], 2)
    assert sorted((r["g"], r["rank"], r["c"]) for r in top.collect()) == [("p", 1, "x"), ("p", 2, "y"), ("q", 1, "w")]
    first = first_rows(df, 2, [F.col("c").asc_nulls_last()]).collect()
    assert [(r["rank"], r["c"]) for r in first] == [(1, "w"), (2, "x")]


def test_keyed_changes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    once = spark.createDataFrame([(2, "B"), (4, "D")], "k int, v string")
    assert {r["k"]: r["v"] for r in upsert_rows(target, once, ["k"]).collect()} == {1: "a", 2: "B", 3: "c", 4: "D"}
    stored = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, 5, "c")], "k int, at int, v string")
    batch = spark.createDataFrame([(1, 4, "older"), (2, 6, "newer"), (3, 5, "as old"), (4, 1, "D"), (4, 2, "E")],
                                  "k int, at int, v string")
    up = {r["k"]: r["v"] for r in upsert_rows(stored, batch, ["k"], ["at"]).collect()}
    assert up == {1: "a", 2: "newer", 3: "as old", 4: "E"}
    table, rejects = insert_rows(target, spark.createDataFrame([(3, "x"), (5, "e")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in table.collect()) == [(1, "a"), (2, "b"), (3, "c"), (5, "e")]
    assert [tuple(r) for r in rejects.collect()] == [(3, "x")]
    upd = update_rows(target, spark.createDataFrame([(1, None), (9, "z")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in upd.collect()) == [(1, None), (2, "b"), (3, "c")]
    gone = delete_rows(target, spark.createDataFrame([(2,), (7,)], "k int"), ["k"])
    assert sorted(tuple(r) for r in gone.collect()) == [(1, "a"), (3, "c")]
    latest = latest_per_key(spark.createDataFrame([(2, "B"), (4, "D"), (4, "E")], "k int, v string"), ["k"], ["v"])
    assert sorted(tuple(r) for r in latest.collect()) == [(2, "B"), (4, "E")]


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_equal_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]  # a long chain
    all_nodes = set(nodes) | {x for e in edges for x in e}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in
           connected_components(df, spark.createDataFrame([(n,) for n in all_nodes], "node string")).collect()}
    assert got == union_find(edges, all_nodes)


def test_linked_items_rewire_only_numbers_of_sets_that_share_items(spark, monkeypatch):
    rng = random.Random(5)
    sets = [[f"alone{i:03d}", f"own{i:03d}"] for i in range(60)]
    sets += [[f"alone{i:03d}", *rng.sample([f"shared{k:02d}" for k in range(40)], 2)] for i in range(60, 90)]
    sets += [["busy", f"guest{i:02d}"] for i in range(20)] + [["own001"], ["own001", "alone001"]]
    rewired = []

    def seen(edges, *args, **options):
        rewired.append(edges.where("src != dst"))
        return connected_components(edges, *args, **options)

    monkeypatch.setattr(components, "connected_components", seen)
    df = spark.createDataFrame([(s,) for s in sets], "items array<string>").repartition(5)
    expected = union_find([(s[0], x) for s in sets for x in s], {x for s in sets for x in s})
    for hub_edges in (3, 500_000):
        got = linked_items(df, hub_edges=hub_edges).collect()
        assert len(got) == len(expected)
        assert {r["node"]: r["component"] for r in got} == expected
        assert {kind for _, kind in rewired[-1].dtypes} == {"bigint"}
        assert rewired[-1].count() == sum(map(len, sets)) - len(expected)


def test_positions_are_dense_and_ordered(spark):
    ids = random.Random(3).sample(range(-500, 5000), 700)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = sorted((r["pos"], r["id"]) for r in with_position(df, ["id"], partitions=5).collect())
    assert got == list(enumerate(sorted(ids)))
