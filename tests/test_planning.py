"""Reach, forecasts and merged ranges against plain versions."""

import datetime
import random
from collections import Counter, defaultdict

import duckdb

from logloom.operators.range_join import merge_ranges
from logloom.plans import adlog


def test_reach_equals_union_find(spark, sf001):
    columns = ", ".join(adlog.IDENTITY_COLUMNS)
    rows = duckdb.sql(f"SELECT advertisersid, requestmode = 2 AND iseffective = 1, {columns} FROM '{sf001}/ad_events.parquet'").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    events = [(advertiser, shown, [(i, v) for i, v in enumerate(ids) if v]) for advertiser, shown, *ids in rows]
    for _, _, ids in events:
        for other in ids:
            parent[find(other)] = find(ids[0])
    reached = defaultdict(Counter)
    for advertiser, shown, ids in events:
        if shown:
            reached[advertiser][find(ids[0]) if ids else None] += 1
    expected = {a: (sum(c.values()), c.pop(None, 0), len(c), max(c.values(), default=0)) for a, c in reached.items()}
    assert {r.advertisersid: tuple(r)[1:] for r in adlog.advertiser_reach(spark, sf001).collect()} == expected


def test_merged_ranges_hold_the_same_numbers_once(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), lo := rng.randrange(300), lo + rng.randrange(-3, 20)) for _ in range(60)]
    expected, found = defaultdict(set), defaultdict(list)
    for key, lo, hi in rows:
        expected[key].update(range(lo, hi + 1))
    for r in merge_ranges(spark.createDataFrame(rows, "k string, lo bigint, hi bigint"), ["k"], "lo", "hi").collect():
        found[r.k] += range(r.lo, r.hi + 1)
    assert all(sorted(numbers) == sorted(expected[k]) for k, numbers in found.items()) and len(found) == 3


def test_forecast_beats_repeating_the_last_day_and_ignores_the_day_itself(spark):
    # Made-up counts with a daily pattern and noise.
    rng, first = random.Random(1), datetime.date(2026, 3, 2)
    counts = {(p, first + datetime.timedelta(d), h): sum(rng.random() < (0.2 + 0.1 * (h > 12)) for _ in range(10 * size))
              for size, p in enumerate(["x", "y", None], 1) for d in range(6) for h in range(24)}
    last = first + datetime.timedelta(5)

    def forecast(numbers, day):
        rows = [(*key, n) for key, n in numbers.items() if n]
        table = spark.createDataFrame(rows, "p string, date date, hour int, n bigint")
        return {(r.p, r.hour): r.forecast for r in adlog.seasonal_forecast(table, "p", day).collect()}

    found = forecast(counts, last)
    assert len(found) == 3 * 24 and min(found.values()) >= 0
    error = sum((found[p, h] - counts[p, last, h]) ** 2 for p, h in found)
    assert error < sum((counts[p, last - datetime.timedelta(1), h] - counts[p, last, h]) ** 2 for p, h in found)
    changed = forecast({key: 7 * n if key[1] == last else n for key, n in counts.items()}, last)
    assert all(abs(changed[key] - value) < 1e-9 for key, value in found.items())
    assert set(forecast(counts, first).values()) == {0.0}


def test_forecast_of_the_events(spark, sf001):
    rows = adlog.hourly_request_forecast(spark, sf001).collect()
    before = {(r.provincename, r.hour): r.requests for r in adlog.hourly_request_forecast(spark, sf001, "2026-03-07").collect()}
    assert sum((r.forecast - r.requests) ** 2 for r in rows) <= sum((before.get((r.provincename, r.hour), 0) - r.requests) ** 2 for r in rows)
    assert all(r.requests is None for r in adlog.hourly_request_forecast(spark, sf001, "2027-01-01").collect())
