"""Approximate queries stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from logloom.plans import adlog


def test_unique_users_estimate_bound(spark, sf001):
    exact = {r["appid"]: (r["users"], r["events"]) for r in adlog.app_unique_users(spark, sf001).collect()}
    approx = {r["appid"]: (r["users_estimate"], r["events"]) for r in
              adlog.app_unique_users_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for app, (users, events) in exact.items():
        est, ev = approx[app]
        assert ev == events and abs(est - users) <= max(0.05 * users, 3)


def test_winprice_quantiles_rank_bound(spark, sf001):
    geo = adlog.geolocated_events(spark, sf001).where((F.col("iswin") == 1) & F.col("winprice").isNotNull())
    prices: dict = {}
    for r in geo.select("provincename", "winprice").collect():
        prices.setdefault(r[0], []).append(r[1])
    for row in adlog.winprice_quantiles_by_province(spark, sf001).collect():
        values = sorted(prices[row["provincename"]])
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_top_apps_cover_heavy_apps(spark, sf001):
    events = spark.read.parquet(f"{sf001}/ad_events.parquet")
    total = events.count()
    exact = {r["appid"]: r["n"] for r in events.where((F.col("requestmode") == 1) & F.col("appid").isNotNull())
             .groupBy("appid").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = adlog.top_apps_by_requests_approx(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == min(20, len(exact))
    for r in rows:
        assert abs(r["requests_estimate"] - exact[r["appid"]]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {a for a, n in exact.items() if n > twentieth + 0.002 * total}
    assert must <= {r["appid"] for r in rows}
