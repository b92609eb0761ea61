"""Hypothesis properties: sessions, JVM-style splitting, CSV fields and log times against
plain-Python models."""

import csv
import datetime
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.functions.text import split_jvm
from logloom.functions.times import MONTHS, bracket_time_text
from logloom.operators.keyed import upsert_rows
from logloom.plans.weblog import sessionize
from logloom.sources.charges import parse_csv_lines


def java_split(text: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty tokens removed, "" gives [""]."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="ab,", max_size=8), min_size=1, max_size=15))
def test_split_matches_java(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["s"] for r in df.select("i", split_jvm(F.col("t"), ",").alias("s")).collect()}
    assert got == {i: java_split(t, ",") for i, t in enumerate(texts)}


def brute_sessions(visits, gap):
    out = []
    for ip in sorted({v[0] for v in visits}):
        rows = sorted((v[2], v[1]) for v in visits if v[0] == ip)
        groups, prev = [], None
        for ts, url in rows:
            cur = datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
            if prev is None or (cur - prev).total_seconds() > gap:
                groups.append([])
            groups[-1].append((ts, url))
            prev = cur
        out += [(ip, g[0][0], g[-1][0], len(g), len({u for _, u in g})) for g in groups]
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 4 * 3600),
                          st.sampled_from(["/x", "/y", "/z"])), min_size=1, max_size=60))
def test_sessions_match_brute_force(spark, events):
    start = datetime.datetime(2026, 3, 2, 0, 0, 0)
    visits = [(ip, url, (start + datetime.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"))
              for ip, s, url in events]
    df = spark.createDataFrame(visits, "ip string, url string, time string")
    assert sorted(tuple(r) for r in sessionize(df).collect()) == brute_sessions(visits, 1800)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"x', max_size=6), min_size=1, max_size=6), min_size=1, max_size=12))
def test_csv_fields_match_python_csv(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf).writerow(rec)
        lines.append(buf.getvalue().rstrip("\r\n"))
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r["line"]: r["fields"] for r in parse_csv_lines(df).collect()}
    for line in lines:
        if not line.strip():
            assert line not in got
            continue
        expected = [None if v == "" else v for v in next(csv.reader(io.StringIO(line)))]
        assert got[line] == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 31), st.integers(1, 12), st.integers(1990, 2030), st.integers(0, 23),
                          st.integers(0, 59), st.integers(0, 59), st.integers(-12, 14)), min_size=1, max_size=20))
def test_bracket_time_matches_datetime(spark, parts):
    texts, expected = [], []
    for d, mo, y, h, mi, s, off in parts:
        text = f"[{d:02d}/{MONTHS[(mo - 1) * 3:mo * 3]}/{y}:{h:02d}:{mi:02d}:{s:02d} {'+' if off >= 0 else '-'}{abs(off):02d}00]"
        texts.append(text)
        try:
            wall = datetime.datetime(y, mo, d, h, mi, s)
        except ValueError:
            expected.append(None)
            continue
        at8 = wall - datetime.timedelta(hours=off) + datetime.timedelta(hours=8)
        expected.append(at8.strftime("%Y-%m-%d %H:%M:%S"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", bracket_time_text(F.col("t")).alias("v")).collect()}
    assert [got[i] for i in range(len(texts))] == expected


FUNNEL_FIELDS = ("requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
                 "adplatformproviderid", "adorderid")


def funnel_model(rows):
    def eq(v, x):
        return v is not None and v == x

    def ge(v, x):
        return v is not None and v >= x

    out = {}
    for g, mode, node, eff, bill, bid, win, prov, order, price, pay in rows:
        m = out.setdefault(g, {k: 0 for k in ("origin_request", "valid_request", "ad_request", "bid_cnt",
                                                "bid_success_cnt", "ad_display_cnt", "ad_click_cnt",
                                                "medium_display_cnt", "medium_click_cnt")} | {"c": 0.0, "p": 0.0})
        billed = eq(eff, 1) and eq(bill, 1)
        auction = billed and ge(prov, 100000)
        m["origin_request"] += eq(mode, 1) and ge(node, 1)
        m["valid_request"] += eq(mode, 1) and ge(node, 2)
        m["ad_request"] += eq(mode, 1) and eq(node, 3)
        m["bid_cnt"] += auction and eq(bid, 1) and order is not None and order != 0
        m["bid_success_cnt"] += auction and eq(win, 1)
        m["ad_display_cnt"] += eq(mode, 2) and eq(eff, 1)
        m["ad_click_cnt"] += eq(mode, 3) and eq(node, 1)
        m["medium_display_cnt"] += eq(mode, 2) and billed
        m["medium_click_cnt"] += eq(mode, 3) and billed
        if auction and eq(win, 1) and ge(order, 20001):
            m["c"] += price or 0.0
            m["p"] += pay or 0.0
    return out


small = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 100)), max_size=10, unique_by=lambda t: t[0]),
       st.lists(st.tuples(st.integers(0, 9), st.integers(0, 100)), max_size=15))
def test_upsert_matches_dict_model(spark, target, rows):
    t = spark.createDataFrame(target, "k int, v int")
    r = spark.createDataFrame(rows, "k int, v int")
    latest = dict(target)
    for k, v in rows:
        latest[k] = max(v, latest.get(k, v))
    got = {row["k"]: row["v"] for row in upsert_rows(t, r, ["k"], ["v"]).collect()}
    assert got == latest
    last = dict(rows)
    once = spark.createDataFrame(list(last.items()), "k int, v int")
    assert {row["k"]: row["v"] for row in upsert_rows(t, once, ["k"]).collect()} == dict(target) | last
