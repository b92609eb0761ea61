"""Region tree, bidder-province lookup and identity clusters against plain-Python versions over the
same tables."""

import json
from collections import Counter

import duckdb

from logloom.plans import adlog


def walk(doc_id, body):
    try:
        tree = json.loads(body)
    except (json.JSONDecodeError, TypeError):
        return []
    if not isinstance(tree, dict):
        return []
    rows = []

    def visit(node, parent):
        if not isinstance(node, dict):
            return
        code = node.get("citycode")
        if isinstance(code, list):
            code = code[0] if code else None
        rows.append((doc_id, node.get("adcode"), node.get("name"), node.get("level"), code,
                     node.get("center"), parent))
        for child in node.get("districts") or []:
            visit(child, node.get("adcode"))

    for top in tree.get("districts") or []:
        visit(top, None)
    return rows


def expected_nodes(base):
    docs = duckdb.sql(f"SELECT doc_id, body FROM '{base}/region_docs.parquet'").fetchall()
    return [row for doc_id, body in docs for row in walk(doc_id, body)]


def test_rtb_province_events_equals_python(spark, sf001):
    provinces = [(r[2], r[1]) for r in expected_nodes(sf001) if r[3] == "province"]
    counts = duckdb.sql(f"""SELECT rtbprovince, count(*) FROM '{sf001}/ad_events.parquet'
                            WHERE rtbprovince IS NOT NULL AND rtbprovince != '' GROUP BY 1""").fetchall()
    expected = Counter()
    for name, n in counts:
        codes = [code for pname, code in provinces if pname == name]
        for code in codes or [None]:
            expected[(name, code)] += n
    got = {(r["rtbprovince"], r["adcode"]): r["events"] for r in adlog.rtb_province_events(spark, sf001).collect()}
    assert got == dict(expected)


def test_identity_clusters_equal_union_find_on_events(spark, sf001):
    cols = adlog.IDENTITY_COLUMNS
    rows = duckdb.sql(f"SELECT {', '.join(cols)} FROM '{sf001}/ad_events.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in rows:
        ids = [f"{c}:{v}" for c, v in zip(cols, row) if v is not None and v != ""]
        for i in ids:
            parent.setdefault(i, i)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {f"{r['id_type']}:{r['id_value']}": r["cluster"] for r in adlog.device_identity_clusters(spark, sf001).collect()}
    assert got == expected
