"""Job-level behaviour: reruns, raw-file inputs, schema conformance, checked broadcasts."""

import json
import os

import pytest
from logloom.operators.joins import broadcast_join, conform_schema
from logloom.plans import adlog
from logloom.session import run_dir
from logloom.sources.ad_events import EVENT_COLUMNS
from logloom.sources.jdbc import delete_statement, update_statement
from logloom.tables import replace_table, upsert_table


def test_batch_date_is_checked(spark, sf001):
    for bad in ("", "   ", None, "2026-03-02", "20260230", "2026030"):
        with pytest.raises(ValueError):
            adlog.daily_ad_reports(spark, sf001, bad, run_dir(spark, "never-written"))


def test_keyed_upsert_rerun_gives_same_table(spark, sf001):
    root = run_dir(spark, "busy-cities-test")
    first = sorted(tuple(r) for r in adlog.copy_busy_cities(spark, sf001, 11, root).collect())
    second = sorted(tuple(r) for r in adlog.copy_busy_cities(spark, sf001, 11, root).collect())
    assert first == second and all(r[2] > 11 for r in first)


def test_detail_from_raw_files(spark, tmp_path):
    # Raw JSON events and a rule file made up for the test.
    event = {c: None for c in EVENT_COLUMNS}
    event.update(ip="1.0.0.5", requestmode=1, processnode=3)
    with open(tmp_path / "events.json", "w") as f:
        f.write(json.dumps(event) + "\n")
        f.write(json.dumps(dict(event, ip="9.9.9.9")) + "\n")
    with open(tmp_path / "rules.txt", "w") as f:
        f.write("1.0.0.0|1.0.0.255|16777216|16777471|亚洲|国|P|C||ISP|1|X|XX|1|2\n")
        f.write("short|line\n")
    detail, rejects = adlog.ad_log_etl(spark, str(tmp_path / "events.json"), str(tmp_path / "rules.txt"))
    assert detail.count() == 0
    rows = {r["ip"]: r["null_columns"] for r in rejects.collect()}
    assert "provincename" not in rows["1.0.0.5"] and "provincename" in rows["9.9.9.9"]


def test_conform_schema(spark):
    df = spark.createDataFrame([("1", "x", "2.5"), ("a", "y", None), ("3", None, "1")], "n string, s string, d string")
    valid, rejects = conform_schema(df, [("n", "bigint"), ("s", "string"), ("d", "double"), ("extra", "string")],
                                    not_null=["n", "s"])
    assert [tuple(r) for r in valid.collect()] == [(1, "x", 2.5, None)]
    assert sorted(r["null_columns"] for r in rejects.collect()) == [["n"], ["s"]]


def test_broadcast_join_checks_size(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    plan = broadcast_join(big, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    capped = broadcast_join(big, small, "k", max_bytes=1)
    assert capped.count() == 10


def test_jdbc_statements():
    assert update_statement("t", "s1", ["id"], ["a", "b"], "mysql") == \
        "UPDATE t t JOIN s1 s ON t.id = s.id SET t.a = s.a, t.b = s.b"
    assert update_statement("t", "s1", ["id"], ["a"], "ansi").startswith("MERGE INTO t t USING s1 s ON (t.id = s.id)")
    assert delete_statement("t", "s1", ["id"]) == "DELETE FROM t WHERE EXISTS (SELECT 1 FROM s1 s WHERE t.id = s.id)"


def test_keyed_and_replaced_tables(spark):
    root = run_dir(spark, "upserts-test")
    upsert_table(spark, root, spark.createDataFrame([(1, "a"), (3, "d")], "k int, v string"), ["k"])
    table = upsert_table(spark, root, spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in table.collect()) == [(1, "b"), (2, "c"), (3, "d")]
    name = f"bucketed_{os.getpid()}"
    replace_table(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), name, "k", 3)
    replace_table(spark, spark.createDataFrame([(3, "c")], "k int, v string"), name, "k", 3)
    assert [tuple(r) for r in spark.table(name).collect()] == [(3, "c")]
    spark.sql(f"DROP TABLE {name}")
