"""Charge CSV load and change events on small rows built here (values made up for the tests)."""

import csv
import io
import json

from pyspark.sql import functions as F

from logloom.plans.charges import apply_changes, change_effects, classify_changes, classify_csv, valid_events, ward_totals
from logloom.plans.backfill import cyclic_lookup
from logloom.session import run_dir
from logloom.sources.charges import CHARGE_COLUMNS
from logloom.streaming.charges import charge_batch_handler, seeded_store

N = len(CHARGE_COLUMNS)
KEY_AT = CHARGE_COLUMNS.index("detail_sn")


def record(key, fill="v"):
    fields = [f"{fill}{i}" for i in range(N)]
    fields[KEY_AT] = key
    return fields


def csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf).writerow(fields)
    return buf.getvalue().rstrip("\r\n")


def test_csv_load_and_rejects(spark):
    ok = record("1")
    quoted = record("2")
    quoted[5] = "a, b"
    empty = record("3")
    empty[7] = ""
    dup_a, dup_b = record("4", "x"), record("4", "y")
    lines = [csv_line(ok), csv_line(ok), csv_line(quoted), csv_line(empty), csv_line(dup_a), csv_line(dup_b),
             csv_line(record("5")[:-1]), "   ", ""]
    loaded, rejects = classify_csv(spark.createDataFrame([(l,) for l in lines], "line string"))
    got = {r["detail_sn"]: r for r in loaded.collect()}
    assert sorted(got) == ["1", "2", "3"]
    assert got["2"][CHARGE_COLUMNS[5]] == "a, b" and got["3"][CHARGE_COLUMNS[7]] is None
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons == ["duplicate_key", "duplicate_key", "field_count"]


def image(key, tag):
    return None if key is None else dict(zip(CHARGE_COLUMNS, record(key, tag)))


def envelope(op, before=None, after=None, lsn=1, ts=0):
    row = image
    return json.dumps({"before": row(*before) if before else None, "after": row(*after) if after else None,
                       "source": {"change_lsn": f"{lsn:08d}", "commit_lsn": f"{lsn:08d}", "ts_ms": ts},
                       "op": op, "ts_ms": ts})


def change_frame(spark, values):
    rows = [("t", 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_key string, value string")


def test_change_rejects_and_last_event_wins(spark):
    values = [
        envelope("c", after=("10", "a"), lsn=1),
        envelope("u", before=("10", "a"), after=("10", "b"), lsn=3),
        envelope("u", before=("10", "x"), after=("10", "late"), lsn=2),   # delivered late: older lsn
        envelope("d", before=("11", "a"), lsn=4),
        envelope("u", before=("12", "a"), after=("13", "a"), lsn=5),      # key change
        envelope("m", after=("14", "a"), lsn=6),
        '{"before": null, "after": {"detail_sn"',
        envelope("c", after=(None, "a"), lsn=7),
        None,
    ]
    msgs = change_frame(spark, values)
    reasons = {r["offset"]: r["reason"] for r in classify_changes(msgs).collect()}
    assert (reasons[5], reasons[6], reasons[7]) == ("unknown_op", "bad_json", "no_key")
    target = spark.createDataFrame([tuple(record(k, "t")) for k in ("11", "12", "99")],
                                   ", ".join(f"`{c}` string" for c in CHARGE_COLUMNS))
    out = {r["detail_sn"]: r[CHARGE_COLUMNS[0]] for r in
           apply_changes(target, change_effects(valid_events(msgs))).collect()}
    assert out == {"10": "b0", "13": "a0", "99": "t0"}


def test_stream_merge_equals_batch_for_any_split(spark):
    values = [envelope("c", after=(str(k % 5), f"s{k}"), lsn=k) for k in range(1, 12)]
    values += [envelope("d", before=("2", "z"), lsn=20), envelope("c", after=("2", "back"), lsn=15)]
    msgs = change_frame(spark, values)
    target = spark.createDataFrame([tuple(record(k, "t")) for k in ("0", "7")],
                                   ", ".join(f"`{c}` string" for c in CHARGE_COLUMNS))
    batch = sorted(tuple(r) for r in apply_changes(target, change_effects(valid_events(msgs))).collect())
    for split in (1, 3, 13):
        store = seeded_store(spark, run_dir(spark, "replica"), target, totals=True)
        handle = charge_batch_handler(spark, store, "checkpoint")
        for lo in range(0, len(values), split):
            handle(msgs.where((F.col("offset") >= lo) & (F.col("offset") < lo + split)), lo)
        assert sorted(tuple(r) for r in store.replica(spark).collect()) == batch
        assert sorted(map(tuple, store.totals(spark).collect())) == sorted(map(tuple, ward_totals(store.replica(spark)).collect()))


def test_cyclic_lookup_positions(spark):
    source = spark.createDataFrame([(10, "p0"), (20, "p1"), (30, None), (40, "p3")], "note_id bigint, c string")
    target = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7, 8, 0, -3]], "id bigint")
    got = {r["id"]: r["c"] for r in cyclic_lookup(target, source, "id", "note_id", "c").collect()}
    # four source rows, ids 1 to 8 pick positions 0, 1, 2, 0, 0, 1, 2, 0; position 2 holds NULL
    assert [got[i] for i in range(1, 9)] == ["p0", "p1", None, "p0", "p0", "p1", None, "p0"]
    assert got[0] == "p0" and got[-3] == "p0"


def test_long_quoted_fields_load(spark):
    fields = record("k1")
    fields[0] = 'a,"' * 300_000
    loaded, rejects = classify_csv(spark.createDataFrame([(csv_line(fields),)], "line string"))
    assert loaded.first()["patient_id"] == fields[0] and rejects.count() == 0


def test_change_values_stay_as_written_and_only_whole_objects_count(spark):
    after = ('{"detail_sn": 12345678901234567890.12, "charge_price": 12.50, "charge_fee":1e3, "flag": -0.0, '
             '"dt": "a \\"b\\": 5, \\\\", "ward_sn": "7\\": 8", "serial": null}')
    good = '{"before": null, "after": ' + after + ', "source": {"ts_ms": 5}, "op": "c", "ts_ms": 1}'
    frame = change_frame(spark, [good, good + " x", good + "}", good + "," + good, "5", '"text"', "[]", "", "{"])
    rows = classify_changes(frame).collect()
    assert sorted(r.reason or "" for r in rows) == [""] + ["bad_json"] * 8
    row = next(r for r in rows if r.reason is None).after
    assert (row.detail_sn, row.charge_price, row.charge_fee, row.flag, row.serial) == (
        "12345678901234567890.12", "12.50", "1e3", "-0.0", None)
    assert (row.dt, row.ward_sn) == ('a "b": 5, \\', '7": 8')
