"""Change tables: what a batch writes, what readers see when a write is cut off, and how batches are merged."""

import json
import os

from pyspark.sql import functions as F

from logloom.session import run_dir
from logloom.sources.charges import CHARGE_COLUMNS
from logloom.streaming.charges import SCHEMA, charge_batch_handler, seeded_store
from logloom.tables import ChangeTable


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n bigint")


def total(rows):
    return rows.agg(F.sum("n").alias("n"))


def test_batches_are_merged_and_old_ones_removed(spark):
    table = ChangeTable(run_dir(spark, "merging"))
    for i in range(21):
        assert table.write(numbers(spark, 2 ** i), f"t{i}")
        table.compact(spark, "n bigint", total, fan_in=3)
        assert total(table.read(spark, "n bigint")).first().n == 2 ** (i + 1) - 1
    assert [(b.first, b.last) for b in table.batches(spark)] == [(0, 0), (1, 9), (10, 18), (19, 19), (20, 20)]
    assert not table.write(numbers(spark, 5), "t20")
    folders = [name for name in os.listdir(table.root.removeprefix("file:")) if name.startswith("batch=")]
    assert len(folders) < 12 and any(name.startswith("batch=0000000000-") for name in folders)


def test_a_write_that_was_cut_off_is_ignored_and_done_again(spark):
    table = ChangeTable(run_dir(spark, "cut-off"))
    table.write(numbers(spark, 1), "a")
    table.write(numbers(spark, 2, 3), "b")
    os.remove(f"{table.root.removeprefix('file:')}/{table.batches(spark)[-1].folder}/_SUCCESS")
    assert total(table.read(spark, "n bigint")).first().n == 1
    assert table.write(numbers(spark, 2, 3), "b")
    assert total(table.read(spark, "n bigint")).first().n == 6


def test_a_batch_of_ten_keys_writes_ten_rows(spark):
    def row(key, text):  # made-up charge rows
        return {name: text for name in CHARGE_COLUMNS} | {"detail_sn": str(key)}

    loaded = spark.createDataFrame([tuple(row(k, "old").values()) for k in range(1000)], ", ".join(f"`{c}` string" for c in CHARGE_COLUMNS))
    store = seeded_store(spark, run_dir(spark, "ten-keys"), loaded)
    events = [("t", 0, i, None, json.dumps({"after": row(i % 10, f"new{i}"), "op": "u", "source": {"commit_lsn": f"{i:04d}"}})) for i in range(40)]
    charge_batch_handler(spark, store, "checkpoint")(
        spark.createDataFrame(events, "topic string, partition int, offset bigint, msg_key string, value string"), 0)
    written = store.table.read(spark, SCHEMA, store.table.batches(spark)[1:])
    assert written.where("kind = 'state'").count() == 10 and written.count() == 11
    found = {r.detail_sn: r.dt for r in store.replica(spark).collect()}
    assert found == {str(k): "old" if k >= 10 else f"new{30 + k}" for k in range(1000)}
