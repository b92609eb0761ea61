"""Streaming jobs end where the batch jobs do, whatever the micro-batching, and replays add nothing."""

import pytest
from pyspark.sql import functions as F

from logloom.plans import adlog, charges, weblog
from logloom.session import run_dir
from logloom.sources.tables import stream_path
from logloom.streaming import access, reports
from logloom.streaming import charges as charge_stream
from logloom.streaming.common import MESSAGE_SCHEMA


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def split_topic(spark, base, table, pieces):
    """The topic as ``pieces`` arrival files cut by offset, in a folder of its own."""
    folder = run_dir(spark, f"{table}-arrivals")
    spark.read.parquet(f"{base}/{table}.parquet").repartitionByRange(pieces, "offset").write.parquet(folder)
    return folder


def test_access_stream_in_batches_equals_batch(spark, sf001):
    folder = split_topic(spark, sf001, "access_messages", 3)
    store = access.run_access_stream(spark, folder, lambda: adlog.load_rules(spark, sf001),
                                     run_dir(spark, "access-test"), max_files_per_trigger=1)
    assert same_rows(store.records(spark), weblog.access_geo_records(spark, sf001))
    assert same_rows(store.rejects(spark), weblog.access_line_rejects(spark, sf001))
    assert store.batch_counts(spark).count() == 3
    msgs = spark.read.parquet(f"{sf001}/access_messages.parquet")
    expected = msgs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    assert same_rows(store.ledger(spark).drop("groupid", "messages"), expected.select("topic", "partition", "next_offset"))
    windows = weblog.access_window_counts(weblog.access_geo_records(spark, sf001))
    assert same_rows(store.window_counts(spark), windows)


def test_replayed_batch_adds_nothing(spark, sf001):
    root = run_dir(spark, "replay-test")
    store = access.AccessStreamStore(root)
    handler = access.access_batch_handler(spark, store, f"{root}/cp", lambda: adlog.load_rules(spark, sf001))
    batch = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/access_messages.parquet")
    handler(batch, 0)
    first = store.records(spark).count()
    handler(batch, 0)   # the same batch delivered again after a failure
    handler(batch, 1)   # the same messages again as a later batch (replays)
    assert store.records(spark).count() == first
    assert store.rejects(spark).count() == weblog.access_line_rejects(spark, sf001).count()


def test_change_stream_in_batches_equals_batch(spark, sf001):
    folder = split_topic(spark, sf001, "change_messages", 3)
    store = charge_stream.run_charge_stream(spark, folder, charges.charge_table(spark, sf001),
                                            run_dir(spark, "charges-test"), max_files_per_trigger=1)
    assert same_rows(store.replica(spark), charges.replicate_charge_changes(spark, sf001))
    assert same_rows(store.totals(spark), charges.ward_daily_charges(spark, sf001))
    assert same_rows(store.rejects(spark), charges.charge_change_rejects(spark, sf001))


def test_area_report_stream_equals_batch(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/ad_events.parquet").schema
    got = reports.run_area_report_stream(spark, stream_path(sf001, "ad_events"), schema,
                                         adlog.load_rules(spark, sf001), run_dir(spark, "area-test"))
    assert same_rows(got, adlog.area_report(spark, sf001))


def test_a_stop_after_any_write_loses_and_repeats_nothing(spark, sf001, monkeypatch):
    """The first batch fails after its nth write; the stream then goes on with its old or a new checkpoint."""
    folder = split_topic(spark, sf001, "access_messages", 2)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/access_messages.parquet")
    expected = messages.select("topic", "partition", "offset").distinct().groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count("*").alias("messages"))
    rules = adlog.load_rules(spark, sf001).cache()
    whole = weblog.access_geo_records(spark, sf001).count()

    class Stop(Exception):
        pass

    parts = ["positions", "records", "rejects", "batch_counts", "window_counts", "ledger", "marker"]
    path, mark = access.AccessStreamStore.path, access.AccessStreamStore.mark
    for stop, name in enumerate(parts):
        root = run_dir(spark, f"stop-{name}")
        store = access.AccessStreamStore(root)
        handler = access.access_batch_handler(spark, store, f"{root}/checkpoint", lambda: rules)
        half = messages.where(F.col("offset") % 2 == 0)

        def path_or_stop(self, part, following=parts[min(stop + 1, 5)]):
            if part.startswith(f"{following}/batch="):
                raise Stop
            return path(self, part)

        def mark_or_stop(self, session, tag, marked=name == "marker"):
            if marked:
                mark(self, session, tag)
            raise Stop

        with monkeypatch.context() as patch:
            if name in ("ledger", "marker"):
                patch.setattr(access.AccessStreamStore, "mark", mark_or_stop)
            else:
                patch.setattr(access.AccessStreamStore, "path", path_or_stop)
            with pytest.raises(Stop):
                handler(half, 0)
        if stop % 2:
            handler(half, 0)  # the old checkpoint delivers the batch again
        access.run_access_stream(spark, folder, lambda: rules, root, f"{root}/new-checkpoint")
        handler(messages, 1)  # all messages again, out of order with what the ledger holds
        assert same_rows(store.ledger(spark).drop("groupid"), expected), name
        assert store.records(spark).count() == whole, name


def test_streams_take_in_what_arrives_until_they_are_stopped(spark, sf001):
    rules = adlog.load_rules(spark, sf001)
    access_in, change_in, event_in = (run_dir(spark, name) for name in ("access-in", "changes-in", "events-in"))
    tables = {access_in: "access_messages", change_in: "change_messages", event_in: "ad_events"}

    def arrive(odd):
        for folder, table in tables.items():
            rows = spark.read.parquet(f"{sf001}/{table}.parquet")
            part = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == odd
            rows.where(part).coalesce(1).write.mode("append").parquet(folder)

    arrive(0)
    access_store, first = access.start_access_stream(spark, access_in, lambda: rules, run_dir(spark, "live-access"), interval="1 second")
    charge_store, second = charge_stream.start_charge_stream(
        spark, change_in, charges.charge_table(spark, sf001), run_dir(spark, "live-charges"), interval="1 second")
    area = run_dir(spark, "live-area")
    third = reports.start_area_report_stream(spark, event_in, spark.read.parquet(event_in).schema, rules, area, interval="1 second")
    queries = [first, second, third]
    try:
        for query in queries:
            query.processAllAvailable()
        arrive(1)
        for query in queries:
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in queries:
            query.stop()
    assert same_rows(access_store.records(spark), weblog.access_geo_records(spark, sf001))
    assert same_rows(charge_store.replica(spark), charges.replicate_charge_changes(spark, sf001))
    assert same_rows(reports.current_area_report(spark, area), adlog.area_report(spark, sf001))


def test_replica_is_the_same_for_any_number_of_batches(spark, sf001):
    expected = charges.replicate_charge_changes(spark, sf001)
    assert same_rows(charge_stream.charge_replica_by_batches(spark, sf001, batches=4), expected)
    with pytest.raises(ValueError, match="batches"):
        charge_stream.charge_replica_by_batches(spark, sf001, batches=0)
