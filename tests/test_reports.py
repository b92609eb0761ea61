"""Daily reports: one query over all days equals the nightly job's form, and reruns replace a day."""

import pytest
from pyspark.sql import functions as F
from logloom.plans import adlog, charges
from logloom.session import run_dir
from logloom.tables import replace_partitions


def test_a_day_without_rows_is_emptied(spark):
    root = run_dir(spark, "days")
    rows = spark.createDataFrame([(1, "20260302"), (2, "20260302"), (3, "20260303"), (4, "20260304")], "n int, day string")
    days = [("20260302",), ("20260303",), ("20260304",)]
    replace_partitions(rows, root, ["day"], days)
    replace_partitions(rows.where("n = 3").withColumn("n", F.lit(5)), root, ["day"], days[:2])
    assert {(r.n, r.day) for r in spark.read.parquet(root).collect()} == {(5, 20260303), (4, 20260304)}


def test_nightly_events_are_located_as_one_value(spark, sf001, monkeypatch):
    """The join sees the address, the day and the whole event, however many columns an event has."""
    work = run_dir(spark, "raw-files")
    spark.read.parquet(f"{sf001}/ad_events.parquet").write.json(f"{work}/events/20260303")
    spark.read.parquet(f"{sf001}/ip_rules.parquet").write.text(f"{work}/rules")
    joined, geolocate = [], adlog.geolocate
    monkeypatch.setattr(adlog, "geolocate", lambda events, rules: joined.append(events) or geolocate(events, rules))
    adlog.nightly_reports(spark, f"{work}/events", f"{work}/rules", f"{work}/warehouse")
    assert [events.columns for events in joined] == [["event", "ip", "batch_date"]]
    detail = adlog.warehouse_table(spark, f"{work}/warehouse", "detail").drop("batch_date")
    expected = adlog.ad_detail_etl(spark, sf001)
    assert detail.count() == expected.count() and detail.select(*expected.columns).exceptAll(expected).isEmpty()


@pytest.mark.parametrize("date", [" 20260302 ", "", "2026030", "20260230", "２０２６０３０２"])
def test_only_a_whole_date_is_taken(date):
    with pytest.raises(ValueError, match="batch_date"):
        adlog.check_batch_date(date)


def test_every_created_key_is_inserted_or_rejected(spark, sf001):
    events = charges.valid_events(spark.read.parquet(f"{sf001}/change_messages.parquet"))
    created = {r[0] for r in events.where("op = 'c'").select("after.detail_sn").collect()}
    before = {r[0] for r in charges.charge_table(spark, sf001).select("detail_sn").collect()}
    after = {r[0] for r in charges.insert_new_charges(spark, sf001).select("detail_sn").collect()}
    rejected = [r[0] for r in charges.insert_charge_rejects(spark, sf001).select("detail_sn").collect()]
    assert len(rejected) == len(set(rejected)) > 0
    assert set(rejected) == created & before and after - before == created - before
