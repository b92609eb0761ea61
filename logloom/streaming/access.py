"""The access-log stream: parse, geolocate and append visit records, with quarantine, an offset
ledger, per-batch message counts and incrementally updated 10-minute window counts.

Each micro-batch writes all of its parts to folders of its own, ``{part}/batch=<tag>/`` under ``root``,
and then one marker in ``_batches``. The marker makes the rows, the counts and the next offsets visible
together, so a stop at any moment leaves either all of a batch or nothing. Markers are numbered; the
newest one's ``ledger`` part holds the next offsets so far, and window counts are the sums of all batches'.

A message whose (topic, partition, offset) an earlier batch took in (a replay) adds nothing; the check is
an anti-join against the stored positions at or above the batch's smallest offset.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.aggregates import one_per_key
from logloom.plans.adlog import load_rules
from logloom.plans.charges import offset_ledger
from logloom.plans.weblog import (GEO_RECORD_COLUMNS, POSITION, access_rejects, access_records,
                                  access_window_counts, geolocate_records)
from logloom.session import run_dir
from logloom.sources.tables import stream_path
from logloom.streaming.common import DEFAULT_INTERVAL, batch_tag, finish, message_stream, start
from logloom.tables import _fs, path_exists

LEDGER_SCHEMA = "topic string, groupid string, partition int, next_offset bigint, messages bigint"
POSITION_SCHEMA = "topic string, partition int, offset bigint"
WINDOW_SCHEMA = "window_start string, province string, hits bigint"
RECORD_SCHEMA = ("topic string, partition int, offset bigint, url string, traffic string, "
                 "referer string, ip string, time string, day string, ip_long bigint, "
                 "start_ip bigint, end_ip bigint, province string, city string, isp string")
REJECT_SCHEMA = "topic string, partition int, offset bigint, value string, reason string"
COUNT_SCHEMA = "batch_id bigint, messages bigint"


@dataclass(frozen=True)
class AccessStreamStore:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def committed_tags(self, spark: SparkSession) -> list[str]:
        """The tags of the committed batches, oldest first."""
        fs, hpath, _ = _fs(spark, self.path("_batches"))
        if not fs.exists(hpath):
            return []
        return [name.split(".", 1)[1] for name in sorted(s.getPath().getName() for s in fs.listStatus(hpath))]

    def mark(self, spark: SparkSession, tag: str) -> None:
        """Commit the batch written under ``tag``."""
        number = len(self.committed_tags(spark))
        fs, hpath, _ = _fs(spark, self.path(f"_batches/{number:012d}.{tag}"))
        fs.create(hpath, False).close()

    def appended(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Rows of all committed batches of an append-only part."""
        folders = [self.path(f"{name}/batch={tag}") for tag in self.committed_tags(spark)]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*folders)

    def records(self, spark: SparkSession) -> DataFrame:
        return self.appended(spark, "records", RECORD_SCHEMA)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.appended(spark, "rejects", REJECT_SCHEMA)

    def batch_counts(self, spark: SparkSession) -> DataFrame:
        return self.appended(spark, "batch_counts", COUNT_SCHEMA)

    def positions(self, spark: SparkSession) -> DataFrame:
        """The position of every message taken in."""
        return self.appended(spark, "positions", POSITION_SCHEMA)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Next offset and number of messages so far for each topic partition and consumer group."""
        tags = self.committed_tags(spark)
        if not tags:
            return spark.createDataFrame([], LEDGER_SCHEMA)
        return spark.read.schema(LEDGER_SCHEMA).parquet(self.path(f"ledger/batch={tags[-1]}"))

    def window_counts(self, spark: SparkSession) -> DataFrame:
        return (self.appended(spark, "window_counts", WINDOW_SCHEMA)
                .groupBy("window_start", "province").agg(F.sum("hits").alias("hits")))


def merge_ledger(current: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Upsert next offsets: one row per (topic, groupid, partition), never moving backwards."""
    added = [F.sum("messages").alias("messages")] if "messages" in batch_ledger.columns else []
    return (current.unionByName(batch_ledger)
            .groupBy("topic", "groupid", "partition").agg(F.max("next_offset").alias("next_offset"), *added)
            .select(*batch_ledger.columns))


def from_ledger(messages: DataFrame, ledger: DataFrame, groupid: str) -> DataFrame:
    """Messages at or after the ledger's next offset of their partition (all, if none recorded)."""
    starts = F.broadcast(ledger.where(F.col("groupid") == groupid)
                         .select("topic", "partition", "next_offset"))
    return (messages.join(starts, ["topic", "partition"], "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset"))


def kafka_starting_offsets(ledger: DataFrame, groupid: str) -> str:
    """``startingOffsets`` JSON for a Kafka source from the ledger (a handful of rows)."""
    rows = ledger.where(F.col("groupid") == groupid).collect()
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        offsets.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    return json.dumps(offsets) if offsets else "earliest"


def unseen_messages(spark: SparkSession, store: AccessStreamStore, batch: DataFrame,
                    groupid: str) -> DataFrame:
    """The batch's messages that no earlier batch has processed.

    The ledger's next offset is one past the largest offset ever read in a partition, so a message
    at or beyond it is new without further checks. Only messages below it (replays, or arrivals out
    of offset order) are looked up among the stored positions, and only when there are any, so the
    usual batch never reads them.
    """
    starts = F.broadcast(store.ledger(spark).where(F.col("groupid") == groupid)
                         .select("topic", "partition", "next_offset"))
    marked = batch.join(starts, ["topic", "partition"], "left")
    below = F.col("next_offset").isNotNull() & (F.col("offset") < F.col("next_offset"))
    new = marked.where(~below).drop("next_offset")
    maybe = marked.where(below).drop("next_offset")
    if maybe.isEmpty():
        return new
    low = maybe.agg(F.min("offset")).first()[0]
    seen = store.positions(spark).where(F.col("offset") >= low)
    return new.unionByName(maybe.join(seen, POSITION, "left_anti"))


def access_batch_handler(spark: SparkSession, store: AccessStreamStore, checkpoint: str,
                         rules_loader: Callable[[], DataFrame], groupid: str = "access-geo",
                         zone: str = "+08:00", window_minutes: int = 10):
    """The ``foreachBatch`` function of the access-log stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(checkpoint, batch_id)
        if tag in store.committed_tags(spark):
            return

        def write(part: str, rows: DataFrame) -> DataFrame:
            path = store.path(f"{part}/batch={tag}")
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        batch = batch.persist()
        try:
            n = batch.count()
            if n == 0:
                return
            fresh = unseen_messages(spark, store, one_per_key(batch, POSITION), groupid)
            taken = write("positions", fresh.select(*POSITION))
            located = geolocate_records(access_records(fresh, zone), rules_loader())
            records = write("records", located.select(*GEO_RECORD_COLUMNS))
            write("rejects", access_rejects(fresh, zone))
            write("batch_counts", spark.createDataFrame([(batch_id, n)], COUNT_SCHEMA))
            write("window_counts", access_window_counts(records, window_minutes))
            new = taken.groupBy("topic", "partition").agg(F.count("*").alias("messages"))
            offsets = (offset_ledger(batch, groupid).join(new, ["topic", "partition"], "left")
                       .select("topic", "groupid", "partition", "next_offset", F.coalesce("messages", F.lit(0)).alias("messages")))
            write("ledger", merge_ledger(store.ledger(spark), offsets))
            store.mark(spark, tag)
        finally:
            batch.unpersist()

    return handle


def start_access_stream(spark: SparkSession, source: str, rules_loader: Callable[[], DataFrame],
                        root: str, checkpoint: str | None = None, groupid: str = "access-geo",
                        zone: str = "+08:00", fmt: str = "parquet", options: dict | None = None,
                        max_files_per_trigger: int | None = None, interval: str | None = DEFAULT_INTERVAL
                        ) -> tuple[AccessStreamStore, StreamingQuery]:
    """Consume ``source`` into the store at ``root``, in micro-batches until the query is stopped.

    A checkpoint that does not exist yet starts each partition from the ledger's next offset,
    so a lost checkpoint neither repeats nor skips messages.
    """
    store = AccessStreamStore(root)
    checkpoint = checkpoint or store.path("_checkpoint")
    options = dict(options or {})
    fresh_checkpoint = not path_exists(spark, checkpoint)
    if fmt == "kafka" and fresh_checkpoint and "startingOffsets" not in options:
        options["startingOffsets"] = kafka_starting_offsets(store.ledger(spark), groupid)
    stream = message_stream(spark, source, fmt, options, max_files_per_trigger)
    if fmt != "kafka" and fresh_checkpoint:
        stream = from_ledger(stream, store.ledger(spark), groupid)
    handler = access_batch_handler(spark, store, checkpoint, rules_loader, groupid, zone)
    return store, start(stream, handler, checkpoint, interval)


def run_access_stream(*args, **options) -> AccessStreamStore:
    """``start_access_stream`` up to the current end of the source."""
    store, query = start_access_stream(*args, **options, interval=None)
    finish(query)
    return store


# ---------------------------------------------------------------------------------------------
# Jobs over the tables in a folder: the topic is the access_messages table read as a file stream.


def _run(spark: SparkSession, base_dir: str, groupid: str = "access-geo") -> AccessStreamStore:
    return run_access_stream(spark, stream_path(base_dir, "access_messages"),
                             lambda: load_rules(spark, base_dir), run_dir(spark, "access_stream"),
                             groupid=groupid)


def stream_access_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sink content after consuming the whole topic: geolocated visit records."""
    return _run(spark, base_dir).records(spark)


def access_offset_ledger(spark: SparkSession, base_dir: str, groupid: str = "access-geo") -> DataFrame:
    """The stream's offset ledger after consuming the whole topic."""
    return _run(spark, base_dir, groupid).ledger(spark).drop("messages")


def access_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per non-empty micro-batch (``batch_id, messages``)."""
    return _run(spark, base_dir).batch_counts(spark)


def access_window_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (10-minute window start, province) hit counts, updated batch by batch; late records
    are added to their window whenever they arrive."""
    return _run(spark, base_dir).window_counts(spark)
