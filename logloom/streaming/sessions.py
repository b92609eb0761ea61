"""Visit sessions per client address, kept current as access messages arrive in any order.

Sessions of one address lie more than the gap apart, so an address has few of them, however many visits. A
micro-batch reduces its visits to sessions of their own and merges these with the stored ones of the same addresses:
a late visit may lengthen a session, start one, or join two. Only sessions that changed are written, with the ends
of those they replace, in one folder of a change table (``logloom.tables``), so that a stop at any moment leaves all
of a batch or nothing. It holds these kinds of rows:

* ``session``  - first and last second, hits and pages; without hits, the session is gone.
* ``page``     - a url seen in a session, under a second of that session. Pages of a session are counted over these
  rows, as two sessions that join may have seen the same url.
* ``position`` and ``ledger`` - what was taken in, so that replayed messages add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.aggregates import one_per_key
from logloom.operators.joins import broadcast_if_few
from logloom.operators.keyed import latest_per_key
from logloom.plans.charges import offset_ledger
from logloom.plans.weblog import POSITION, access_records, session_rows, visit_seconds, with_session
from logloom.session import run_dir
from logloom.sources.tables import stream_path
from logloom.streaming.access import from_ledger, kafka_starting_offsets, unseen_messages
from logloom.streaming.common import DEFAULT_INTERVAL, batch_tag, finish, message_stream, start
from logloom.tables import ChangeTable, path_exists

KINDS = {
    "session": ["ip", "first", "last", "hits", "pages"],
    "page": ["ip", "url", "first"],
    "position": POSITION,
    "ledger": ["topic", "groupid", "partition", "next_offset"],
}
SCHEMA = ("ip string, first bigint, last bigint, hits bigint, pages bigint, url string, topic string, partition int, "
          "offset bigint, groupid string, next_offset bigint, kind string")


class SessionStore:
    """The sessions, and the messages they come from, as kept in a change table."""

    def __init__(self, root: str):
        self.table = ChangeTable(root)

    def rows(self, spark: SparkSession, kind: str, *more: str) -> DataFrame:
        return self.table.read(spark, SCHEMA).where(F.col("kind") == kind).select(*KINDS[kind], *more)

    def positions(self, spark: SparkSession) -> DataFrame:
        """The position of every message taken in."""
        return self.rows(spark, "position")

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Next offset for each topic partition and consumer group."""
        return merge_batches(self.rows(spark, "ledger", "kind", "batch")).select(*KINDS["ledger"])

    def current(self, spark: SparkSession, ips: DataFrame | None = None) -> DataFrame:
        """``ip, first, last, hits, pages`` of all sessions, or of those of ``ips``."""
        rows = self.rows(spark, "session", "batch")
        if ips is not None:
            rows = rows.join(ips, "ip", "left_semi")
        return latest_per_key(rows, ["ip", "first"], ["batch"]).where("hits > 0").drop("batch")

    def sessions(self, spark: SparkSession) -> DataFrame:
        """The sessions with local time texts."""
        return session_rows(self.current(spark))


def merge_batches(rows: DataFrame) -> DataFrame:
    """Rows that stand for those of several batches."""
    present = set(rows.columns)
    parts = []
    for kind, columns in KINDS.items():
        if not set(columns) <= present:
            continue
        part = rows.where(F.col("kind") == kind)
        if kind == "session":
            part = latest_per_key(part.select(*columns, "batch"), ["ip", "first"], ["batch"]).drop("batch")
        elif kind == "ledger":
            part = part.groupBy(*columns[:-1]).agg(F.max("next_offset").alias("next_offset"))
        else:
            part = part.select(*columns).distinct()
        parts.append(part.withColumn("kind", F.lit(kind)))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole


def merge_sessions(stored: DataFrame, new: DataFrame, gap: int) -> DataFrame:
    """The sessions of ``new`` visits merged with those ``stored``: ``ip, first, last, hits`` of each session that
    changed, and ``replaced``, the first seconds of the stored ones that are part of it.

    Both are ``ip, first, last, hits``. Within each, an address's sessions lie more than ``gap`` seconds apart, which
    bounds the windows.
    """
    both = (stored.select("ip", "first", "last", "hits", F.lit(False).alias("is_new"))
            .unionByName(new.select("ip", "first", "last", "hits", F.lit(True).alias("is_new"))))
    by_start = Window.partitionBy("ip").orderBy("first", "last", "is_new")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = both.withColumn("opens", (reached.isNull() | (F.col("first") - reached > gap)).cast("int"))
    return (opened.withColumn("n", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("ip", "n").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"),
                                    F.collect_list(F.when(~F.col("is_new"), F.col("first"))).alias("replaced"),
                                    F.max("is_new").alias("changed"))
            .where("changed").drop("n", "changed"))


def session_batch_handler(spark: SparkSession, store: SessionStore, checkpoint: str, groupid: str = "access-sessions",
                          zone: str = "+08:00", gap_minutes: int = 30):
    """The ``foreachBatch`` function of the session stream: each batch is one write."""
    gap = gap_minutes * 60

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fresh = unseen_messages(spark, store, one_per_key(batch, POSITION), groupid).persist()
        visits = with_session(visit_seconds(access_records(fresh, zone)), gap).persist()
        new = visits.groupBy("ip", F.col("s").alias("first")).agg(F.max("t").alias("last"), F.count("*").alias("hits"))
        changed = merge_sessions(store.current(spark, broadcast_if_few(visits.select("ip").distinct())), new, gap).persist()
        try:
            pages = visits.select("ip", "url", F.col("s").alias("first")).distinct()
            bounds = changed.select("ip", F.col("first").alias("from"), F.col("last").alias("to"))
            earliest = changed.agg(F.min("first")).first()[0] or 0
            seen = store.rows(spark, "page").where(F.col("first") >= earliest).unionByName(pages)
            counted = (seen.join(broadcast_if_few(bounds), "ip").where("first between from and to")
                       .groupBy("ip", F.col("from").alias("first")).agg(F.count_distinct("url").alias("pages")))
            gone = (changed.select("ip", F.col("first").alias("now"), F.explode("replaced").alias("first")).where("first != now")
                    .select("ip", "first", F.col("first").alias("last"), F.lit(0).alias("hits"), F.lit(0).alias("pages")))
            sessions = changed.join(counted, ["ip", "first"], "left").fillna(0, ["pages"]).select(*KINDS["session"]).unionByName(gone)
            parts = {"session": sessions, "page": pages, "position": fresh, "ledger": offset_ledger(batch, groupid)}
            whole = None
            for kind, rows in parts.items():
                rows = rows.select(*KINDS[kind]).withColumn("kind", F.lit(kind))
                whole = rows if whole is None else whole.unionByName(rows, allowMissingColumns=True)
            store.table.write(whole, batch_tag(checkpoint, batch_id), "kind")
            store.table.compact(spark, SCHEMA, merge_batches, "kind")
        finally:
            for table in (changed, visits, fresh, batch):
                table.unpersist()

    return handle


def start_session_stream(spark: SparkSession, source: str, root: str, checkpoint: str | None = None,
                         groupid: str = "access-sessions", zone: str = "+08:00", gap_minutes: int = 30, fmt: str = "parquet",
                         options: dict | None = None, max_files_per_trigger: int | None = None,
                         interval: str | None = DEFAULT_INTERVAL) -> tuple[SessionStore, StreamingQuery]:
    """Keep the sessions at ``root`` current from ``source``, in micro-batches until the query is stopped.

    A checkpoint that does not exist yet starts each partition from the ledger's next offset.
    """
    store = SessionStore(root)
    checkpoint = checkpoint or f"{store.table.root}/_checkpoint"
    options = dict(options or {})
    fresh_checkpoint = not path_exists(spark, checkpoint)
    if fmt == "kafka" and fresh_checkpoint and "startingOffsets" not in options:
        options["startingOffsets"] = kafka_starting_offsets(store.ledger(spark), groupid)
    stream = message_stream(spark, source, fmt, options, max_files_per_trigger)
    if fmt != "kafka" and fresh_checkpoint:
        stream = from_ledger(stream, store.ledger(spark), groupid)
    return store, start(stream, session_batch_handler(spark, store, checkpoint, groupid, zone, gap_minutes), checkpoint, interval)


def access_sessions_stream(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """The sessions after the whole topic has streamed in; they equal those of ``weblog.access_sessions``."""
    store, query = start_session_stream(spark, stream_path(base_dir, "access_messages"), run_dir(spark, "access_sessions"),
                                        gap_minutes=gap_minutes, interval=None)
    finish(query)
    return store.sessions(spark)
