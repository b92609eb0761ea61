"""Change-data-capture stream for the charge table.

The replica is a change table (``logloom.tables``) that starts with the loaded rows. A micro-batch adds one folder,
written by one Spark job, with these kinds of rows:

* ``state``  - the last change to each key in the batch: its position ``(phase, commit_lsn, change_lsn, offset,
  partition)``, a ``deleted`` flag and the row. Deletions stay, so a late event older than one can't bring a row back.
* ``total``  - by how much the lines and fees of a (ward_sn, happen_date) changed, if totals are kept.
* ``ledger`` - next offset for each topic partition and consumer group.
* ``reject`` - undecodable and unknown events.

A batch of ten keys so writes ten rows of state, and never reads the replica unless totals are kept; then it looks up
its own keys only. Readers take the last change of each key. As the last position wins, neither the order of batches
nor a replayed event matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.aggregates import one_per_key
from logloom.operators.joins import broadcast_if_few, broadcast_join
from logloom.operators.keyed import latest_per_key
from logloom.plans.charges import (ORDER, ORDER_TYPES, POSITION, change_effects, charge_table,
                                   classify_changes, offset_ledger, valid_fee, ward_totals)
from logloom.session import run_dir
from logloom.sources.charges import CHARGE_COLUMNS, KEY, ROW_SCHEMA
from logloom.sources.tables import read_table, stream_path
from logloom.streaming.access import from_ledger, kafka_starting_offsets
from logloom.streaming.common import DEFAULT_INTERVAL, batch_tag, finish, message_stream, start
from logloom.tables import ChangeTable, path_exists

STATE_ORDER = ["phase"] + ORDER
GROUP = ["ward_sn", "happen_date"]
#: Tags of a store's first batch, which says whether it keeps totals.
LOADED, LOADED_WITH_TOTALS = "loaded", "loaded-with-totals"
FEE = "decimal(38,10)"

KINDS = {
    "state": ["key", *STATE_ORDER, "deleted", "row"],
    "total": [*GROUP, "lines", "fees", "fee"],
    "ledger": ["topic", "groupid", "partition", "next_offset"],
    "reject": [*POSITION, "op", "reason"],
}
SCHEMA = (f"key string, phase int, commit_lsn string, change_lsn string, offset bigint, partition int, deleted boolean, "
          f"row {ROW_SCHEMA}, ward_sn string, happen_date string, lines bigint, fees bigint, fee {FEE}, topic string, "
          f"groupid string, next_offset bigint, op string, reason string, kind string")


class ChargeStore:
    """The replica, its totals, ledger and rejects, as kept in a change table."""

    def __init__(self, root: str):
        self.table = ChangeTable(root)

    def _rows(self, spark: SparkSession, kind: str) -> DataFrame:
        return self.table.read(spark, SCHEMA).where(F.col("kind") == kind).select(*KINDS[kind])

    def state(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """The last change of each key, or of those in ``keys``."""
        rows = self._rows(spark, "state")
        if keys is not None:
            rows = rows.join(keys, "key", "left_semi")
        # Loaded rows have one row a key, so only the changes are grouped.
        changes = last_changes(rows.where("phase = 1"))
        return broadcast_join(rows.where("phase = 0"), changes.select("key"), "key", "left_anti").unionByName(changes)

    def replica(self, spark: SparkSession) -> DataFrame:
        return self.state(spark).where(~F.col("deleted")).select("row.*").select(*CHARGE_COLUMNS)

    def ledger(self, spark: SparkSession) -> DataFrame:
        return merged_ledger(self._rows(spark, "ledger"))

    def rejects(self, spark: SparkSession) -> DataFrame:
        return one_per_key(self._rows(spark, "reject"), POSITION)

    def keeps_totals(self, spark: SparkSession) -> bool:
        """Whether each batch also writes how the totals change."""
        return [batch.tag for batch in self.table.batches(spark)[:1]] == [LOADED_WITH_TOTALS]

    def totals(self, spark: SparkSession) -> DataFrame:
        """Lines and fee total of each ward and day that has lines: as the kept changes add up, or else counted
        over the replica."""
        if not self.keeps_totals(spark):
            return ward_totals(self.replica(spark))
        return merged_totals(self._rows(spark, "total")).where("lines > 0").select(
            *GROUP, "lines", F.when(F.col("fees") > 0, F.col("fee")).cast("double").alias("total_fee"))

    def write(self, tag: str, **parts: DataFrame) -> None:
        """Add a batch with rows of each kind."""
        self.table.write(_together(parts), tag, "kind")

    def compact(self, spark: SparkSession) -> None:
        self.table.compact(spark, SCHEMA, merge_batches, "kind")


def _together(parts: dict[str, DataFrame]) -> DataFrame:
    whole = None
    for kind, rows in parts.items():
        rows = rows.select(*KINDS[kind]).withColumn("kind", F.lit(kind))
        whole = rows if whole is None else whole.unionByName(rows, allowMissingColumns=True)
    return whole


def last_changes(rows: DataFrame) -> DataFrame:
    """The last change of each key by position."""
    return latest_per_key(rows.select(*KINDS["state"]), ["key"], STATE_ORDER)


def merged_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.sum("lines").alias("lines"), F.sum("fees").alias("fees"), F.sum("fee").cast(FEE).alias("fee"))


def merged_ledger(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "groupid", "partition").agg(F.max("next_offset").alias("next_offset"))


def merge_batches(rows: DataFrame) -> DataFrame:
    """Rows that stand for those of several batches."""
    parts = {kind: rows.where(F.col("kind") == kind).select(*columns) for kind, columns in KINDS.items()}
    return _together({"state": last_changes(parts["state"]), "total": merged_totals(parts["total"]),
                      "ledger": merged_ledger(parts["ledger"]), "reject": one_per_key(parts["reject"], POSITION)})


def initial_state(rows: DataFrame) -> DataFrame:
    """Loaded rows as state: phase 0, no change position, not deleted."""
    return rows.select(
        F.col(KEY).alias("key"), F.lit(0).alias("phase"),
        *[F.lit(None).cast(ORDER_TYPES[c]).alias(c) for c in ORDER],
        F.lit(False).alias("deleted"), F.struct(*CHARGE_COLUMNS).alias("row"))


def total_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """How the totals of each ward and day change when the state ``before`` becomes ``after``."""
    def counted(state: DataFrame, sign: int) -> DataFrame:
        fee = valid_fee("charge_fee")
        return state.where(~F.col("deleted")).select("row.*").select(
            *GROUP, F.lit(sign).alias("lines"), (fee.isNotNull().cast("int") * sign).alias("fees"),
            F.coalesce(fee * sign, F.lit(0)).cast(FEE).alias("fee"))

    both = counted(after, 1) if before is None else counted(after, 1).unionByName(counted(before, -1))
    return merged_totals(both).where("lines != 0 or fees != 0 or fee != 0")


def charge_batch_handler(spark: SparkSession, store: ChargeStore, checkpoint: str,
                         groupid: str = "charge-replica"):
    """The ``foreachBatch`` function of the change stream: each batch is one write."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events = classify_changes(batch).persist()
        valid = events.where(F.col("reason").isNull())
        changes = last_changes(change_effects(valid).withColumn("phase", F.lit(1))).persist()
        parts = {"state": changes, "reject": events.where(F.col("reason").isNotNull()), "ledger": offset_ledger(batch, groupid)}
        try:
            if store.keeps_totals(spark):
                before = store.state(spark, broadcast_if_few(changes.select("key")))
                after = last_changes(before.unionByName(changes.select(*before.columns)))
                parts["total"] = total_changes(before, after)
            store.write(batch_tag(checkpoint, batch_id), **parts)
            store.compact(spark)
        finally:
            for table in (changes, events, batch):
                table.unpersist()

    return handle


def seeded_store(spark: SparkSession, root: str, initial_rows: DataFrame, totals: bool = False) -> ChargeStore:
    """The store at ``root``; a new one starts as ``initial_rows``."""
    store = ChargeStore(root)
    if not store.table.batches(spark):
        state = initial_state(initial_rows)
        if totals:
            store.write(LOADED_WITH_TOTALS, state=state, total=total_changes(None, state))
        else:
            store.write(LOADED, state=state)
    return store


def start_charge_stream(spark: SparkSession, source: str, initial_rows: DataFrame, root: str,
                        checkpoint: str | None = None, groupid: str = "charge-replica",
                        fmt: str = "parquet", options: dict | None = None,
                        max_files_per_trigger: int | None = None, interval: str | None = DEFAULT_INTERVAL,
                        totals: bool = False) -> tuple[ChargeStore, StreamingQuery]:
    """Consume the change topic into the store at ``root``, in micro-batches until the query is stopped.

    On the first run the store is seeded with ``initial_rows`` (the bulk-loaded table), and ``totals`` decides
    whether it keeps the totals of each ward and day current. A new checkpoint over an existing store starts from the
    ledger, as the access stream does.
    """
    store = seeded_store(spark, root, initial_rows, totals)
    checkpoint = checkpoint or f"{root.rstrip('/')}/_checkpoint"
    options = dict(options or {})
    fresh_checkpoint = not path_exists(spark, checkpoint)
    if fmt == "kafka" and fresh_checkpoint and "startingOffsets" not in options:
        options["startingOffsets"] = kafka_starting_offsets(store.ledger(spark), groupid)
    stream = message_stream(spark, source, fmt, options, max_files_per_trigger)
    if fmt != "kafka" and fresh_checkpoint:
        stream = from_ledger(stream, store.ledger(spark), groupid)
    return store, start(stream, charge_batch_handler(spark, store, checkpoint, groupid), checkpoint, interval)


def run_charge_stream(*args, **options) -> ChargeStore:
    """``start_charge_stream`` up to the current end of the topic."""
    store, query = start_charge_stream(*args, **options, interval=None)
    finish(query)
    return store


# ---------------------------------------------------------------------------------------------
# Jobs over the tables in a folder: the topic is the change_messages table read as a file stream.


def _run(spark: SparkSession, base_dir: str, **options) -> ChargeStore:
    return run_charge_stream(spark, stream_path(base_dir, "change_messages"),
                             charge_table(spark, base_dir), run_dir(spark, "charge_replica"), **options)


def replicate_charge_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica after streaming every change event into the bulk-loaded table."""
    return _run(spark, base_dir).replica(spark)


def charge_replica_by_batches(spark: SparkSession, base_dir: str, batches: int = 10) -> DataFrame:
    """The replica after the topic's messages are applied in ``batches`` micro-batches, cut by a hash of
    their positions and so in no order. It equals the replica of any other cut."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    root = run_dir(spark, "charge_batches")
    store = seeded_store(spark, root, charge_table(spark, base_dir))
    handle = charge_batch_handler(spark, store, f"{root}/_checkpoint")
    messages = read_table(spark, base_dir, "change_messages")
    for i in range(batches):
        handle(messages.where(F.pmod(F.xxhash64(*POSITION), F.lit(batches)) == i), i)
    return store.replica(spark)


def charge_offset_ledger(spark: SparkSession, base_dir: str, groupid: str = "charge-replica") -> DataFrame:
    """The change stream's offset ledger after applying the whole topic."""
    return _run(spark, base_dir, groupid=groupid).ledger(spark)


def stream_ward_daily_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ward and day totals kept current batch by batch (updated and deleted lines retracted)."""
    return _run(spark, base_dir, totals=True).totals(spark)
