"""Charge table jobs: CSV bulk load, change-data-capture replication and its variants.

The replica starts from the CSV extract. Change messages carry a JSON envelope
``{before, after, source{..., change_lsn, commit_lsn}, op, ts_ms}``. An event's key is
``after.detail_sn`` for ``c``/``u``/``r`` and ``before.detail_sn`` for ``d``. Per key, events are
ordered by ``(commit_lsn, change_lsn, offset, partition)`` and the last one decides, so the result
does not depend on delivery order, batch boundaries or replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.aggregates import one_per_key
from logloom.operators.joins import broadcast_join
from logloom.operators.keyed import delete_rows, insert_rows, latest_per_key, update_rows
from logloom.operators.reconcile import differing_rows
from logloom.sources.charges import CHARGE_COLUMNS, KEY, decode_envelopes, fields_to_row, parse_csv_lines
from logloom.sources.files import scan_text
from logloom.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]
UPSERT_OPS = ("c", "u", "r")
KNOWN_OPS = UPSERT_OPS + ("d",)
ORDER = ["commit_lsn", "change_lsn", "offset", "partition"]
ORDER_TYPES = {"commit_lsn": "string", "change_lsn": "string", "partition": "int", "offset": "bigint"}


# ---------------------------------------------------------------------------------------------
# CSV load


def classify_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(loaded, rejects)`` for the headerless 57-field extract.

    Identical records load once. A record of another field count is a ``field_count`` reject; every
    record sharing its ``detail_sn`` with a different record is a ``duplicate_key`` reject. Rejects
    keep the raw line, one row per input line.
    """
    parsed = parse_csv_lines(lines)
    width_ok = F.size("fields") == len(CHARGE_COLUMNS)
    records = parsed.where(width_ok).select("line", *fields_to_row(F.col("fields")))
    distinct_records = records.drop("line").distinct()
    clashing = (distinct_records.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(F.col(KEY).alias("_clash_key")))
    same_key = F.col(KEY).eqNullSafe(F.col("_clash_key"))
    loaded = distinct_records.join(clashing, same_key, "left_anti")
    rejects = (parsed.where(~width_ok).select("line", F.lit("field_count").alias("reason"))
               .unionByName(records.join(clashing, same_key, "left_semi")
                            .select("line", F.lit("duplicate_key").alias("reason"))))
    return loaded, rejects


def charge_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The charge table as bulk-loaded from the CSV extract of ``base_dir``."""
    return classify_csv(read_table(spark, base_dir, "charge_csv_lines"))[0]


def load_charge_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the CSV extract loaded by position into the 57 charge columns."""
    return charge_table(spark, base_dir)


def charge_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV lines that are not loaded, with ``field_count`` or ``duplicate_key``."""
    return classify_csv(read_table(spark, base_dir, "charge_csv_lines"))[1]


# ---------------------------------------------------------------------------------------------
# Change events


def classify_changes(messages: DataFrame) -> DataFrame:
    """Decode each message once per position and attach ``reason`` (NULL for an applicable event).

    Tombstones (NULL values) are skipped. Reasons: ``bad_json`` (not a JSON object), then
    ``unknown_op`` (op not exactly c, u, r or d), then ``no_key`` (the image holding the key, or its
    detail_sn, is NULL).
    """
    once = one_per_key(messages, POSITION).where(F.col("value").isNotNull())
    dec = decode_envelopes(once)
    op = F.col("env.op")
    key_image = F.when(op == "d", F.col("env.before")).otherwise(F.col("env.after"))
    reason = (F.when(F.col("env").isNull(), F.lit("bad_json"))
              .when(op.isNull() | ~op.isin(*KNOWN_OPS), F.lit("unknown_op"))
              .when(key_image.isNull() | key_image[KEY].isNull(), F.lit("no_key")))
    return dec.select(*POSITION, op.alias("op"), reason.alias("reason"),
                      F.col("env.before").alias("before"), F.col("env.after").alias("after"),
                      F.col("env.source.commit_lsn").alias("commit_lsn"),
                      F.col("env.source.change_lsn").alias("change_lsn"),
                      F.col("env.source.ts_ms").try_cast("bigint").alias("source_ts_ms"))


def valid_events(messages: DataFrame) -> DataFrame:
    """Decoded change events that can be applied (known op, key present)."""
    return classify_changes(messages).where(F.col("reason").isNull()).drop("reason")


def change_effects(events: DataFrame) -> DataFrame:
    """What each event does to which key: ``(key, ORDER..., deleted, row)``.

    c/u/r upsert their after-image; d deletes its before key; an update whose before key differs
    from its after key also deletes the before key. All effects come from one pass over the events
    (an array of one or two effects per event, exploded), so the envelopes are decoded once.
    """
    row_type = events.schema["after"].dataType
    op = F.col("op")
    before_key, after_key = F.col(f"before.{KEY}"), F.col(f"after.{KEY}")

    def effect(key, deleted: bool, row):
        return F.struct(key.alias("key"), F.lit(deleted).alias("deleted"), row.cast(row_type).alias("row"))

    upsert = effect(after_key, False, F.col("after"))
    delete = effect(before_key, True, F.lit(None))
    moved = op.eqNullSafe("u") & before_key.isNotNull() & (before_key != after_key)
    effects = (F.when(moved, F.array(upsert, delete))
               .when(op.isin(*UPSERT_OPS), F.array(upsert))
               .when(op == "d", F.array(delete)))
    exploded = events.select(*[F.col(c) for c in ORDER], F.explode(effects).alias("e"))
    return exploded.select(F.col("e.key").alias("key"), *[F.col(c) for c in ORDER],
                           F.col("e.deleted").alias("deleted"), F.col("e.row").alias("row"))


def apply_changes(target: DataFrame, effects: DataFrame) -> DataFrame:
    """The table after applying ``effects``: per key the last effect by ORDER wins.

    Effects are reduced to one per key first (a hash aggregation with partial results), so the
    target is touched only by one anti-join and one union.
    """
    last = latest_per_key(effects, ["key"], ORDER)
    kept = broadcast_join(target, last.select(F.col("key").alias(KEY)), KEY, "left_anti")
    upserted = last.where(~F.col("deleted")).select("row.*")
    return kept.select(*CHARGE_COLUMNS).unionByName(upserted.select(*CHARGE_COLUMNS))


def reconcile_charges(spark: SparkSession, extract_path: str, replica: DataFrame) -> DataFrame:
    """How the replica differs from the extract's headerless CSV files: ``detail_sn, difference, changed_columns``.

    ``difference`` is ``extract_only``, ``replica_only`` or ``changed``. NULL and empty text count as equal, as CSV
    can't tell them apart. Lines that can't be loaded, and rows without a key, are left out.
    """
    extract = classify_csv(scan_text(spark, extract_path))[0]
    keyed = [table.where(F.col(KEY) != "") for table in (extract, replica)]
    found = differing_rows(*keyed, KEY, [c for c in CHARGE_COLUMNS if c != KEY])
    side = F.when(F.col("in_left") & F.col("in_right"), "changed").when(F.col("in_left"), "extract_only").otherwise("replica_only")
    return found.select(KEY, side.alias("difference"), "changed_columns")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_messages")


def replicate_charge_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica after every change event: CSV rows with the events applied (batch form)."""
    events = valid_events(_messages(spark, base_dir))
    return apply_changes(charge_table(spark, base_dir), change_effects(events))


def charge_change_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages that cannot be applied, with the reason."""
    return (classify_changes(_messages(spark, base_dir)).where(F.col("reason").isNotNull())
            .select(*POSITION, "op", "reason"))


def offset_ledger(messages: DataFrame, groupid: str) -> DataFrame:
    """Next offset (largest read + 1) per topic partition for a consumer group."""
    return (messages.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"))
            .select("topic", F.lit(groupid).alias("groupid"), "partition", "next_offset"))


def _last_of_op(events: DataFrame, op: str) -> DataFrame:
    """After-images of the last event with ``op`` per key."""
    rows = events.where(F.col("op") == op).select(
        F.col(f"after.{KEY}").alias("key"), *[F.col(c) for c in ORDER], F.col("after").alias("row"))
    return latest_per_key(rows, ["key"], ORDER).select("row.*")


def insert_charges(target: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert-only load of the last create per key. Returns ``(table, rejects)``."""
    return insert_rows(target, _last_of_op(events, "c").select(*CHARGE_COLUMNS), [KEY])


def insert_new_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded table plus the last create of each key not already in it."""
    events = valid_events(_messages(spark, base_dir))
    return insert_charges(charge_table(spark, base_dir), events)[0]


def insert_charge_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The created rows that ``insert_new_charges`` leaves out, as their key is already in the table."""
    events = valid_events(_messages(spark, base_dir))
    return insert_charges(charge_table(spark, base_dir), events)[1]


def update_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update-only load: the last update's after-image replaces existing rows, NULLs included."""
    events = valid_events(_messages(spark, base_dir))
    rows = _last_of_op(events, "u").select(*CHARGE_COLUMNS)
    return update_rows(charge_table(spark, base_dir), rows, [KEY])


def delete_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded table without the keys named by delete events."""
    events = valid_events(_messages(spark, base_dir))
    keys = events.where(F.col("op") == "d").select(F.col(f"before.{KEY}").alias(KEY))
    return delete_rows(charge_table(spark, base_dir), keys, [KEY])


def charge_state_as_of(spark: SparkSession, base_dir: str, as_of: int = 1772640000000) -> DataFrame:
    """The replica with only the events whose source commit time is at or before ``as_of`` (ms)."""
    events = valid_events(_messages(spark, base_dir)).where(F.col("source_ts_ms") <= as_of)
    return apply_changes(charge_table(spark, base_dir), change_effects(events))


def charge_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per version of each charge line, with the change positions opening and closing it.

    A loaded row is the first version of its key (``valid_from_lsn`` NULL). Each upsert opens a
    version and closes the open one; a delete only closes. The closing position is the next
    event's ``change_lsn`` per key, found with ``lead`` over the key's events.
    """
    events = valid_events(_messages(spark, base_dir))
    effects = change_effects(events)
    # Only these fields go through the window, not the whole row.
    kept = ("charge_status", "charge_amount", "charge_price", "ward_sn")
    effects = effects.withColumn("row", F.struct(*(F.col(f"row.{c}").alias(c) for c in kept)))
    initial = charge_table(spark, base_dir).select(
        F.col(KEY).alias("key"), *[F.lit(None).cast(ORDER_TYPES[c]).alias(c) for c in ORDER],
        F.lit(False).alias("deleted"), F.struct(*kept).alias("row"),
        F.lit(0).alias("phase"))
    steps = initial.unionByName(effects.withColumn("phase", F.lit(1)))
    w = Window.partitionBy("key").orderBy("phase", *ORDER)
    versions = (steps.withColumn("valid_to_lsn", F.lead("change_lsn").over(w))
                .withColumn("is_last", F.lead("phase").over(w).isNull())
                .where(~F.col("deleted")))
    return versions.select(
        F.col("key").alias("detail_sn"),
        F.col("change_lsn").alias("valid_from_lsn"),
        "valid_to_lsn",
        (F.col("is_last")).alias("is_current"),
        F.col("row.charge_status").alias("charge_status"),
        F.col("row.charge_amount").alias("charge_amount"),
        F.col("row.charge_price").alias("charge_price"),
        F.col("row.ward_sn").alias("ward_sn"))


DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def valid_fee(column: str) -> Column:
    """A fee's text as an exact decimal, NULL if it is no plain number."""
    return F.when(F.col(column).rlike(DECIMAL_TEXT), F.col(column).try_cast("decimal(38,10)"))


def ward_totals(rows: DataFrame) -> DataFrame:
    """Lines and fee total per (ward_sn, happen_date); fees are summed exactly as decimals."""
    return (rows.groupBy("ward_sn", "happen_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(valid_fee("charge_fee")).cast("double").alias("total_fee")))


def ward_daily_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and fee total per (ward_sn, happen_date) of the replicated table."""
    return ward_totals(replicate_charge_changes(spark, base_dir))
