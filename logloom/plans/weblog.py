"""Web access-log jobs: parsing stream messages into visits, quarantine, sessions and daily reports.

Messages carry ``topic, partition, offset, value``; the same (topic, partition, offset) may be
delivered more than once with identical content, so every job reads each position once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.ip import ip_to_long as ip_to_long_col
from logloom.functions.rows import with_computed
from logloom.functions.text import split_jvm, unquote
from logloom.functions.times import bracket_time_text, day_key
from logloom.operators.aggregates import one_per_key, top_n_per_group
from logloom.operators.range_join import BlockPlan, range_join
from logloom.plans.adlog import load_rules
from logloom.session import shared_dir
from logloom.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]
RECORD_COLUMNS = POSITION + ["url", "traffic", "referer", "ip", "time", "day"]
GEO_RECORD_COLUMNS = RECORD_COLUMNS + ["ip_long", "start_ip", "end_ip", "province", "city", "isp"]
MIN_TOKENS = 10


def read_messages(spark: SparkSession, base_dir: str, name: str = "access_messages") -> DataFrame:
    """Stream messages as a table, each (topic, partition, offset) once."""
    return one_per_key(read_table(spark, base_dir, name), POSITION)


def classify_access_lines(messages: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Parse message values and attach ``reason`` (NULL for a good line).

    Tokens are the value split on single spaces (trailing empties dropped): 0 ip, 3 and 4 the
    bracketed time, 6 url, 9 bytes, 10 referer. Reasons, in order: ``short`` (NULL value or fewer
    than ten tokens), ``no_ip`` (empty token 0), ``bad_time``.
    """
    keep = [c for c in messages.columns if c != "value"]
    tokenized = with_computed(messages, _t=split_jvm("value", " "))

    def t(i: int):
        return F.get("_t", i)

    fields = with_computed(
        tokenized,
        url=unquote(t(6)),
        traffic=t(9),
        referer=unquote(F.coalesce(t(10), F.lit(""))),
        ip=t(0),
        time=bracket_time_text(F.concat_ws(" ", t(3), t(4)), zone))
    reason = (F.when(F.col("value").isNull() | (F.coalesce(F.size("_t"), F.lit(0)) < MIN_TOKENS),
                     F.lit("short"))
              .when(F.col("ip") == "", F.lit("no_ip"))
              .when(F.col("time").isNull(), F.lit("bad_time")))
    return fields.select(*keep, "value", "url", "traffic", "referer", "ip", "time",
                         day_key("time").alias("day"), reason.alias("reason"))


def access_records(messages: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Good lines as visit records: position, url, traffic, referer, ip, local time and day."""
    return classify_access_lines(messages, zone).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def access_rejects(messages: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Messages that give no visit record, with the reason."""
    return (classify_access_lines(messages, zone).where(F.col("reason").isNotNull())
            .select(*POSITION, "value", "reason"))


def geolocate_records(records: DataFrame, rules: DataFrame, plan: BlockPlan | None = None) -> DataFrame:
    """Inner range join of visit records to the rules: misses dropped, overlaps multiply."""
    points = records.withColumn("ip_long", ip_to_long_col("ip"))
    return range_join(points, rules, "ip_long", "start_ip", "end_ip", how="inner",
                      plan=plan).select(*GEO_RECORD_COLUMNS)


EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def visit_seconds(records: DataFrame) -> DataFrame:
    """``ip, url, t`` of visit records, stored once; ``t`` is the local time in seconds."""
    shared_dir(records.sparkSession)
    wall = F.to_timestamp_ntz(F.col("time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return records.select("ip", "url", F.timestamp_diff("SECOND", F.expr(EPOCH), wall).alias("t")).checkpoint()


def with_session(visits: DataFrame, gap: int) -> DataFrame:
    """Adds ``s``, the start of the visit's session: a visit more than ``gap`` seconds after the previous one of
    its ip starts a new one.

    A busy address can hold a large share of all visits, so no step puts all of one address's rows
    in one window. Visits are first reduced to distinct (ip, second) points, which the windows
    work on:

    1. Within a (ip, gap-sized time bucket) the points are at most ``gap`` seconds apart, so the
       window there is bounded by ``gap`` rows; the first point of a bucket compares with the last
       point of the bucket before (a join on the per-bucket maximum).
    2. A point's session start is the last start at or before it: the running maximum inside its
       bucket, or else carried from earlier buckets by a window over per-bucket rows, of which an
       address has at most one per ``gap`` of elapsed time.
    3. Visits join back on (ip, second).
    """
    points = visits.select("ip", "t").distinct().withColumn("b", F.floor(F.col("t") / gap))
    last_in_bucket = (points.groupBy("ip", "b").agg(F.max("t").alias("prev_bucket_max"))
                      .withColumn("b", F.col("b") + 1))
    in_bucket = Window.partitionBy("ip", "b").orderBy("t")
    prev = F.coalesce(F.lag("t").over(in_bucket), F.col("prev_bucket_max"))
    starts = (points.join(last_in_bucket, ["ip", "b"], "left")
              .withColumn("is_start", prev.isNull() | ((F.col("t") - prev) > gap)))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    marked = starts.withColumn("start_in_bucket",
                               F.max(F.when(F.col("is_start"), F.col("t"))).over(running))
    per_bucket = (marked.groupBy("ip", "b").agg(F.max("start_in_bucket").alias("bucket_last_start")))
    earlier = Window.partitionBy("ip").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("ip", "b", F.max("bucket_last_start").over(earlier).alias("carried"))
    session_of = (marked.join(carried, ["ip", "b"], "left")
                  .select("ip", "t", F.coalesce("start_in_bucket", "carried").alias("s")))
    return visits.join(session_of, ["ip", "t"])


def session_rows(sessions: DataFrame) -> DataFrame:
    """Sessions (``ip, first, last, hits, pages``) with their bounds in seconds as local time texts."""
    def text(column: str) -> Column:
        return F.date_format(F.timestamp_add("SECOND", F.col(column), F.expr(EPOCH)), "yyyy-MM-dd HH:mm:ss")

    return sessions.select("ip", text("first").alias("session_start"), text("last").alias("session_end"), "hits", "pages")


def sessionize(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per ip: a visit more than ``gap_minutes`` after the previous one starts a new one."""
    visits = with_session(visit_seconds(records), gap_minutes * 60)
    return session_rows(visits.groupBy("ip", "s").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("hits"), F.count_distinct("url").alias("pages")))


# ---------------------------------------------------------------------------------------------
# Jobs


def parse_access_lines(spark: SparkSession, base_dir: str, zone: str = "+08:00") -> DataFrame:
    """Access messages (each position once) as visit records with local time and day."""
    return access_records(read_messages(spark, base_dir), zone)


def access_line_rejects(spark: SparkSession, base_dir: str, zone: str = "+08:00") -> DataFrame:
    """Access messages that cannot become visit records, with the reason."""
    return access_rejects(read_messages(spark, base_dir), zone)


def access_geo_records(spark: SparkSession, base_dir: str, zone: str = "+08:00") -> DataFrame:
    """Batch form of the streaming geolocation job (same rows as the sink after a full run)."""
    return geolocate_records(parse_access_lines(spark, base_dir, zone), load_rules(spark, base_dir))


def access_pv_uv_by_province_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct visitor IPs per day and province of the geolocated records."""
    geo = access_geo_records(spark, base_dir)
    return geo.groupBy("day", "province").agg(F.count(F.lit(1)).alias("pv"),
                                              F.count_distinct("ip").alias("uv"))


def access_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visit sessions per ip (a gap over ``gap_minutes`` starts a new one)."""
    return sessionize(parse_access_lines(spark, base_dir), gap_minutes)


def top_referers_daily(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent referers of each day (empty and '-' left out)."""
    refs = (parse_access_lines(spark, base_dir)
            .where(~F.col("referer").isin("", "-"))
            .groupBy("day", "referer").agg(F.count(F.lit(1)).alias("hits")))
    ranked = top_n_per_group(refs, ["day"], [F.col("hits").desc(), F.col("referer").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "referer", "hits")


def access_window_counts(records: DataFrame, minutes: int = 10) -> DataFrame:
    """Geolocated records per (window start, province); the window start is the local time
    rounded down to a multiple of ``minutes``, rendered as text in the same zone."""
    wall = F.to_timestamp_ntz(F.col("time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, wall)
    start = F.timestamp_add("SECOND", F.floor(secs / (minutes * 60)) * (minutes * 60), epoch)
    return (records.select(F.date_format(start, "yyyy-MM-dd HH:mm:ss").alias("window_start"), "province")
            .groupBy("window_start", "province").agg(F.count(F.lit(1)).alias("hits")))
