"""Streaming area report: ad events read as a stream keep the province-city funnel current.

Each micro-batch is geolocated against the static rules (a broadcast range join planned once at
start), reduced to funnel counts and whole-amount spend sums per (provincename, cityname), and
added to a change table under the batch's tag; a replayed batch finds its tag and adds nothing. The
report (rates, and the bids-and-displays filter) is derived from the sums over all batches, so it
equals the batch report whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.funnel import COUNT_MEASURES, MONEY_UNIT, funnel_aggs, funnel_conditions, funnel_report
from logloom.functions.ip import ip_to_long
from logloom.operators.range_join import plan_blocks, range_join
from logloom.plans.adlog import AREA_KEYS, load_rules
from logloom.session import run_dir
from logloom.sources.tables import stream_path, table_path
from logloom.streaming.common import DEFAULT_INTERVAL, batch_tag, finish, start
from logloom.tables import ChangeTable

RAW_SPEND = {"ad_consumption": "winprice", "ad_cost": "adpayment"}
STORED_MEASURES = list(COUNT_MEASURES) + [f"{m}_raw" for m in RAW_SPEND]


def funnel_partials(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and undivided spend sums per group: additive across batches."""
    cond = funnel_conditions()
    raw = [F.coalesce(F.sum(F.when(cond[m], F.col(amount))), F.lit(0.0)).alias(f"{m}_raw")
           for m, amount in RAW_SPEND.items()]
    return rows.groupBy(*keys).agg(*funnel_aggs(COUNT_MEASURES), *raw)


def add_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """The funnel partials of several batches as one row per group."""
    return partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in STORED_MEASURES])


def report_from_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """The area report (rates and filter) from stored funnel partials."""
    spend = [(F.col(f"{m}_raw") / MONEY_UNIT).alias(m) for m in RAW_SPEND]
    return funnel_report(partials.select(*keys, *COUNT_MEASURES, *spend), keys)


_FUNNEL_SCHEMA = ", ".join([f"{k} string" for k in AREA_KEYS] + [f"{m} bigint" for m in COUNT_MEASURES]
                           + [f"{m}_raw double" for m in RAW_SPEND])


def current_area_report(spark: SparkSession, root: str) -> DataFrame:
    """The report over all batches so far."""
    partials = ChangeTable(root).read(spark, _FUNNEL_SCHEMA)
    return report_from_partials(add_partials(partials, AREA_KEYS), AREA_KEYS)


def start_area_report_stream(spark: SparkSession, events_source: str, events_schema,
                             rules: DataFrame, root: str, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None,
                             interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
    """Consume the events source into the funnel store, in micro-batches until the query is stopped."""
    checkpoint = checkpoint or f"{root.rstrip('/')}/_checkpoint"
    reader = spark.readStream.schema(events_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(events_source)
    ranges = rules.select("start_ip", "end_ip", "province", "city", "isp")
    plan = plan_blocks(ranges, "start_ip", "end_ip")
    table = ChangeTable(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        geo = geolocate_with_plan(batch, ranges, plan)
        table.write(funnel_partials(geo, AREA_KEYS), batch_tag(checkpoint, batch_id))
        table.compact(spark, _FUNNEL_SCHEMA, lambda partials: add_partials(partials, AREA_KEYS))

    return start(events, handle, checkpoint, interval)


def run_area_report_stream(spark: SparkSession, events_source: str, events_schema, rules: DataFrame, root: str,
                           **options) -> DataFrame:
    """``start_area_report_stream`` up to the current end of the source; returns the report."""
    finish(start_area_report_stream(spark, events_source, events_schema, rules, root, **options, interval=None))
    return current_area_report(spark, root)


def geolocate_with_plan(events: DataFrame, ranges: DataFrame, plan) -> DataFrame:
    """Left range join of events to rules with a block plan made once for the stream."""
    points = events.withColumn("ip_long", ip_to_long("ip"))
    named = ranges.select("start_ip", "end_ip", F.col("province").alias("provincename"),
                          F.col("city").alias("cityname"), "isp")
    return range_join(points, named, "ip_long", "start_ip", "end_ip", how="left", plan=plan)


def stream_area_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area report kept by streaming the ad_events table through the funnel store."""
    schema = spark.read.parquet(table_path(base_dir, "ad_events")).schema
    return run_area_report_stream(spark, stream_path(base_dir, "ad_events"), schema,
                                  load_rules(spark, base_dir), run_dir(spark, "area_report_stream"))

