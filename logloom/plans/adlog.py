"""Ad-event warehouse jobs: geolocation, the detail table, funnels, reports and quality checks.

Every public job takes ``(spark, base_dir)`` where ``base_dir`` holds ``ad_events.parquet`` and
``ip_rules.parquet`` (plus ``region_docs.parquet`` for the region lookup) and returns a DataFrame.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.ip import ip_to_long as ip_to_long_col
from logloom.functions.times import request_wall_time
from logloom.operators import aggregates as agg
from logloom.operators.components import linked_items
from logloom.operators.funnel import REPORT_MEASURES, funnel, funnel_aggs, funnel_conditions, funnel_report
from logloom.operators.keyed import latest_per_key
from logloom.operators.overlap import most_similar_sets
from logloom.operators.range_join import merge_ranges, plan_blocks, range_anti_join, range_join
from logloom.session import run_dir, shared_dir
from logloom.sources.ad_events import DETAIL_COLUMNS, GEO_COLUMNS, read_ad_events
from logloom.sources.files import scan_ip_rule_file, scan_json
from logloom.sources.ip_rules import parse_ip_rules as parse_rule_lines
from logloom.sources.tables import read_table
from logloom.tables import list_folders, replace_partitions, upsert_table

AREA_KEYS = ["provincename", "cityname"]
APP_KEYS = ["appid", "appname"]


# ---------------------------------------------------------------------------------------------
# Building blocks shared by the jobs


def load_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The IP rule file of ``base_dir`` parsed into ranges."""
    return parse_rule_lines(read_table(spark, base_dir, "ip_rules"))


def geolocate(events: DataFrame, rules: DataFrame, how: str = "left") -> DataFrame:
    """Add ``ip_long`` and the matching rule's ``provincename, cityname, isp, start_ip, end_ip``.

    Left join: an event in several ranges gives one row per range, an event in none stays once with
    NULL geography.
    """
    points = events.withColumn("ip_long", ip_to_long_col("ip"))
    ranges = rules.select("start_ip", "end_ip", F.col("province").alias("provincename"),
                          F.col("city").alias("cityname"), "isp")
    return range_join(points, ranges, "ip_long", "start_ip", "end_ip", how=how)


def geolocated_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ad events left-joined to every rule whose range holds their address."""
    return geolocate(read_ad_events(spark, base_dir), load_rules(spark, base_dir))


def detail_split(geolocated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split geolocated rows into storable detail rows and NOT NULL violations.

    Returns ``(detail, rejects)``: detail has the 88 columns in table order; rejects carry the
    event's ip, sessionid, requestdate and appid with ``null_columns`` in table order.
    """
    complete = _complete()
    detail = geolocated.where(complete).select(*DETAIL_COLUMNS)
    rejects = geolocated.where(~complete).select(*REJECT_COLUMNS, _null_columns().alias("null_columns"))
    return detail, rejects


REJECT_COLUMNS = ["ip", "sessionid", "requestdate", "appid"]


def _complete() -> Column:
    """Whether a row has a value in every detail column."""
    complete = F.lit(True)
    for c in DETAIL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return complete


def _null_columns() -> Column:
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in DETAIL_COLUMNS]))


def province_city_counts(rows: DataFrame, keys: list[str] = AREA_KEYS) -> DataFrame:
    """Rows per (provincename, cityname), NULL geography included."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


# ---------------------------------------------------------------------------------------------
# Jobs


def ip_to_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct IP text of the events with its integer form (NULL when not foldable)."""
    ips = read_ad_events(spark, base_dir).select("ip").where(F.col("ip").isNotNull()).distinct()
    return ips.select("ip", ip_to_long_col("ip").alias("ip_long"))


def parse_ip_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule file as integer ranges with province, city and ISP."""
    return load_rules(spark, base_dir)


def geo_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geolocated event rows per (provincename, cityname); misses form the NULL group."""
    return province_city_counts(geolocated_events(spark, base_dir))


def area_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven funnel measures per (provincename, cityname) over geolocated events."""
    return funnel(geolocated_events(spark, base_dir), AREA_KEYS)


def app_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven funnel measures per exact (appid, appname) over geolocated events."""
    return funnel(geolocated_events(spark, base_dir), APP_KEYS)


def area_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area funnel with win and click rates, for groups that had both bids and displays."""
    return funnel_report(funnel(geolocated_events(spark, base_dir), AREA_KEYS), AREA_KEYS)


def area_report_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area report of the storable detail per local request day.

    A request date that is no time gives a NULL day, which is a group of its own.
    """
    detail = detail_split(geolocated_events(spark, base_dir))[0]
    keys = ["day", *AREA_KEYS]
    day = F.date_format(request_wall_time("requestdate"), "yyyyMMdd")
    return funnel_report(funnel(detail.withColumn("day", day), keys), keys)


def app_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """App funnel with win and click rates, for apps that had both bids and displays."""
    return funnel_report(funnel(geolocated_events(spark, base_dir), APP_KEYS), APP_KEYS)


def ad_detail_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The storable detail rows: geolocated events with all 88 columns non-NULL."""
    return detail_split(geolocated_events(spark, base_dir))[0]


def ad_detail_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geolocated rows the detail table cannot store, with the NULL columns at fault."""
    return detail_split(geolocated_events(spark, base_dir))[1]


def detail_latest_per_ip(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the detail into a table keyed on ip, keeping the latest event per ip.

    Latest means the greatest (requestdate, sessionid, provincename, cityname) compared as text.
    """
    detail = ad_detail_etl(spark, base_dir).select(
        "ip", "requestdate", "sessionid", "provincename", "cityname", "appid")
    order = ["requestdate", "sessionid", "provincename", "cityname", "appid"]
    latest = latest_per_key(detail, ["ip"], order)
    root = table_root or run_dir(spark, "detail_latest_per_ip")
    return upsert_table(spark, root, latest, ["ip"], order)


def top_cities_per_province(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` cities with most geolocated events in each province (ties by city name, NULL last)."""
    counts = geo_event_counts(spark, base_dir).where(F.col("provincename").isNotNull())
    ranked = agg.top_n_per_group(counts, ["provincename"],
                                 [F.col("cnt").desc(), F.col("cityname").asc_nulls_last()], n)
    return ranked.select("provincename", F.col("rank").cast("int"), "cityname", "cnt")


def app_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact app id over the raw events (NULL and empty are their own groups)."""
    return agg.count_by_key(read_ad_events(spark, base_dir).select("appid"), "appid")


def salted_app_spend(spark: SparkSession, base_dir: str, salts: int = 16) -> DataFrame:
    """Event count and win-price total per app, with hot apps spread over ``salts`` partial groups."""
    # The salt is a hash of the row, so one well-spread column is enough beside the two that are summed.
    events = read_ad_events(spark, base_dir).select("appid", "winprice", "sessionid")
    out = agg.salted_aggregate(events, "appid", "winprice", salts)
    return out.select("appid", "events", F.col("total").alias("total_winprice"))


def keyword_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each exact keyword in the comma-separated keyword lists."""
    return agg.word_count(read_ad_events(spark, base_dir), "keywords", ",")


def first_ad_events(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` events by request date then session id (NULLs last), with their position."""
    events = read_ad_events(spark, base_dir).select("requestdate", "sessionid", "ip", "appid")
    order = [F.col("requestdate").asc_nulls_last(), F.col("sessionid").asc_nulls_last()]
    top = agg.first_rows(events, n, order)
    return top.select(F.col("rank").cast("int"), "requestdate", "sessionid", "ip", "appid")


def copy_busy_cities(spark: SparkSession, base_dir: str, threshold: int = 11,
                     table_root: str | None = None) -> DataFrame:
    """Upsert the province-city counts above ``threshold`` into a table keyed on both names."""
    busy = (geo_event_counts(spark, base_dir)
            .where((F.col("cnt") > threshold) & F.col("provincename").isNotNull()
                   & F.col("cityname").isNotNull()))
    root = table_root or run_dir(spark, "copy_busy_cities")
    return upsert_table(spark, root, busy, AREA_KEYS)


def app_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """App ids seen with two or more exact app names."""
    pairs = (read_ad_events(spark, base_dir)
             .where(F.col("appid").isNotNull() & F.col("appname").isNotNull())
             .groupBy("appid", "appname").agg(F.count(F.lit(1)).alias("n")))
    per_app = pairs.groupBy("appid").agg(F.array_sort(F.collect_list("appname")).alias("names"),
                                         F.sum("n").alias("events"))
    return per_app.where(F.size("names") >= 2)


def rule_overlap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct forward rules that share an address with other distinct rules, with their count.

    Each rule is exploded over its address blocks; a pair of overlapping rules is counted only in
    the block holding the start of their common part, so it is seen exactly once.
    """
    rules = load_rules(spark, base_dir).where(F.col("start_ip") <= F.col("end_ip")).distinct()
    plan = plan_blocks(rules, "start_ip", "end_ip")
    k = plan.bits
    blocks = rules.withColumn("block", F.explode(F.sequence(F.shiftright("start_ip", k),
                                                            F.shiftright("end_ip", k))))
    a = blocks.select(*[F.col(c).alias(f"a_{c}") for c in blocks.columns])
    b = blocks.select(*[F.col(c).alias(f"b_{c}") for c in blocks.columns])
    rule_cols = ["start_ip", "end_ip", "province", "city", "isp"]
    same_rule = F.lit(True)
    for c in rule_cols:
        same_rule = same_rule & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    overlap_start = F.greatest("a_start_ip", "b_start_ip")
    pairs = a.join(b, (F.col("a_block") == F.col("b_block"))
                   & (F.col("a_start_ip") <= F.col("b_end_ip"))
                   & (F.col("b_start_ip") <= F.col("a_end_ip"))
                   & (F.shiftright(overlap_start, k) == F.col("a_block"))
                   & ~same_rule)
    return (pairs.groupBy(*[f"a_{c}" for c in rule_cols]).agg(F.count(F.lit(1)).alias("overlaps"))
            .select(*[F.col(f"a_{c}").alias(c) for c in rule_cols], "overlaps"))


def hourly_app_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, displays, clicks and spend per app and local hour of the request."""
    events = read_ad_events(spark, base_dir)
    hour = F.date_format(request_wall_time("requestdate"), "yyyy-MM-dd HH")
    measures = funnel_aggs(("origin_request", "ad_display_cnt", "ad_click_cnt", "ad_consumption"))
    out = events.withColumn("hour", hour).groupBy("appid", "hour").agg(*measures)
    return out.select("appid", "hour", F.col("origin_request").alias("requests"),
                      F.col("ad_display_cnt").alias("displays"),
                      F.col("ad_click_cnt").alias("clicks"),
                      F.col("ad_consumption").alias("spend"))


def daily_app_spend_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per app and local day, with the app's running total up to that day."""
    events = read_ad_events(spark, base_dir)
    day = F.to_date(request_wall_time("requestdate"))
    daily = (events.withColumn("day", day).where(F.col("day").isNotNull())
             .groupBy("appid", "day").agg(*funnel_aggs(("ad_consumption",))))
    w = Window.partitionBy("appid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("appid", "day", F.col("ad_consumption").alias("spend"),
                        F.sum("ad_consumption").over(w).alias("spend_to_date"))


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_ad_events(spark, base_dir).select("appid", "userid")
            .where(F.col("userid").isNotNull() & (F.col("userid") != "")))


def app_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-empty user ids and their rows per app id."""
    return _users(spark, base_dir).groupBy("appid").agg(
        F.count_distinct("userid").alias("users"), F.count(F.lit(1)).alias("events"))


def app_unique_users_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per app (mergeable, order independent)."""
    return _users(spark, base_dir).groupBy("appid").agg(
        F.approx_count_distinct("userid", rsd).alias("users_estimate"),
        F.count(F.lit(1)).alias("events"))


def app_audience_overlap(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For each app the ``n`` apps whose users are most alike, to extend a campaign to them.

    An app's audience is the set of distinct user ids on its events.
    """
    users = _users(spark, base_dir).where(F.col("appid").isNotNull())
    similar = most_similar_sets(users.select(F.col("appid").alias("name"), F.col("userid").alias("item")), n)
    return similar.select(F.col("name").alias("appid"), "rank", F.col("other").alias("other_appid"),
                          F.col("shared").alias("shared_users"), "similarity")


def winprice_quantiles_by_province(spark: SparkSession, base_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of winning prices per province (rank error ~ n/accuracy)."""
    wins = (geolocated_events(spark, base_dir)
            .where((F.col("iswin") == 1) & F.col("winprice").isNotNull()))
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    out = wins.groupBy("provincename").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("provincename", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_apps_by_requests_approx(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` apps with most ad requests.

    Per-app counts are combined map-side before the shuffle, so the exchange carries one row per
    app and task; the counts are therefore exact, which meets any error bound.
    """
    counts = (read_ad_events(spark, base_dir)
              .where((F.col("requestmode") == 1) & F.col("appid").isNotNull())
              .groupBy("appid").agg(F.count(F.lit(1)).alias("requests_estimate")))
    top = agg.first_rows(counts, n, [F.col("requests_estimate").desc(), F.col("appid").asc()])
    return top.select(F.col("rank").cast("int"), "appid", "requests_estimate")


def unmatched_ip_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """/16 blocks of event addresses that no rule covers, with event and distinct-address counts."""
    points = (read_ad_events(spark, base_dir)
              .select(ip_to_long_col("ip").alias("ip_long"))
              .where(F.col("ip_long").isNotNull()))
    rules = load_rules(spark, base_dir)
    misses = range_anti_join(points, rules, "ip_long", "start_ip", "end_ip")
    return (misses.groupBy(F.shiftright("ip_long", 16).alias("prefix16"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("ip_long").alias("distinct_ips")))


def rtb_province_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per bidder-reported province with that province's code from the region tree."""
    from logloom.plans.documents import region_nodes

    provinces = (region_nodes(spark, base_dir).where(F.col("level") == "province")
                 .select(F.col("name").alias("rtbprovince"), "adcode"))
    events = (read_ad_events(spark, base_dir).select("rtbprovince")
              .where(F.col("rtbprovince").isNotNull() & (F.col("rtbprovince") != "")))
    per_name = events.groupBy("rtbprovince").agg(F.count(F.lit(1)).alias("n"))
    joined = per_name.join(provinces, on="rtbprovince", how="left")
    return joined.groupBy("rtbprovince", "adcode").agg(F.sum("n").alias("events"))


def bid_requests_features(events: DataFrame) -> DataFrame:
    """Auction bids (the rows a win can follow) whose outcome is known: the win model's rows."""
    cond = funnel_conditions()["bid_cnt"]
    return events.where(cond & F.col("iswin").isNotNull())


IDENTITY_COLUMNS = ("imei", "idfa", "androidid", "mac", "openudid", "uuid", "userid")


def _identifiers() -> Column:
    """The non-empty identifiers of an event as ``type:value`` texts, all different by their types."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(f"{c}:"), F.col(c))) for c in IDENTITY_COLUMNS]))


def identity_labels(events: DataFrame) -> DataFrame:
    """``node, component``: each identifier with the smallest one that it is linked to."""
    return linked_items(events.select(_identifiers().alias("items")).where(F.size("items") > 0))


def device_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers that occur together in an event, linked transitively into clusters.

    The cluster label is the smallest ``type:value`` text of the connected component.
    """
    cut = F.instr("node", ":")
    return identity_labels(read_ad_events(spark, base_dir)).select(
        F.substring("node", F.lit(1), cut - 1).alias("id_type"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id_value"), F.col("component").alias("cluster"))


def advertiser_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people each advertiser's displayed ads reached, and how often at most.

    A person is a cluster of identifiers over all events, so several devices count once. Displays are counted for
    each advertiser and identifier before they are joined to persons, so a busy one weighs little.
    """
    events = read_ad_events(spark, base_dir)
    shown = (events.where(funnel_conditions()["ad_display_cnt"])
             .groupBy("advertisersid", F.array_min(_identifiers()).alias("node")).agg(F.count("*").alias("n")))
    per_person = (shown.join(identity_labels(events), "node", "left")
                  .groupBy("advertisersid", "component").agg(F.sum("n").alias("n")))
    known = F.col("component").isNotNull()
    return per_person.groupBy("advertisersid").agg(
        F.sum("n").alias("displays"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("anonymous_displays"),
        F.count_if(known).alias("people"), F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("max_frequency"))


def rule_coverage_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the rule file is good and where it has gaps: each province's share of the located events, and of the
    /16 blocks with addresses that no rule covers.

    A province's overlapping ranges are merged first, so each event counts once for it. Blocks without any rule
    have a NULL province.
    """
    rules = load_rules(spark, base_dir).where("start_ip <= end_ip").select("province", "start_ip", "end_ip")
    addresses = (read_ad_events(spark, base_dir).groupBy(ip_to_long_col("ip").alias("ip_long")).agg(F.count("*").alias("n"))
                 .where("ip_long is not null"))
    located = (range_join(addresses, merge_ranges(rules, ["province"], "start_ip", "end_ip"), "ip_long", "start_ip", "end_ip", "inner")
               .groupBy("province").agg(F.sum("n").alias("events")))
    all_located = range_join(addresses, merge_ranges(rules, [], "start_ip", "end_ip"), "ip_long", "start_ip", "end_ip", "inner").agg(
        F.sum("n").alias("all_events"))

    blocks = unmatched_ip_prefixes(spark, base_dir).select("prefix16")
    spans = rules.select("province", F.shiftright("start_ip", 16).alias("lo"), F.shiftright("end_ip", 16).alias("hi"))
    touched = (range_join(blocks, merge_ranges(spans, ["province"], "lo", "hi"), "prefix16", "lo", "hi", "left")
               .groupBy("province").agg(F.count("*").alias("unmatched_blocks")))
    found = (rules.select("province").distinct().join(located, "province", "left")
             .join(touched.withColumnRenamed("province", "p"), F.col("province").eqNullSafe(F.col("p")), "full")
             .select(F.coalesce("province", "p").alias("province"), "events", "unmatched_blocks").fillna(0, ["events", "unmatched_blocks"]))
    # Both tables have one row.
    whole = found.join(F.broadcast(all_located), how="cross").join(F.broadcast(blocks.agg(F.count("*").alias("all_blocks"))), how="cross")
    return whole.select("province", "events", F.coalesce(F.try_divide("events", "all_events"), F.lit(0.0)).alias("event_share"),
                        "unmatched_blocks", F.coalesce(F.try_divide("unmatched_blocks", "all_blocks"), F.lit(0.0)).alias("block_share"))


def seasonal_forecast(counts: DataFrame, group: str, day: datetime.date) -> DataFrame:
    """``group, hour, forecast``: what to expect on ``day`` from the ``group, date, hour, n`` of the days before.

    The last day gives the level. How it spreads over groups and hours is learned from all days before, half from
    each cell itself and half from its group's and its hour's share, as single cells have few events.
    """
    before = counts.where(F.col("date") < F.lit(day))
    level = before.groupBy("date").agg(F.sum("n").alias("level")).agg(F.max_by("level", "date").alias("level"), F.sum("level").alias("total"))
    cells = before.groupBy(group, "hour").agg(F.sum("n").alias("cell"))
    by_group = before.groupBy(F.col(group).alias("__g")).agg(F.sum("n").alias("in_group"))
    by_hour = before.groupBy("hour").agg(F.sum("n").alias("in_hour"))
    grid = (counts.where(F.col("date") <= F.lit(day)).select(group).distinct()
            .select(F.col(group).alias("__name"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    spread = (grid.join(cells.withColumnRenamed("hour", "__h"), F.col("__name").eqNullSafe(F.col(group)) & (F.col("hour") == F.col("__h")), "left")
              .drop(group, "__h").join(by_group, F.col("__name").eqNullSafe(F.col("__g")), "left").join(by_hour, "hour", "left")
              .join(F.broadcast(level), how="cross").fillna(0, ["cell", "in_group", "in_hour"]))
    share = (F.col("cell") + F.col("in_group") * F.col("in_hour") / F.col("total")) / (2 * F.col("total"))
    return spread.select(F.col("__name").alias(group), "hour", F.coalesce(F.col("level") * share, F.lit(0.0)).alias("forecast"))


def hourly_request_forecast(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Expected and actual ad requests per province and hour of ``day`` (yyyy-MM-dd; the last one by default)."""
    shared_dir(spark)
    time = request_wall_time("requestdate")
    requests = geolocated_events(spark, base_dir).where(funnel_conditions()["origin_request"] & time.isNotNull())
    counts = (requests.groupBy("provincename", F.to_date(time).alias("date"), F.hour(time).alias("hour"))
              .agg(F.count("*").alias("n")).checkpoint())
    last = counts.agg(F.max("date")).first()[0]
    wanted = datetime.date.fromisoformat(day) if day else last
    if wanted is None:
        return spark.createDataFrame([], "day date, provincename string, hour int, requests bigint, forecast double")
    actual = counts.where(F.col("date") == F.lit(wanted)).select(F.col("provincename").alias("p"), F.col("hour").alias("h"), "n")
    found = seasonal_forecast(counts, "provincename", wanted).join(
        actual, F.col("provincename").eqNullSafe(F.col("p")) & (F.col("hour") == F.col("h")), "left")
    requests = F.coalesce("n", F.lit(0)) if wanted <= last else F.lit(None)
    return found.select(F.lit(wanted).alias("day"), "provincename", "hour", requests.cast("bigint").alias("requests"), "forecast")


WIN_FEATURES = ("bidprice", "bidfloor", "adprice", "adspacetype", "devicetype", "client",
                "networkmannerid", "ispid", "apptype", "adplatformproviderid", "isqualityapp",
                "iptype", "mediatype", "processnode", "putinmodeltype")


def bid_win_training_rows(events: DataFrame) -> DataFrame:
    """Auction bids with a known outcome: label ``iswin`` and numeric features (NULL as 0), with a
    deterministic 80/20 train/held-out split from a hash of the row."""
    bids = bid_requests_features(events)
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in WIN_FEATURES]
    split = F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(10)) < 8
    return bids.select("sessionid", "ip", "requestdate", "appid",
                       F.col("iswin").cast("double").alias("label"), *feats,
                       split.alias("is_train"))


def train_win_model(rows: DataFrame, max_iter: int = 50, reg: float = 0.01):
    """Logistic regression of win probability on the bid features (Spark ML, distributed).

    The model is stored in the shared folder and read back. A freshly fitted one refers to its session through its
    training summary, and can't be sent to executors once that session has observed a query.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(WIN_FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ])
    path = run_dir(rows.sparkSession, "win_model")
    pipeline.fit(rows).write().save(path)
    return PipelineModel.load(path)


def score_bids(model, rows: DataFrame) -> DataFrame:
    """Bids with the model's probability that they win."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.select("sessionid", "ip", "requestdate", "appid", F.col("label").cast("bigint").alias("iswin"),
                         vector_to_array("probability")[1].alias("win_probability"))


def bid_win_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on 80% of auction bids and return the held-out bids with their predicted win
    probability (the scoring path for new bid requests)."""
    rows = bid_win_training_rows(read_ad_events(spark, base_dir))
    train = rows.where("is_train")
    model = train_win_model(train)
    return score_bids(model, rows.where(~F.col("is_train")))


REPORT_TABLES = ("detail", "province_city_stat", "area_stat", "app_stat")


def check_batch_date(batch_date: str | None) -> str:
    """``yyyyMMdd`` naming a real date; anything else raises before any work is done."""
    text = batch_date or ""
    if not text.strip():
        raise ValueError("batch_date is blank")
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"batch_date must be yyyyMMdd, got {batch_date!r}")
    try:
        datetime.datetime.strptime(text, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"batch_date is not a real date: {batch_date!r}") from exc
    return text


def warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the ad warehouse with its ``batch_date``: one of ``REPORT_TABLES``, or ``detail_rejects``."""
    located = {"detail": "located/rejected=false", "detail_rejects": "located/rejected=true"}
    table = spark.read.parquet(f"{root.rstrip('/')}/{located.get(name, name)}")
    table = table.withColumn("batch_date", F.col("batch_date").cast("string"))
    return table.select(*REJECT_COLUMNS, "null_columns", "batch_date") if name == "detail_rejects" else table.drop("null_columns")


def store_reports(spark: SparkSession, geolocated: DataFrame, days: list[str], root: str) -> None:
    """Replace the detail and the reports of ``days``, the values of ``batch_date`` in ``geolocated``.

    Located rows are written once, those with NULLs apart from the detail. The reports of all days are computed
    together from the stored detail.
    """
    root = root.rstrip("/")
    located = geolocated.select(*DETAIL_COLUMNS, F.when(~_complete(), _null_columns()).alias("null_columns"),
                                (~_complete()).alias("rejected"), "batch_date")
    replace_partitions(located, f"{root}/located", ["rejected", "batch_date"], [(r, day) for r in (False, True) for day in days])
    stored = warehouse_table(spark, root, "detail").where(F.col("batch_date").isin(days))
    areas, apps = (["batch_date", *keys] for keys in (AREA_KEYS, APP_KEYS))
    reports = {
        "province_city_stat": province_city_counts(stored, areas),
        "area_stat": funnel_report(funnel(stored, areas), areas),
        "app_stat": funnel_report(funnel(stored, apps), apps),
    }
    for name, report in reports.items():
        replace_partitions(report, f"{root}/{name}", ["batch_date"], [(day,) for day in days])


def daily_ad_reports(spark: SparkSession, base_dir: str, batch_date: str = "20260302",
                     warehouse: str | None = None) -> DataFrame:
    """Nightly job for one day: store the detail, then the three reports computed from the stored
    detail, each in that day's partition (a rerun replaces only that day).

    Returns one row per table with the rows written for the day.
    """
    day = check_batch_date(batch_date)
    root = warehouse or run_dir(spark, "ad_warehouse")
    store_reports(spark, geolocated_events(spark, base_dir).withColumn("batch_date", F.lit(day)), [day], root)
    counts = [(name, day, warehouse_table(spark, root, name).where(F.col("batch_date") == day).count()) for name in REPORT_TABLES]
    return spark.createDataFrame(counts, "table_name string, batch_date string, rows bigint")


def nightly_reports(spark: SparkSession, events_root: str, rules_path: str, warehouse: str) -> DataFrame:
    """The nightly job from raw files, for every day present: ``events_root`` has a folder of JSON-lines events for
    each day, named yyyyMMdd, and ``rules_path`` is the rule text file.

    All days run in one plan and replace their partitions of the warehouse's tables; folders of another name are
    passed over. Returns ``app_stat`` with all its partitions.
    """
    days = [name for name in list_folders(spark, events_root) if re.fullmatch("[0-9]{8}", name)]
    for day in days:
        check_batch_date(day)
    if not days:
        raise ValueError(f"no folder of a day in {events_root}")
    folder = F.substring_index(F.substring_index(F.input_file_name(), "/", -2), "/", 1)
    # An event goes through the join as one value, since copying its many columns one by one costs more than the join.
    events = scan_json(spark, [f"{events_root.rstrip('/')}/{day}" for day in days]).select(
        F.struct("*").alias("event"), "ip", folder.alias("batch_date"))
    located = geolocate(events, scan_ip_rule_file(spark, rules_path)).select("event.*", *GEO_COLUMNS, "batch_date")
    store_reports(spark, located, days, warehouse)
    return warehouse_table(spark, warehouse, "app_stat").select("batch_date", *APP_KEYS, *REPORT_MEASURES)


def ad_log_etl(spark: SparkSession, raw_json_path: str, rules_path: str) -> tuple[DataFrame, DataFrame]:
    """The detail build from raw inputs: JSON-lines events and a pipe-delimited rule text file.

    Returns ``(detail, rejects)`` as ``detail_split`` does.
    """
    return detail_split(geolocate(scan_json(spark, raw_json_path), scan_ip_rule_file(spark, rules_path)))
