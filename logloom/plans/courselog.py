"""Course-site access logs: a format stage (raw line to tab-separated fields), a clean stage (typed
content visits), quarantine, and content rankings.

The two stages are connected inside one plan; the format stage can also save its lines as text for
other consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.ip import ip_to_long as ip_to_long_col
from logloom.functions.rows import with_computed
from logloom.functions.text import split_jvm, unquote
from logloom.functions.times import bracket_time_text, day_key
from logloom.operators.aggregates import top_n_per_group
from logloom.operators.range_join import range_join
from logloom.plans.adlog import load_rules
from logloom.session import run_dir
from logloom.sources.tables import read_table

SITE_PREFIX = "http://www.learnhub.test/"
MIN_TOKENS = 12
VISIT_COLUMNS = ["url", "cmsType", "cmsId", "traffic", "ip", "city", "time", "day"]


def classify_course_lines(lines: DataFrame, zone: str = "+08:00",
                          site_prefix: str = SITE_PREFIX) -> DataFrame:
    """Both stages over raw lines, with ``formatted`` (the format stage's line, NULL if none),
    the typed visit fields, and ``reason`` (NULL for a visit).

    Tokens are the line split on single spaces: 0 ip, 3 and 4 the bracketed time, 9 bytes,
    11 the quoted page URL. Reasons in order: ``short`` (under 12 tokens), ``bad_time``,
    ``bad_traffic`` (bytes not an integer), ``bad_id`` (content id not decimal digits).
    """
    tokenized = with_computed(lines, _t=split_jvm("line", " "))

    def t(i: int):
        return F.get("_t", i)

    stage1 = with_computed(
        tokenized,
        time=bracket_time_text(F.concat_ws(" ", t(3), t(4)), zone),
        url=unquote(t(11)),
        traffic_text=t(9),
        ip=t(0))
    short = F.coalesce(F.size("_t"), F.lit(0)) < MIN_TOKENS
    url = F.col("url")
    pos = F.instr(url, site_prefix)
    rest = F.substr(url, pos + len(site_prefix))
    stage2 = with_computed(stage1, _p=F.when(pos > 0, split_jvm(rest, "/")))
    has_content = F.coalesce(F.size("_p"), F.lit(0)) >= 2
    id_text = F.when(has_content, F.get("_p", 1))
    traffic_ok = F.col("traffic_text").rlike(r"\A[+-]?[0-9]+\z") & F.col("traffic_text").try_cast("bigint").isNotNull()
    id_ok = ~has_content | (id_text.rlike(r"\A[0-9]+\z") & id_text.try_cast("bigint").isNotNull())
    reason = (F.when(short, F.lit("short"))
              .when(F.col("time").isNull(), F.lit("bad_time"))
              .when(~traffic_ok, F.lit("bad_traffic"))
              .when(~id_ok, F.lit("bad_id")))
    formatted = F.when(~short & F.col("time").isNotNull(),
                       F.concat_ws("\t", "time", "url", "traffic_text", "ip"))
    return stage2.select(
        "line",
        formatted.alias("formatted"),
        "url",
        F.when(has_content, F.get("_p", 0)).otherwise(F.lit("")).alias("cmsType"),
        F.when(has_content, id_text.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("cmsId"),
        F.col("traffic_text").try_cast("bigint").alias("traffic"),
        "ip",
        F.lit("").alias("city"),
        "time",
        day_key("time").alias("day"),
        reason.alias("reason"))


def course_visits(lines: DataFrame, zone: str = "+08:00", site_prefix: str = SITE_PREFIX) -> DataFrame:
    """The typed visits of raw course-site lines (rejects left out)."""
    return (classify_course_lines(lines, zone, site_prefix)
            .where(F.col("reason").isNull()).select(*VISIT_COLUMNS))


def read_course_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw course-site log lines of ``base_dir``."""
    return read_table(spark, base_dir, "course_lines")


# ---------------------------------------------------------------------------------------------
# Jobs


def format_course_lines(spark: SparkSession, base_dir: str, zone: str = "+08:00",
                        out_dir: str | None = None) -> DataFrame:
    """Save the format stage's tab-separated lines as text and return them as read back."""
    formatted = (classify_course_lines(read_course_lines(spark, base_dir), zone)
                 .where(F.col("formatted").isNotNull()).select(F.col("formatted").alias("value")))
    out = out_dir or run_dir(spark, "course_lines_formatted")
    formatted.write.mode("overwrite").text(out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def clean_course_visits(spark: SparkSession, base_dir: str, zone: str = "+08:00",
                        site_prefix: str = SITE_PREFIX) -> DataFrame:
    """Course-site lines as typed content visits."""
    return course_visits(read_course_lines(spark, base_dir), zone, site_prefix)


def course_visit_rejects(spark: SparkSession, base_dir: str, zone: str = "+08:00",
                         site_prefix: str = SITE_PREFIX) -> DataFrame:
    """Course-site lines that give no visit, with the reason."""
    return (classify_course_lines(read_course_lines(spark, base_dir), zone, site_prefix)
            .where(F.col("reason").isNotNull()).select("line", "reason"))


def _content_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_course_visits(spark, base_dir).where(F.col("cmsId") != 0)


def top_course_content_daily(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most visited contents of each day (ties by type, then id)."""
    counts = (_content_visits(spark, base_dir)
              .groupBy("day", "cmsType", "cmsId").agg(F.count(F.lit(1)).alias("visits")))
    ranked = top_n_per_group(counts, ["day"], [F.col("visits").desc(), F.col("cmsType").asc(),
                                               F.col("cmsId").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "cmsType", "cmsId", "visits")


def course_traffic_by_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and total traffic per content over the whole log."""
    return (_content_visits(spark, base_dir).groupBy("cmsType", "cmsId")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("traffic")))


def course_city_top3(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Top contents per (day, province, city), locating visitors by IP range (misses dropped)."""
    visits = _content_visits(spark, base_dir).select("day", "cmsType", "cmsId", "ip")
    points = visits.withColumn("ip_long", ip_to_long_col("ip"))
    geo = range_join(points, load_rules(spark, base_dir).select("start_ip", "end_ip", "province", "city"),
                     "ip_long", "start_ip", "end_ip", how="inner")
    counts = (geo.groupBy("day", "province", "city", "cmsType", "cmsId")
              .agg(F.count(F.lit(1)).alias("visits")))
    ranked = top_n_per_group(counts, ["day", "province", "city"],
                             [F.col("visits").desc(), F.col("cmsType").asc(), F.col("cmsId").asc()], n)
    return ranked.select("day", "province", "city", F.col("rank").cast("int"), "cmsType", "cmsId", "visits")
