"""Column functions on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from logloom.functions.ip import ip_to_long
from logloom.functions.text import split_jvm
from logloom.functions.times import bracket_time_text, day_key, request_wall_time


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ip_to_long_examples(spark):
    values = ["223.104.249.245", "182.91", "182.91.190.221", "1.2.3.4.5", "256.1.1.1", "10.0.0",
              "001.2.3.4", " 36.110.4.9", "61.7.0.2 ", "", "unknown", "2001:db8::1", "0x7f.0.0.1",
              "1.2.3.4.", "...", None, "-"]
    got = one_col(spark, values, ip_to_long)
    assert got == [3748198901, 46683, 3059465949, (1 << 32) + (2 << 24) + (3 << 16) + (4 << 8) + 5,
                   (256 << 24) + (1 << 16) + (1 << 8) + 1, (10 << 16), (1 << 24) + (2 << 16) + (3 << 8) + 4,
                   None, None, None, None, None, None, (1 << 24) + (2 << 16) + (3 << 8) + 4, 0, None, None]


def test_split_like_the_jvm(spark):
    got = one_col(spark, ["a,,b,,", "", ",,,", "a", ",a", None, "x,"], lambda c: split_jvm(c, ","))
    assert got == [["a", "", "b"], [""], [], ["a"], ["", "a"], None, ["x"]]


def test_split_on_regex_characters(spark):
    got = one_col(spark, ["1|2||", "a.b.", "p q  "], lambda c: split_jvm(c, "|"))
    assert got[0] == ["1", "2"]
    assert one_col(spark, ["a.b."], lambda c: split_jvm(c, "."))[0] == ["a", "b"]
    assert one_col(spark, ["p q  "], lambda c: split_jvm(c, " "))[0] == ["p", "q"]


def test_bracket_time_zones(spark):
    values = ["[10/Nov/2016:00:01:02 +0800]", "[10/Nov/2016:00:01:02 +0000]",
              "[32/Mar/2026:10:00:00 +0800]", "[05/Mzr/2026:10:00:00 +0800]",
              "[2026-03-05T10:00:00 +0800]", "[29/Feb/2025:10:00:00 +0800]",
              "[29/Feb/2024:23:59:59 -0130]", "[01/Jan/2026:24:00:00 +0800]", None, "[-] [-]"]
    at8 = one_col(spark, values, bracket_time_text)
    assert at8 == ["2016-11-10 00:01:02", "2016-11-10 08:01:02", None, None, None, None,
                   "2024-03-01 09:29:59", None, None, None]
    utc = one_col(spark, values[:1], lambda c: bracket_time_text(c, "UTC"))
    assert utc == ["2016-11-09 16:01:02"]


def test_bracket_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_col(spark, ["[08/Mar/2026:02:30:00 +0000]"], bracket_time_text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2026-03-08 10:30:00"]


def test_day_key(spark):
    assert one_col(spark, ["2020-02-28 19:21:14", None], day_key) == ["20200228", None]


def test_request_wall_time_forms(spark):
    values = ["2026-03-03 12:34:22", "2026-03-03 12:34:22.123", "2026/03/03 12:34:22", "2026/03/03",
              "", None, "2026-02-30 10:00:00", "2026-03-03 12:34"]
    got = one_col(spark, values, lambda c: F.date_format(request_wall_time(c), "yyyy-MM-dd HH"))
    assert got == ["2026-03-03 12", "2026-03-03 12", "2026-03-03 12", None, None, None, None, None]


def test_ip_to_long_strict(spark):
    got = one_col(spark, ["1.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4.5", "01.2.3.4", "255.255.255.255"],
                  lambda c: ip_to_long(c, strict=True))
    assert got == [(1 << 24) + (2 << 16) + (3 << 8) + 4, None, None, None, (1 << 24) + (2 << 16) + (3 << 8) + 4,
                   4294967295]


def test_bracket_time_epoch_fallback(spark):
    got = one_col(spark, ["[32/Mar/2026:10:00:00 +0800]", "[10/Nov/2016:00:01:02 +0800]"],
                  lambda c: bracket_time_text(c, on_error="epoch"))
    assert got == ["1970-01-01 08:00:00", "2016-11-10 00:01:02"]
