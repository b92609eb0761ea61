"""The pipe-delimited IP range rule file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.rows import with_computed
from logloom.functions.text import split_jvm

# 0-based positions in a rule line: start and end as integers, province, city and ISP.
START_FIELD, END_FIELD, PROVINCE_FIELD, CITY_FIELD, ISP_FIELD = 2, 3, 6, 7, 9
MIN_FIELDS = 10


def parse_ip_rules(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Turn rule lines into ``start_ip, end_ip, province, city, isp``.

    A line is kept when it has at least ten '|'-separated fields (trailing empty fields dropped) and
    fields 2 and 3 are decimal integers. Text fields are kept exactly as written. Repeated, reversed
    and overlapping ranges pass through unchanged; the range join decides what they match.
    """
    integer = r"\A[0-9]+\z"
    return (with_computed(lines.select(line_col), _f=split_jvm(F.col(line_col), "|"))
            .where((F.size("_f") >= MIN_FIELDS)
                   & F.get("_f", START_FIELD).rlike(integer)
                   & F.get("_f", END_FIELD).rlike(integer))
            .select(F.get("_f", START_FIELD).try_cast("bigint").alias("start_ip"),
                    F.get("_f", END_FIELD).try_cast("bigint").alias("end_ip"),
                    F.get("_f", PROVINCE_FIELD).alias("province"),
                    F.get("_f", CITY_FIELD).alias("city"),
                    F.get("_f", ISP_FIELD).alias("isp"))
            .where(F.col("start_ip").isNotNull() & F.col("end_ip").isNotNull()))
