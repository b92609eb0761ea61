"""File scans used by the jobs, with declared schemas where the layout is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.ad_events import read_json_events
from logloom.sources.ip_rules import parse_ip_rules


def scan_json(spark: SparkSession, path: str | list[str], declared: bool = True) -> DataFrame:
    """JSON-lines ad events (declared schema by default; inference costs an extra pass)."""
    return read_json_events(spark, path, declared)


def scan_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Lines of a file, folder or glob as one string column."""
    return spark.read.text(path).select(F.col("value").alias(column))


def scan_ip_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """A pipe-delimited rule text file parsed into ranges."""
    return parse_ip_rules(scan_text(spark, path))
