"""Helpers that the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import run_dir

#: The characters that separate words.
SPACES = b" \t\n\x0b\x0c\r"

#: Rows of a few fixed-width columns that one executor can hold as a broadcast table (under 100 MB).
BROADCAST_ROWS = 1_000_000


def read_corpus(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns (all without any) of ``{base_dir}/{name}.parquet``."""
    table = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder below the shared folder, and read from there.

    Later steps then read one fixed version of the rows, whichever executors are lost meanwhile, and
    a join with them starts from plain scans, so that Spark can split a skewed partition.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows with a broadcast hint if it has at most ``rows`` rows.

    A larger one is returned as it is and joined by shuffling.
    """
    return F.broadcast(table) if table.count() <= rows else table


def bucket_of(key: Column, buckets: int) -> Column:
    """``crc32`` of the key's text modulo ``buckets``: a split that never changes for a key."""
    return F.coalesce(F.crc32(key.cast("string")) % buckets, F.lit(0))


def utf8(column: pa.Array) -> list[bytes]:
    """A text column's values in UTF-8; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batches, rows: int = 1000):
    """Arrow batches cut to at most ``rows`` rows, which bounds what Python holds of long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
