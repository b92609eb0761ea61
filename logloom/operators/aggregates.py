"""Counting and grouping building blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import split_jvm


def count_by_key(df: DataFrame, key: str | list[str], name: str = "cnt") -> DataFrame:
    """Frequency of each key; NULL and empty keys are groups of their own."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_salt(df: DataFrame, salts: int) -> Column:
    """A deterministic salt in ``[0, salts)`` from a hash of the whole row.

    The same row always lands on the same salt (retries and replays agree), while the rows of one
    hot key spread over all salts.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))


def salted_aggregate(df: DataFrame, key: str, value: str, salts: int = 16) -> DataFrame:
    """Row count and sum of ``value`` per ``key`` in two stages: per (key, salt), then per key.

    The first stage spreads a hot key over ``salts`` tasks; the second combines at most ``salts``
    partial rows per key. ``total`` is NULL when a key has no non-NULL value, as a plain sum is.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    partial = (df.withColumn("__salt", row_salt(df, salts))
                 .groupBy(key, "__salt")
                 .agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__s")))
    return partial.groupBy(key).agg(F.sum("__n").alias("events"), F.sum("__s").alias("total"))


def word_count(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    """Split ``col`` on ``sep`` (JVM rules: trailing empties dropped) and count each exact token."""
    words = df.where(F.col(col).isNotNull()).select(F.explode(split_jvm(col, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def distinct_values(df: DataFrame, col: str, placeholders: tuple[str, ...] = ("为空",),
                    name: str = "value") -> DataFrame:
    """Distinct upper-cased values without NULLs and placeholder texts (no trimming)."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*placeholders))
              .select(F.upper(col).alias(name))
              .distinct())


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` with a 1-based ``rank``.

    ``row_number() <= n`` over a window is planned with a per-partition group limit before the
    shuffle, so only ``n`` rows per group and partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n))


def first_rows(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are copies (replayed messages).

    The same result as ``dropDuplicates(keys)``, written as the aggregation it stands for; the
    explicit form also composes with the parsers' generate steps under later set operations.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in rest]).select(*df.columns)
