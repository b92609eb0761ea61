"""Finding the rows in which two large tables differ, without moving those that agree.

Keys are dealt into ranges of their hash, and each table reduces a range to a few numbers where its rows lie. Only
ranges whose numbers differ are joined row by row. Two copies of a table that rarely differ are so compared at the
cost of reading them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import shared_dir

RANGES = 1 << 16


def differing_rows(left: DataFrame, right: DataFrame, key: str, columns: list[str], ranges: int = RANGES) -> DataFrame:
    """Keys that one side lacks, or whose ``columns`` differ: ``key, in_left, in_right, changed_columns``.

    Values are compared as text, and NULL equals empty text. ``changed_columns`` names the differing columns in
    order if both sides have the key, and is empty otherwise. Each side has one row for each key, none of them NULL.
    """
    shared_dir(left.sparkSession)
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (key, *columns)]

    def ranged(table: DataFrame) -> DataFrame:
        return table.select(key, F.struct(*(v.alias(c) for v, c in zip(values[1:], columns))).alias("row"),
                            F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(ranges)).alias("range"),
                            F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))

    def reduced(table: DataFrame, side: str) -> DataFrame:
        return table.groupBy("range").agg(F.struct(F.count("*"), F.bit_xor("a"), F.bit_xor("b")).alias(side))

    sides = [ranged(table) for table in (left, right)]
    # One row for each range at most, so the table is small.
    differing = (reduced(sides[0], "l").join(reduced(sides[1], "r"), "range", "full")
                 .where(~F.col("l").eqNullSafe(F.col("r"))).select("range").checkpoint())
    l, r = (side.join(F.broadcast(differing), "range", "left_semi").select(key, F.col("row").alias(name))
            for side, name in zip(sides, ("l", "r")))

    def changed(column: str) -> Column:
        return F.when(F.col(f"l.{column}") != F.col(f"r.{column}"), F.lit(column))

    return (l.join(r, key, "full")
            .select(key, F.col("l").isNotNull().alias("in_left"), F.col("r").isNotNull().alias("in_right"),
                    F.array_compact(F.array(*map(changed, columns))).alias("changed_columns"))
            .where("not in_left or not in_right or size(changed_columns) > 0"))
