"""Conversations' turns in order, for operators that work along a conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null conversation id in groups and joins.
NO_ID = -(1 << 63)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place``: turns sorted by conversation, turn (null first), role and text.

    Null roles and texts count as empty, and ``NO_ID`` stands for a null id. ``place`` rises by one from turn
    to turn, and by more where a partition ends, so that a conversation of any length spreads over tasks. It is
    only fixed once the result is stored.
    """
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The beginning of a text sorts as the whole text does, and is enough to find even ranges.
    return (turns.repartitionByRange(n, "conv_id", "turn", "role", F.left("text", F.lit(32)))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()))


def original_id(column: str) -> Column:
    """The conversation id that ``ordered_turns`` was given."""
    return F.nullif(column, F.lit(NO_ID)).alias("conv_id")
