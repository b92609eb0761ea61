"""Dense 0-based positions in a global order, without moving all rows into one partition.

``row_number()`` over a window without ``partitionBy`` sorts everything in one task. Instead the
rows are range-partitioned on the order, numbered inside each partition, and shifted by the number
of rows in all earlier partitions (a table with one row per partition). The numbered rows are
checkpointed first, so the counts and the numbers come from the same partitioning even if a task is
retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import shared_dir

_PART = "__part"
_LOCAL = "__local"


def with_position(df: DataFrame, order: list[str], name: str = "pos",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based position when sorted by ``order`` (ties broken arbitrarily
    but consistently, so ``order`` should be unique)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order)) - 1)
    local = local.checkpoint(eager=True)
    counts = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a tiny table, safe to order globally and to broadcast.
    starts = counts.select(
        _PART, (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__start"))
    return (local.join(F.broadcast(starts), _PART)
            .withColumn(name, F.coalesce(F.col("__start"), F.lit(0)) + F.col(_LOCAL))
            .drop(_PART, _LOCAL, "__start"))
