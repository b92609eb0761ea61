"""Backfill a column of one table from another table's values, picked cyclically by target id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.keyed import update_rows
from logloom.operators.numbering import with_position
from logloom.session import run_dir
from logloom.sources.tables import read_table


def cyclic_lookup(target: DataFrame, source: DataFrame, id_col: str, order: str, value: str) -> DataFrame:
    """Give each target row the source ``value`` at position ``max(id % n - 1, 0)``.

    Source rows are numbered 0..n-1 by ``order`` (which must be unique); ``%`` keeps the sign of
    the id, so negative ids and remainders 0 and 1 all pick position 0. A NULL source value stays
    NULL. ``n = 0`` is an error. The lookup is an equi-join on the position, so neither side is
    gathered in one place; the target keeps its own partitioning.
    """
    n = source.count()
    if n == 0:
        raise ValueError("the source table is empty; there is nothing to pick from")
    numbered = with_position(source.select(order, value), [order], "__pos").select("__pos", value)
    pos = F.greatest(F.col(id_col) % F.lit(n) - 1, F.lit(0))
    return (target.withColumn("__pos", pos)
            .join(numbered, "__pos", "left")
            .drop("__pos"))


def backfill_column(target: DataFrame, source: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """The target with ``value`` replaced by the cyclic pick (rows keep their other columns)."""
    picks = cyclic_lookup(target.select(key), source, key, order, value)
    return update_rows(target, picks, [key])


def backfill_diag_comment(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Fill diag_targets.dis_diag_comment from diag_notes (ordered by note_id) and store the filled
    target table in ``table_root``, which must not be the table that is read."""
    source = read_table(spark, base_dir, "diag_notes")
    target = read_table(spark, base_dir, "diag_targets")
    filled = backfill_column(target, source, "id", "note_id", "dis_diag_comment")
    root = table_root or run_dir(spark, "diag_targets")
    filled.write.mode("overwrite").parquet(root)
    return spark.read.schema(filled.schema).parquet(root)
