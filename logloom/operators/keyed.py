"""Keyed-table changes expressed as DataFrame operations.

Parquet files cannot be updated in place, so every change is a pure function from the current
table (and the incoming rows) to the next table: anti-joins and unions on the key, with one
aggregation where a key must keep a single row. Storage of the result is separate
(``logloom.tables``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRIORITY = "__keyed_priority"
_BEST = "__keyed_best"


def latest_per_key(rows: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values (compared left to right).

    Implemented as ``max(struct(order..., row...))`` per key, a hash aggregation with map-side
    partial results, so a key carrying a large share of the rows is reduced before the shuffle
    instead of being sorted in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in rows.columns if c not in key]
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                          *[F.col(c) for c in rest]))
    return (rows.groupBy(*key).agg(best.alias(_BEST))
            .select(*key, *[F.col(f"{_BEST}.{c}").alias(c) for c in rest])
            .select(*rows.columns))


def upsert_rows(target: DataFrame, rows: DataFrame, key: list[str],
                order: list[str | Column] | None = None) -> DataFrame:
    """Write ``rows`` into a primary-key table: incoming rows replace stored rows with the same key.

    With ``order``, the greatest row by it wins among incoming and stored rows alike, so loading an
    older batch later changes nothing; of equals, the incoming one wins. Without, ``rows`` must hold one
    row per key.
    """
    if order:
        both = (target.withColumn(_PRIORITY, F.lit(0))
                .unionByName(rows.select(*target.columns).withColumn(_PRIORITY, F.lit(1))))
        return latest_per_key(both, key, [*order, _PRIORITY]).select(*target.columns)
    incoming = rows
    kept = target.join(incoming.select(*key), on=key, how="left_anti").select(*target.columns)
    return kept.unionByName(incoming.select(*target.columns))


def insert_rows(target: DataFrame, rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Add rows under new keys. Returns ``(table, rejects)``; rejects are rows whose key exists."""
    existing = target.select(*key)
    new = rows.join(existing, on=key, how="left_anti")
    rejects = rows.join(existing, on=key, how="left_semi").select(*rows.columns)
    return target.unionByName(new.select(*target.columns)), rejects


def update_rows(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Overwrite the supplied columns of existing keys (NULLs included); unknown keys do nothing.

    ``rows`` must hold one row per key.
    """
    supplied = [c for c in rows.columns if c not in key]
    marked = rows.select(*key, F.lit(True).alias(_PRIORITY),
                         *[F.col(c).alias(f"__new_{c}") for c in supplied])
    joined = target.join(marked, on=key, how="left")
    out = [F.when(F.col(_PRIORITY), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
           if c in supplied else F.col(c) for c in target.columns]
    return joined.select(*out)


def delete_rows(target: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Remove every row whose key appears in ``keys``; unknown keys do nothing."""
    return target.join(keys.select(*key).distinct(), on=key, how="left_anti").select(*target.columns)
