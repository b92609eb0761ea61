"""Equi-joins with a checked broadcast, and schema conformance with quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
#: Rows of a few short columns that an executor can hold as a broadcast table (about 100 MB).
BROADCAST_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (exact for files, an upper bound after filters)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``small`` only when its estimated size is at most ``max_bytes``.

    Above the bound the join is left to the planner (a shuffle join, with AQE splitting skewed
    partitions), so a dimension that grows never overwhelms executor memory.
    """
    if estimated_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def broadcast_if_few(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, which has narrow rows, with a broadcast hint if it has at most ``rows`` of them.

    They are counted, so ``table`` should be stored or persisted.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def conform_schema(df: DataFrame, spec: list[tuple[str, str]], not_null: list[str] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Match columns by name to ``spec`` (name, type), cast with ``try_cast`` and split rows.

    Returns ``(valid, rejects)``. A row is rejected when a NOT NULL column (all of ``spec`` unless
    ``not_null`` is given) is NULL or a value does not convert; rejects carry ``null_columns`` (in
    spec order) next to the converted columns. Missing input columns read as NULL.
    """
    required = set(not_null if not_null is not None else [n for n, _ in spec])
    present = set(df.columns)
    cols: list[Column] = []
    bad: list[Column] = []
    for name, type_ in spec:
        src = F.col(name) if name in present else F.lit(None)
        converted = src.try_cast(type_)
        cols.append(converted.alias(name))
        failed = converted.isNull() & (src.isNotNull() | F.lit(name in required))
        bad.append(F.when(failed, F.lit(name)))
    marked = df.select(*cols, F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("null_columns"))
    valid = marked.where(F.size("null_columns") == 0).drop("null_columns")
    rejects = marked.where(F.size("null_columns") > 0)
    return valid, rejects
