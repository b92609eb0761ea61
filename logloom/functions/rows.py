"""Row-level evaluation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every later use, and pushes filters below the
    projection by inlining it again. For parsers, where one costly expression (a split, a time
    parse) feeds many output columns and a reject filter, that multiplies the work per row and can
    push generated code past the JVM method limit. Producing the values through a one-element
    ``inline`` (a Generate node) keeps later projections and filters referring to the computed
    columns instead of re-deriving them. The row count is unchanged.
    """
    struct = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(struct)))
