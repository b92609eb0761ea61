"""Text column helpers shared by the log parsers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_jvm(c: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator the way ``java.lang.String.split`` does.

    Trailing empty tokens are dropped, so ``"a,,b,,"`` gives ``a, "", b``; an empty string gives one
    empty token and a string of only separators gives none. Spark's own ``split`` keeps trailing
    empties, which is why the separators at the end are stripped first. NULL stays NULL.
    """
    text = _col(c)
    pattern = re.escape(sep)
    # The regex only runs for the rare text that ends with a separator.
    stripped = F.when(text.endswith(sep), F.regexp_replace(text, f"(?:{pattern})+\\z", "")
                      ).otherwise(text)
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern)))


def token(tokens: Column, index: int) -> Column:
    """0-based element of an array, NULL when the array is shorter (never raises under ANSI)."""
    return F.get(tokens, index)


def unquote(c: ColumnOrName) -> Column:
    """Remove every double quote from a field, as the log cleaners do."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))
