"""IP address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import ColumnOrName, _col, split_jvm


def ip_to_long(c: ColumnOrName, strict: bool = False) -> Column:
    """Fold a dotted address into a 64-bit integer: ``acc = (acc << 8) | piece`` left to right.

    The text is split on '.' with trailing empty pieces dropped. Every piece must be ASCII digits,
    otherwise the result is NULL (white space, IPv6, words). Nothing else is validated: three or five
    pieces and pieces above 255 still fold, as the rule files expect. A piece too long for a bigint
    gives NULL instead of failing the job. With ``strict``, only four pieces of 0-255 fold.
    """
    text = _col(c)
    pieces = split_jvm(text, ".")
    all_digits = F.forall(pieces, lambda p: p.rlike(r"\A[0-9]+\z"))
    folded = F.aggregate(
        pieces,
        F.lit(0).cast("bigint"),
        lambda acc, p: F.shiftleft(acc, 8).bitwiseOR(p.try_cast("bigint")),
    )
    # Fast path for the common four-piece form, free of lambda functions so it stays in generated
    # code; shifting distributes over OR, so it equals the fold even for pieces above 255.
    parts = F.split(text, r"\.")
    v = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    four = (F.shiftleft(v[0], 24).bitwiseOR(F.shiftleft(v[1], 16))
            .bitwiseOR(F.shiftleft(v[2], 8)).bitwiseOR(v[3]))
    if strict:
        octets = r"\A(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z"
        return F.when(text.rlike(octets), four)
    return (F.when(text.rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\.*\z"), four)
            .when(all_digits, folded))
