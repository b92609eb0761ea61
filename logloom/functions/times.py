"""Time parsing for web-server logs and ad request dates.

All expressions here are independent of ``spark.sql.session.timeZone``: instants are carried as
``timestamp_ntz`` wall times and shifted by explicit offsets, so the same input renders the same
text in every session.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import ColumnOrName, _col

# English month abbreviations in calendar order, as web servers write them.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# [dd/MMM/yyyy:HH:mm:ss Z], e.g. [10/Nov/2016:00:01:02 +0800]
BRACKET_TIME = r"^\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])([01]\d|2[0-3])([0-5]\d)\]$"

# yyyy-MM-dd HH:mm:ss with an optional fraction, or yyyy/MM/dd HH:mm:ss
DASH_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?$"
SLASH_TIME = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def zone_offset_minutes(zone: str) -> int:
    """Minutes east of UTC for a fixed zone written ``+HH:MM``, ``-HHMM``, ``UTC`` or ``Z``."""
    if zone.upper() in ("UTC", "Z", "GMT"):
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", zone)
    if not m:
        raise ValueError(f"zone must be a fixed offset such as +08:00, got {zone!r}")
    minutes = int(m.group(2)) * 60 + int(m.group(3))
    return minutes if m.group(1) == "+" else -minutes


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _wall_time(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """A valid wall time or NULL; impossible dates and out-of-range clock fields give NULL."""
    ok = (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def bracket_time_wall(c: ColumnOrName, zone: str = "+08:00") -> Column:
    """Parse ``[dd/MMM/yyyy:HH:mm:ss Z]`` and return the instant's wall time at ``zone``.

    The result is a ``timestamp_ntz``; NULL when the text is not a valid bracketed time. The text is
    validated by one regex and cut by one split, which keeps the expression small: log parsers use
    it in several places of one plan.
    """
    text = _col(c)
    # "[02/Mar/2026:00:09:27 +0800]" -> "", "02", "Mar", "2026", "00", "09", "27", "+0800", ""
    part = F.split(text, r"[\[/: \]]")

    def p(i: int) -> Column:
        return F.get(part, i)

    mon = p(2)
    pos = F.instr(F.lit(MONTHS), mon)
    month = F.when((pos > 0) & ((pos - 1) % 3 == 0), (pos + 2) / 3)
    wall = _wall_time(_int(p(3)), _int(month), _int(p(1)), _int(p(4)), _int(p(5)), _int(p(6)))
    zone_text = p(7)
    offset = ((_int(F.substring(zone_text, 2, 2)) * 60 + _int(F.substring(zone_text, 4, 2)))
              * F.when(F.startswith(zone_text, F.lit("-")), -1).otherwise(1))
    shift = F.lit(zone_offset_minutes(zone)) - offset
    return F.when(text.rlike(BRACKET_TIME), F.timestamp_add("MINUTE", shift, wall))


def bracket_time_text(c: ColumnOrName, zone: str = "+08:00", on_error: str = "null") -> Column:
    """``[dd/MMM/yyyy:HH:mm:ss Z]`` rendered as ``yyyy-MM-dd HH:mm:ss`` at ``zone``.

    An invalid time gives NULL, or with ``on_error="epoch"`` the epoch rendered at ``zone`` (the
    behaviour of log cleaners that fall back to time 0).
    """
    text = F.date_format(bracket_time_wall(c, zone), WALL_FORMAT)
    if on_error == "epoch":
        epoch = F.timestamp_add("MINUTE", F.lit(zone_offset_minutes(zone)),
                                F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        return F.coalesce(text, F.date_format(epoch, WALL_FORMAT))
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'epoch'")
    return text


def day_key(time_text: ColumnOrName) -> Column:
    """``yyyy-MM-dd ...`` to ``yyyyMMdd``: the first ten characters without hyphens."""
    return F.replace(F.substring(_col(time_text), 1, 10), F.lit("-"), F.lit(""))


def request_wall_time(c: ColumnOrName) -> Column:
    """Local wall time of an ad request date, or NULL.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` (optionally with a fraction of a second, which is ignored for
    the hour and day) and ``yyyy/MM/dd HH:mm:ss``.
    """
    text = _col(c)

    def parse(pattern: str) -> Column:
        g = [_int(F.regexp_extract(text, pattern, i)) for i in range(1, 7)]
        return F.when(text.rlike(pattern), _wall_time(*g))

    return F.coalesce(parse(DASH_TIME), parse(SLASH_TIME))
