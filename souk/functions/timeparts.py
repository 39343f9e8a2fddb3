"""Time rules: ISO-8601 text to UTC, and calendar parts of a UTC time.

Record-log times are text such as ``2024-03-01T10:00:00Z``,
``2024-03-01T10:00:00.5+01:00`` or ``2024-03-01 10:00:00`` (no offset, read
as UTC). The conversion is done with arithmetic on ``timestamp_ntz`` values,
so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels, Monday first (weekday 0) through Sunday (weekday 6).
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

_LOCAL = r"^\s*(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)"
# An offset stands only behind a time and is at most 18 hours, as in ISO 8601 libraries.
_ZONE = r"(?:Z|z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?|[+-]18(?::?00)?)"
_OFFSET = r":\d{2}(?:\.\d+)?\s*(" + _ZONE + r")\s*\z"
_WHOLE = r"^\s*\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*" + _ZONE + r"?)?\s*\z"


def iso_to_utc(text: Column) -> Column:
    """ISO-8601 text to a UTC ``timestamp_ntz``; NULL when unparsable."""
    local = F.regexp_extract(text, _LOCAL, 1)
    offset = F.regexp_extract(text, _OFFSET, 1)
    wall = F.when(text.rlike(_WHOLE), local).try_cast("timestamp_ntz")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, r"[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) >= 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    shift = sign * (hours * 60 + minutes)
    return F.timestamp_add("MINUTE", -shift, wall)


def weekday_name(weekday: Column) -> Column:
    """Three-letter name of a weekday number (0 = Monday); NULL stays NULL."""
    return F.when(weekday.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday + 1))


def time_parts(ts: Column) -> dict[str, Column]:
    """Date, hour, weekday (0 = Monday) and weekday name of a UTC time."""
    wd = F.weekday(ts)
    return {
        "date": F.to_date(ts),
        "hour": F.hour(ts),
        "weekday": wd,
        "weekday_name": weekday_name(wd),
    }
