"""Reading the sale dates typed into spreadsheet cells.

Four layouts are accepted: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``,
``d/M/yyyy`` and ``d/M/yyyy HH:mm:ss`` (day before month, four-digit year).
The layouts cannot overlap, so "first match wins" is the same as "the one
that matches".  The text is checked against the layouts with one regular
expression each, day-first text is rewritten in ISO order, and the ISO text
is cast with ``try_cast`` to ``timestamp_ntz``.  That cast is zone-free (the
result is the wall-clock time as typed, whatever the session time zone) and
returns null for an impossible date or time such as 31/02/2023 or 24:00:00.
The whole rule is one compact built-in expression that stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layouts.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "d/M/yyyy", "d/M/yyyy HH:mm:ss")

_ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_DAY_FIRST_LAYOUT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_timestamp_or_null(c: Column | str) -> Column:
    """Typed date text -> zone-free timestamp, midnight when no time is given; else null."""
    text = F.trim(_col(c))
    iso = F.when(text.rlike(_ISO_LAYOUT), text).when(
        text.rlike(_DAY_FIRST_LAYOUT), F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    )
    return iso.try_cast("timestamp_ntz")


def month_bucket(c: Column | str) -> Column:
    """Timestamp -> date of the first day of its calendar month."""
    return F.trunc(_col(c).cast("date"), "month")


def month_label(c: Column | str) -> Column:
    """Timestamp or date -> 'yyyy-MM'; text order equals time order.

    Cut from the date's ISO text, so no time zone is involved.
    """
    return F.substring(_col(c).cast("date").cast("string"), 1, 7)
