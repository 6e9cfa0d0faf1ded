"""Scalar column expressions used across the registry models.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.  Several behave differently from a same-named Spark
function; each docstring says why the composition is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def to_day(c: str | Column) -> Column:
    """Date of a timestamp (drops the time of day)."""
    return F.to_date(col(c))


def day_name(c: str | Column) -> Column:
    """Full English weekday name ('Monday'); NULL for NULL.

    Spark's ``dayname`` abbreviates ('Mon'), so the long pattern is used.
    """
    return F.date_format(col(c), "EEEE")


_UNIT_TRUNC = {"minute": "minute", "hour": "hour", "day": "day"}
_UNIT_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def boundary_diff(unit: str, start: str | Column, end: str | Column) -> Column:
    """Signed number of ``unit`` boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the unit first, so 23:59:59 to 00:00:01 the
    next day counts 1 minute, 1 hour and 1 day, while 10:00:00 to 10:59:59
    counts 59 minutes and 0 hours.  Spark's ``timestampdiff`` counts whole
    elapsed units instead, which differs.  NULL when either side is NULL.
    """
    if unit not in _UNIT_TRUNC:
        raise ValueError(f"unsupported unit {unit!r}")
    s = F.date_trunc(_UNIT_TRUNC[unit], col(start).cast("timestamp_ntz"))
    e = F.date_trunc(_UNIT_TRUNC[unit], col(end).cast("timestamp_ntz"))
    seconds = F.unix_timestamp(e.cast("timestamp")) - F.unix_timestamp(s.cast("timestamp"))
    return (seconds / F.lit(_UNIT_SECONDS[unit])).cast("long")


def year_diff(start: str | Column, end: str | Column) -> Column:
    """Difference of calendar years (not completed years of age)."""
    return (F.year(col(end)) - F.year(col(start))).cast("long")


def earlier_of(a: str | Column, b: str | Column) -> Column:
    """``a`` when ``a < b``, otherwise ``b``; NULL whenever ``b`` is NULL.

    Unlike ``least``, a NULL ``b`` is not skipped.
    """
    return F.when(col(a) < col(b), col(a)).otherwise(col(b))


def zero_pad(c: str | Column, width: int = 7) -> Column:
    """Integer as decimal text, left-padded with '0' to ``width``, never cut.

    Spark's ``lpad`` truncates longer values, so it is applied only to shorter
    ones.  NULL stays NULL.
    """
    text = col(c).cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def concat_parts(*parts: str | Column, sep: str = "/") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col(p))
    return F.concat(*pieces)


def first_token(c: str | Column, sep: str = " ") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(col(c), sep, 1)


def replace_value(c: str | Column, old: str, new: str) -> Column:
    """Replace whole values equal to ``old`` by ``new``; other values stay."""
    return F.when(col(c) == F.lit(old), F.lit(new)).otherwise(col(c))


def contains(c: str | Column, fragment: str, ignore_case: bool = False) -> Column:
    """Substring test, case-sensitive unless ``ignore_case``; NULL input gives NULL (no match)."""
    if ignore_case:
        return F.lower(col(c)).contains(fragment.lower())
    return col(c).contains(fragment)


def first_match(rules: list[tuple[Column, str]], default: str | None = None) -> Column:
    """Searched CASE: the label of the first rule whose condition holds."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else NULL (never 0)."""
    return F.when(cond, F.lit(1)).cast("int")


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text with an exact pattern; NULL when it does not fit."""
    return F.try_to_timestamp(col(c), F.lit(fmt)).cast("date")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col(c).cast("date"), "month")
