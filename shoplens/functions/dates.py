"""Date handling for landing text.

Landing dates are ``yyyy-MM-dd`` text with a small share of malformed or impossible
values (``2025/03/07``, ``20250611``, ``2025-02-30``, blanks, ``n/a``). Every query reads them
strictly: anything that is not a valid ``yyyy-MM-dd`` date becomes NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text shape of a landing date: four, two and two digits joined by hyphens.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text (or a date) to a date; NULL when it is not a valid date.

    The text must have exactly the ``yyyy-MM-dd`` shape (no blanks, single digits or other
    separators); ``try_cast`` then rejects impossible days such as 2025-02-30. This is
    cheaper per row than pattern-based parsing and stays inside generated code.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` text of a strictly parsed date; NULL when the date is invalid."""
    text = _col(c).cast("string")
    return F.when(parse_date(text).isNotNull(), F.substring(text, 1, 7))


def month_index(ym: Column | str) -> Column:
    """Months since 0000-01 for ``yyyy-MM`` text, so that month arithmetic is integer arithmetic."""
    ym = _col(ym)
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def microseconds(ts: Column | str) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, whatever the session's zone."""
    ts = _col(ts)
    minutes = (F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
