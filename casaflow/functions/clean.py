"""Cleaning rules that turn display text into typed columns.

Each function returns a Column, so the rules stay inside Spark's generated
code.  ``strict=True`` makes an unreadable value fail the job, as the
original transformation did; ``strict=False`` gives NULL instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of the amenity flags, matched case-sensitively anywhere in the
# joined detail text: garage, basement and lift.
GARAGE_KEYWORD = "Garagem"
BASEMENT_KEYWORD = "Cave"
LIFT_KEYWORD = "com elevador"

# Patterns of the numeric fields: the room count follows a 'T', the size is a
# run of digits, one ASCII space and the square-metre sign.
ROOMS_PATTERN = r"T([0-9]+)"
SQM_PATTERN = r"([0-9]+) m²"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(text: Column, strict: bool = False, what: str = "value") -> Column:
    """Read digit text as a 32-bit integer.

    Lenient mode gives NULL for empty text or overflow.  Strict mode raises
    on those, but keeps NULL input NULL.
    """
    lenient = text.try_cast("int")
    if not strict:
        return lenient
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(
            lenient,
            F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), text, F.lit("'"))).cast(
                "int"
            ),
        )
    )


def detail_text(detail: str | Column = "detail") -> Column:
    """Feature phrases joined with one space; NULL stays NULL, [] gives ''."""
    return F.array_join(_col(detail), " ")


def price(price_text: str | Column = "price", strict: bool = False) -> Column:
    """Rent in whole euros: every non-digit removed, the rest read as an int."""
    digits = F.regexp_replace(_col(price_text), r"[^0-9]", "")
    return as_int(digits, strict, "price")


def rooms(text: str | Column, strict: bool = False) -> Column:
    """Digits after the first 'T' that is followed by a digit; T0 is 0."""
    return as_int(F.regexp_extract(_col(text), ROOMS_PATTERN, 1), strict, "rooms")


def sqm(text: str | Column, strict: bool = False) -> Column:
    """First run of digits followed by ' m²'; '1.200 m²' reads as 200."""
    return as_int(F.regexp_extract(_col(text), SQM_PATTERN, 1), strict, "size")


def has_garage(text: str | Column) -> Column:
    return _col(text).contains(GARAGE_KEYWORD)


def is_cave(text: str | Column) -> Column:
    return _col(text).contains(BASEMENT_KEYWORD)


def has_lift(text: str | Column) -> Column:
    return _col(text).contains(LIFT_KEYWORD)


def listing_year(ts: str | Column = "scraped_at") -> Column:
    """Calendar year of collection (not of publication), as bigint."""
    return F.year(_col(ts)).cast("bigint")


def listing_month(ts: str | Column = "scraped_at") -> Column:
    """Calendar month of collection, as bigint."""
    return F.month(_col(ts)).cast("bigint")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time.

    Built from text, so neither the Python process's time zone nor the
    session's time zone can shift it (a literal from a ``datetime`` object
    is a zoned timestamp).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def calendar_date(value: dt.date) -> Column:
    """A ``date`` literal, built from text."""
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")
