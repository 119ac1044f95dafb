"""Dates and times written as text, in several formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release-date formats seen in box-office exports, tried in this order. The first
# three-letter-month and the slashed two-digit forms carry a two-digit year.
MOVIE_DATE_FORMATS = (
    "d-MMM-yy",
    "dd-MMM-yy",
    "yyyy-MM-dd",
    "MMMM, yyyy",
    "MM/dd/yy",
    "MM/dd/yyyy",
    "MMMM d, yyyy",
)

# Formats of the catalog's date_added field.
CATALOG_DATE_FORMATS = ("MMMM d, yyyy", "yyyy-MM-dd")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# What each part of a format must look like. The parser alone would take month names in
# any letter case and numbers with extra digits.
FORMAT_PARTS = {"yyyy": "[0-9]{4}", "yy": "[0-9]{2}", "MMMM": "[A-Z][a-z]+",
                "MMM": "[A-Z][a-z]{2}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "d": "[0-9]{1,2}"}


def format_shape(fmt: str) -> str:
    """A pattern for the whole text of a date in format ``fmt``."""
    return "^" + re.sub("[A-Za-z]+", lambda part: FORMAT_PARTS[part[0]], fmt) + "$"


def has_two_digit_year(fmt: str) -> bool:
    """True for a date format whose year has two digits ('yy')."""
    return "yy" in fmt and "yyy" not in fmt


def fix_century(date: Column, max_year: int = 2024) -> Column:
    """Move a date whose year is past ``max_year`` back by 100 years.

    Two-digit years parse into 20yy; this restores 19yy for years that cannot be
    releases yet.
    """
    return F.when(F.year(date) > max_year, F.add_months(date, -1200)).otherwise(date)


def parse_date(
    text: str | Column,
    formats: tuple[str, ...] | list[str],
    max_year: int | None = None,
) -> Column:
    """First format that parses the whole (trimmed) text wins; no match gives NULL.

    With ``max_year`` set, dates parsed from a two-digit-year format are passed
    through :func:`fix_century`; four-digit years are never changed.
    """
    value = F.trim(_col(text))
    parsed = []
    for fmt in formats:
        d = F.when(value.rlike(format_shape(fmt)), F.try_to_date(value, fmt))
        if max_year is not None and has_two_digit_year(fmt):
            d = fix_century(d, max_year)
        parsed.append(d)
    return F.coalesce(*parsed)


def date_parts(df, col: str, prefix: str | None = None):
    """Add year and month columns of a date column."""
    p = prefix if prefix is not None else f"{col}_"
    return df.withColumns({f"{p}year": F.year(col), f"{p}month": F.month(col)})


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed number of days from start to end; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def utc_instant(wall_clock: str | Column) -> Column:
    """A zone-less timestamp (timestamp_ntz) read as UTC, as an instant (timestamp).

    The conversion does not depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(wall_clock).cast("string"), F.lit("Z")))


def parse_utc_time(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or ISO 'yyyy-MM-ddTHH:mm:ssZ' text as a UTC instant."""
    t = _col(text)
    return F.coalesce(
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
