"""Scalar column expressions.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space: ASCII controls TAB..CR, NEXT LINE (U+0085) and every
# space, line and paragraph separator (general category Z, which covers
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
# The same class is valid in Java regular expressions and in RE2.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x85\p{Z}]"

# A grant date written strictly as yyyy-MM-dd: four-digit year, two-digit
# month and day, nothing before or after.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_white_space(c: Column) -> Column:
    """Remove Unicode white space from both ends only; inner spaces stay."""
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, a missing part taken as empty,
    then stripped at both ends.  Two missing parts give ''."""
    joined = F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    return strip_white_space(joined)


def strict_iso_date(c: Column) -> Column:
    """The date written in ``c`` when it is a real calendar date in strict
    yyyy-MM-dd layout; NULL for anything else (impossible days, other layouts,
    added times).  Never raises, also under ANSI mode."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def iso_date_text(d: Column) -> Column:
    """A date formatted as yyyy-MM-dd; NULL stays NULL."""
    return F.date_format(d, "yyyy-MM-dd")


def year_or_zero(d: Column) -> Column:
    """Calendar year of a date, 0 when the date is missing."""
    return F.coalesce(F.year(d), F.lit(0)).cast("int")


def fallback_label(prefix: str, key: Column) -> Column:
    """A readable stand-in such as 'Patent 123' for a missing text column."""
    return F.concat(F.lit(prefix), key)


def percent_half_up(part: str, total: str) -> Column:
    """100 * part / total rounded half up to two decimals, computed exactly on
    the integer columns ``part`` and ``total``; NULL when total is 0.

    floor(10000 * p / t + 1/2) / 100 == ((20000 * p + t) div (2 * t)) / 100,
    so no floating-point rounding enters before the final division.
    """
    return F.expr(f"CAST(((20000 * `{part}` + `{total}`) div nullif(2 * `{total}`, 0)) AS DOUBLE) / 100")


def first_present(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """The first of ``candidates`` that is a column of ``df``, else None."""
    columns = set(df.columns)
    for name in candidates:
        if name in columns:
            return name
    return None
