"""Column expressions shared by the operators."""

from patentscope.functions.columns import (
    WHITE_SPACE_CLASS,
    fallback_label,
    first_present,
    full_name,
    iso_date_text,
    percent_half_up,
    strict_iso_date,
    strip_white_space,
    year_or_zero,
)

__all__ = [
    "WHITE_SPACE_CLASS",
    "fallback_label",
    "first_present",
    "full_name",
    "iso_date_text",
    "percent_half_up",
    "strict_iso_date",
    "strip_white_space",
    "year_or_zero",
]
