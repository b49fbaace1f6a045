"""Column expressions built from Spark's own functions (no Python UDFs)."""

from cohortlens.functions.columns import (
    age_band,
    all_equal_one,
    anchor_date,
    capped,
    country_from_region,
    days_between,
    in_window,
    is_missing_code,
    month_start,
    nullable_flag,
    parse_compact_date,
    parse_iso_date,
    parse_iso_date_prefix,
    percentage,
    ratio,
    round_half_even,
    sex_label,
    strip_spaces,
    whole_years,
)

__all__ = [
    "age_band",
    "all_equal_one",
    "anchor_date",
    "capped",
    "country_from_region",
    "days_between",
    "in_window",
    "is_missing_code",
    "month_start",
    "nullable_flag",
    "parse_compact_date",
    "parse_iso_date",
    "parse_iso_date_prefix",
    "percentage",
    "ratio",
    "round_half_even",
    "sex_label",
    "strip_spaces",
    "whole_years",
]
