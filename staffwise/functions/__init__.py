"""Column helpers: names, text folding, blanks, calendar names, exact arithmetic."""

from staffwise.functions.columns import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    completed_months,
    wide_sum,
    contains_text,
    decimal_lit,
    ends_with_text,
    fold,
    full_name,
    is_blank,
    month_name,
    month_number,
    parse_strict_date,
    rounded_ratio,
    starts_with_text,
    weekday_number,
)

__all__ = [
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "completed_months",
    "wide_sum",
    "contains_text",
    "decimal_lit",
    "ends_with_text",
    "fold",
    "full_name",
    "is_blank",
    "month_name",
    "month_number",
    "parse_strict_date",
    "rounded_ratio",
    "starts_with_text",
    "weekday_number",
]
