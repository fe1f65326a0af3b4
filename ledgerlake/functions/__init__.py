"""Scalar column expressions: lenient casts, rounding and period bounds."""

from ledgerlake.functions.casts import (
    as_text,
    cents,
    date_prefix,
    decimal_double,
    format_day,
    parse_day,
    rounded_amount,
    sale_date_text,
    sum_to_cent,
    truncating_int,
)
from ledgerlake.functions.period import (
    PERIOD_MONTHS,
    as_date,
    period_end,
    period_end_col,
    period_start,
    period_start_col,
)

__all__ = [
    "PERIOD_MONTHS",
    "as_date",
    "as_text",
    "cents",
    "date_prefix",
    "decimal_double",
    "format_day",
    "parse_day",
    "period_end",
    "period_end_col",
    "period_start",
    "period_start_col",
    "rounded_amount",
    "sale_date_text",
    "sum_to_cent",
    "truncating_int",
]
