"""Column expressions shared by the operators. All are Spark built-ins, so they stay in codegen."""

from wattline.functions.dates import (
    as_date, day_prefix, format_day, month_of, month_to_date, parse_day, target_date, valid_day,
    valid_month,
)
from wattline.functions.numbers import (
    parse_bigint, parse_decimal, previous_count, safe_ratio, valid_bigint, valid_decimal,
)
from wattline.functions.text import check_status, failure_reason, field

__all__ = [
    "as_date", "day_prefix", "format_day", "month_of", "month_to_date", "parse_day",
    "target_date", "valid_day", "valid_month", "parse_bigint", "parse_decimal", "previous_count",
    "safe_ratio", "valid_bigint", "valid_decimal", "check_status", "failure_reason", "field",
]
