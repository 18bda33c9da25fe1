"""Column expressions: calendar parts, price parsing, percentages and ratios."""

from shoplens.functions.expressions import (
    event_date,
    hour_start,
    percentage,
    price_to_number,
    revenue,
    rounded_ratio,
    weekday_name,
)

__all__ = [
    "event_date",
    "hour_start",
    "percentage",
    "price_to_number",
    "revenue",
    "rounded_ratio",
    "weekday_name",
]
