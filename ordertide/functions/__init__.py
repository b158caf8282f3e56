"""Column expressions shared by the operators.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from ordertide.functions.money import line_amount
from ordertide.functions.payload import customer_order, with_parsed
from ordertide.functions.time import (
    BUSINESS_OFFSET_SECONDS,
    event_time_reason,
    local_date,
    local_hour_start,
    millis_between,
    parse_event_time,
    seconds_between,
)

__all__ = [
    "BUSINESS_OFFSET_SECONDS",
    "customer_order",
    "event_time_reason",
    "line_amount",
    "local_date",
    "local_hour_start",
    "millis_between",
    "parse_event_time",
    "seconds_between",
    "with_parsed",
]
