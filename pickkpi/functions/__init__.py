"""Scalar ``Column -> Column`` functions; all are JVM built-ins, no UDFs."""

from pickkpi.functions.dates import (
    business_date,
    date_key_of,
    decode_pick_date,
    decode_pick_hour,
    decode_pick_minute,
    prev_year_same_day,
)
from pickkpi.functions.measures import (
    container_order_key,
    level_value,
    line_picks,
    line_volume,
    parse_decimal,
    relative_delta,
    round_half_even,
    route_key,
    safe_ratio,
    stop_list_key,
    unpacked_flag,
)

__all__ = [
    "container_order_key",
    "date_key_of",
    "decode_pick_date",
    "decode_pick_hour",
    "decode_pick_minute",
    "level_value",
    "line_picks",
    "line_volume",
    "parse_decimal",
    "prev_year_same_day",
    "relative_delta",
    "round_half_even",
    "route_key",
    "safe_ratio",
    "stop_list_key",
    "unpacked_flag",
]
