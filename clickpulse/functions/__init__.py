"""Column expressions shared by every job (all JVM-side built-ins)."""

from clickpulse.functions.columns import (
    CART_ACTIONS,
    EVENT_COLUMNS,
    action_count,
    item_of,
    parse_day,
    weekday_of,
)

__all__ = [
    "CART_ACTIONS",
    "EVENT_COLUMNS",
    "action_count",
    "item_of",
    "parse_day",
    "weekday_of",
]
