"""Column expressions shared by the operators: JSON value rules, time rules, quote math."""

from tickline.functions.json_values import (
    bigint_rule,
    decimal_rule,
    is_json_string,
    json_text,
    trim_ws,
)
from tickline.functions.timestamps import parse_exchange_time

__all__ = [
    "bigint_rule",
    "decimal_rule",
    "is_json_string",
    "json_text",
    "trim_ws",
    "parse_exchange_time",
]
