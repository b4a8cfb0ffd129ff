"""Typed, total column expressions: parsers, casts and text renderings."""

from starmart.functions.parse import (
    days_after,
    decimal_text_to_int,
    double_text,
    is_whole,
    parse_decimal_text,
    parse_int_text,
    parse_packed_date,
    row_json,
    truncate_to,
    value_text,
    whole_to_int,
)

__all__ = [
    "days_after",
    "decimal_text_to_int",
    "double_text",
    "is_whole",
    "parse_decimal_text",
    "parse_int_text",
    "parse_packed_date",
    "row_json",
    "truncate_to",
    "value_text",
    "whole_to_int",
]
