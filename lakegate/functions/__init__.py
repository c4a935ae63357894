"""Column expressions shared by the jobs."""

from lakegate.functions.parsing import (
    money,
    parse_date,
    parse_signed_int,
    parse_timestamp,
    parse_timestamp_strict,
    timestamp_text_is_invalid,
    whole_seconds,
)

__all__ = [
    "money",
    "parse_date",
    "parse_signed_int",
    "parse_timestamp",
    "parse_timestamp_strict",
    "timestamp_text_is_invalid",
    "whole_seconds",
]
