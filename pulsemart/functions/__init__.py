"""Column-level building blocks (parsing, time, keys, rounding, JSON)."""

from pulsemart.functions.columns import (
    age_in_years, cast_columns, clock_text, close_open_end, epoch_start, epoch_to_timestamp,
    format_clock, int_to_date, json_path, json_text, parse_integer,
    rounded_mean, season, shift_years, surrogate_key, time_of_day,
)

__all__ = [
    "age_in_years", "cast_columns", "clock_text", "close_open_end", "epoch_start",
    "epoch_to_timestamp", "format_clock", "int_to_date", "json_path", "json_text",
    "parse_integer", "rounded_mean", "season", "shift_years", "surrogate_key",
    "time_of_day",
]
