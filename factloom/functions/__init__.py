"""Column expressions used by the jobs: dates, bit masks, JSON properties, text parsing."""

from .columns import (
    as_date,
    bit_weight,
    bits32,
    contains_code,
    date_lit,
    day_range,
    event_day,
    json_object,
    minutes_played,
    month_start,
    ts_in_days,
    ts_on_day,
    yyyymmdd,
)

__all__ = [
    "as_date",
    "bit_weight",
    "bits32",
    "contains_code",
    "date_lit",
    "day_range",
    "event_day",
    "json_object",
    "minutes_played",
    "month_start",
    "ts_in_days",
    "ts_on_day",
    "yyyymmdd",
]
