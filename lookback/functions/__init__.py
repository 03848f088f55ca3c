"""Column expressions used by the operators."""

from lookback.functions.draws import bucket_draw, uniform_draw
from lookback.functions.timeparts import (
    add_hours,
    add_seconds,
    floor_hour,
    hhmm_timestamp,
    int_div,
    week_of_month_day,
    yyyymmdd_hour_timestamp,
)
from lookback.functions.tokens import (
    parse_number,
    precip_value,
    sky_code,
    weather_type_clean,
    wind_speed_value,
)

__all__ = [
    "add_hours",
    "add_seconds",
    "bucket_draw",
    "floor_hour",
    "hhmm_timestamp",
    "int_div",
    "parse_number",
    "precip_value",
    "sky_code",
    "uniform_draw",
    "weather_type_clean",
    "week_of_month_day",
    "wind_speed_value",
    "yyyymmdd_hour_timestamp",
]
