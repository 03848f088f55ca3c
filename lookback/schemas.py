"""Declared schemas and column lists shared by the readers and operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw flight record columns in file order, with the types they are bound to.
FLIGHT_RECORD_TYPES: dict[str, T.DataType] = {
    "fl_date": T.DateType(),
    "op_carrier": T.StringType(),
    "op_carrier_fl_num": T.IntegerType(),
    "origin_airport_id": T.LongType(),
    "dest_airport_id": T.LongType(),
    "crs_dep_time": T.IntegerType(),
    "crs_elapsed_time": T.DoubleType(),
    "arr_delay_new": T.DoubleType(),
    "cancelled": T.DoubleType(),
    "diverted": T.DoubleType(),
    "weather_delay": T.DoubleType(),
    "nas_delay": T.DoubleType(),
}
# The blank 13th column of the raw flight files, carried as read.
BLANK_FLIGHT_COLUMN = "_c12"

FLIGHT_DELAY_COLUMNS = ("arr_delay_new", "weather_delay", "nas_delay")
FLIGHT_FLAG_COLUMNS = ("cancelled", "diverted")

# Raw weather columns: identifiers are typed, every measure stays text.
WEATHER_ID_TYPES: dict[str, T.DataType] = {
    "wban": T.LongType(),
    "obs_date": T.IntegerType(),
    "obs_time": T.IntegerType(),
}
WEATHER_MEASURE_COLUMNS = (
    "dry_bulb_celsius",
    "sky_condition",
    "visibility",
    "wind_speed",
    "weather_type",
    "hourly_precip",
)
WEATHER_USED_COLUMNS = tuple(WEATHER_ID_TYPES) + WEATHER_MEASURE_COLUMNS

STATION_TYPES: dict[str, T.DataType] = {
    "airport_id": T.LongType(),
    "wban": T.LongType(),
    "time_zone": T.IntegerType(),
}

# Fields of one hourly weather reading, in struct order.
READING_FIELDS = (
    "airport_id",
    "obs_ts",
    "temp_c",
    "sky",
    "visibility",
    "wind_speed",
    "weather_type",
    "precip",
)
READING_STRUCT = T.StructType(
    [
        T.StructField("airport_id", T.LongType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("sky", T.StringType()),
        T.StructField("visibility", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("weather_type", T.StringType()),
        T.StructField("precip", T.DoubleType()),
    ]
)

FLIGHT_COLUMNS = ("origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min")

LOOKBACK_HOURS = 12


def slot_name(side: str, slot: int) -> str:
    """Column name of a weather slot: ``wo_03h`` is the origin reading three hours
    before departure, ``wd_00h`` the destination reading at the arrival hour."""
    prefix = {"origin": "wo", "destination": "wd"}[side]
    return f"{prefix}_{slot:02d}h"


def joined_columns(hours: int = LOOKBACK_HOURS) -> list[str]:
    """Column order of the joined flight-weather table."""
    origin = [slot_name("origin", s) for s in range(hours - 1, -1, -1)]
    dest = [slot_name("destination", s) for s in range(hours - 1, -1, -1)]
    return origin + ["origin_id", "dest_id", "dep_ts", "arr_ts"] + dest + ["delay_min"]
