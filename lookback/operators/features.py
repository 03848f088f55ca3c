"""Feature engineering on the joined flight-weather table.

The feature table is flat. Its columns, in order:

* ``origin_id``, ``dest_id`` as text, so the encoder treats airports as
  categories;
* the flight's calendar parts: ``dep_hour``, ``arr_hour``, then (when switched
  on) months, week-of-month days and years of departure and arrival;
* ``label``: 1 when the arrival delay reaches the threshold;
* for every kept slot, in slot order: ``<slot>_temp_c``, ``<slot>_sky``,
  ``<slot>_visibility``, ``<slot>_wind_speed``, ``<slot>_precip``;
* for every kept slot: the reading's calendar parts (``<slot>_year`` ... and
  always ``<slot>_hour``);
* for every weather-type flag, for every kept slot: ``<slot>_<flag>``.

Slots run ``wo_00h`` .. ``wo_<a>h`` then ``wd_00h`` .. ``wd_<b>h``. Everything is
built in single ``select`` calls so the plan stays small however many slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.functions.timeparts import week_of_month_day
from lookback.operators.sampling import number_copies
from lookback.schemas import LOOKBACK_HOURS, slot_name

DEFAULT_THRESHOLD = 15
DEFAULT_ORIGIN_RANGE = 2
DEFAULT_DEST_RANGE = 5

# Present-weather codes that become 0/1 features, matched as literal,
# case-sensitive substrings, with their feature names.
WEATHER_TYPE_FLAGS = (
    ("RA", "ra"),
    ("SN", "sn"),
    ("FG+", "fg_plus"),
    ("WIND", "wind"),
    ("FZDZ", "fzdz"),
    ("FZRA", "fzra"),
    ("FZFG", "fzfg"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_expr(delay: Column | str = "delay_min", threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when the delay is at least ``threshold`` minutes, else 0 (null gives 0)."""
    return F.when(_col(delay) >= threshold, F.lit(1)).otherwise(F.lit(0))


# Tells flights with equal features apart; never a feature itself.
FLIGHT_KEY = "flight_key"
FLIGHT = "flight"


def delay_label(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """origin_id, dest_id, dep_ts, delay_min and ``label``."""
    return df.select("origin_id", "dest_id", "dep_ts", "delay_min", label_expr("delay_min", threshold).alias("label"))


def flight_calendar_features(df: DataFrame) -> DataFrame:
    """Hour, week-of-month day, month and year of departure and arrival."""
    parts = []
    for prefix, ts in (("dep", "dep_ts"), ("arr", "arr_ts")):
        parts += [
            F.hour(ts).alias(f"{prefix}_hour"),
            week_of_month_day(ts).alias(f"{prefix}_week_day"),
            F.month(ts).alias(f"{prefix}_month"),
            F.year(ts).alias(f"{prefix}_year"),
        ]
    return df.select("origin_id", "dest_id", "dep_ts", "arr_ts", *parts)


def weather_type_flag_columns(text: Column | str, prefix: str = "") -> list[Column]:
    """Seven 0/1 flags for a present-weather text; null or empty sets none."""
    t = _col(text)
    return [
        F.when(t.contains(code), F.lit(1)).otherwise(F.lit(0)).alias(f"{prefix}{name}")
        for code, name in WEATHER_TYPE_FLAGS
    ]


def check_range(value: int | None, name: str, hours: int = LOOKBACK_HOURS) -> None:
    if value is not None and not (0 <= int(value) < hours):
        raise ValueError(f"{name} must be None or between 0 and {hours - 1}, got {value}")


def kept_slots(origin_range: int | None, dest_range: int | None) -> list[str]:
    """Slot columns kept for the ranges: ``None`` keeps no slot of that side."""
    check_range(origin_range, "origin_range")
    check_range(dest_range, "dest_range")
    origin = [] if origin_range is None else [slot_name("origin", s) for s in range(origin_range + 1)]
    dest = [] if dest_range is None else [slot_name("destination", s) for s in range(dest_range + 1)]
    return origin + dest


def select_hour_slots(
    df: DataFrame, origin_range: int | None = DEFAULT_ORIGIN_RANGE, dest_range: int | None = DEFAULT_DEST_RANGE
) -> DataFrame:
    """Slots within the ranges (the anchor hour and the N hours before it),
    then the flight columns."""
    slots = kept_slots(origin_range, dest_range)
    return df.select(*slots, "origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min")


def feature_table(
    joined: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    origin_range: int | None = DEFAULT_ORIGIN_RANGE,
    dest_range: int | None = DEFAULT_DEST_RANGE,
    year: bool = True,
    month: bool = False,
    day: bool = False,
    keyed: bool = False,
    keep_flight: bool = False,
) -> DataFrame:
    """The flat feature table described in the module docstring.

    ``keep_flight`` adds ``flight``, a struct of the flight's airports and exact
    times, which is not a feature.

    ``keyed`` adds ``flight_key``, a hash of the flight's airports, exact times,
    delay and its number among equal flights: each draws for itself when sampled.

    ``year``, ``month`` and ``day`` switch the calendar parts of both the flight
    times and the readings; hours always stay."""
    slots = kept_slots(origin_range, dest_range)
    cols: list[Column] = [
        F.col("origin_id").cast("string").alias("origin_id"),
        F.col("dest_id").cast("string").alias("dest_id"),
        F.hour("dep_ts").alias("dep_hour"),
        F.hour("arr_ts").alias("arr_hour"),
    ]
    if month:
        cols += [F.month("dep_ts").alias("dep_month"), F.month("arr_ts").alias("arr_month")]
    if day:
        cols += [week_of_month_day("dep_ts").alias("dep_week_day"), week_of_month_day("arr_ts").alias("arr_week_day")]
    if year:
        cols += [F.year("dep_ts").alias("dep_year"), F.year("arr_ts").alias("arr_year")]
    cols.append(label_expr("delay_min", threshold).alias("label"))
    for s in slots:
        r = F.col(s)
        cols += [
            r["temp_c"].alias(f"{s}_temp_c"),
            r["sky"].alias(f"{s}_sky"),
            r["visibility"].alias(f"{s}_visibility"),
            r["wind_speed"].alias(f"{s}_wind_speed"),
            r["precip"].alias(f"{s}_precip"),
        ]
    for s in slots:
        ts = F.col(s)["obs_ts"]
        if year:
            cols.append(F.year(ts).alias(f"{s}_year"))
        if month:
            cols.append(F.month(ts).alias(f"{s}_month"))
        if day:
            cols.append(F.dayofweek(ts).alias(f"{s}_weekday"))
        cols.append(F.hour(ts).alias(f"{s}_hour"))
    for code, name in WEATHER_TYPE_FLAGS:
        for s in slots:
            text = F.col(s)["weather_type"]
            cols.append(F.when(text.contains(code), F.lit(1)).otherwise(F.lit(0)).alias(f"{s}_{name}"))
    if keep_flight:
        cols.append(F.struct("origin_id", "dest_id", "dep_ts", "arr_ts").alias(FLIGHT))
    if keyed:
        cols.append(F.xxhash64("origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min").alias(FLIGHT_KEY))
        numbered = number_copies(joined.select(*cols), "_copy")
        return numbered.withColumn(FLIGHT_KEY, F.xxhash64(FLIGHT_KEY, "_copy")).drop("_copy")
    return joined.select(*cols)


def feature_roles(df: DataFrame, label: str = "label") -> tuple[list[str], list[str]]:
    """Text columns (categorical) and numeric columns (every integer or
    floating column except the label), in table order."""
    numeric_types = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    text = [c for c, t in df.dtypes if t == "string"]
    numeric = [c for c, t in df.dtypes if t in numeric_types and c != label]
    return text, numeric


def weather_calendar_features(weather: DataFrame) -> DataFrame:
    """Year, month, weekday (Sunday 1 .. Saturday 7) and hour of each reading."""
    return weather.select(
        "airport_id",
        "obs_ts",
        F.year("obs_ts").alias("year"),
        F.month("obs_ts").alias("month"),
        F.dayofweek("obs_ts").alias("weekday"),
        F.hour("obs_ts").alias("hour"),
    )
