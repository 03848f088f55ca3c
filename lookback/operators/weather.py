"""Weather cleaning and hourly resampling steps.

Readings arrive at irregular minutes (a routine report near minute 51-56,
specials at any minute, several in stormy hours) with text measures. The steps
clean the tokens, keep one reading per station and minute, average the day's
complete readings, impute missing measures with those day means, and only then
keep the earliest reading of each hour, stamped on the hour.

Each airport has exactly one station, so every per-airport step gives the same
rows when run per station and the result is attached to airports afterwards.
The steps take the key column as ``key`` (``"wban"`` or ``"airport_id"``); the
hourly build runs them per station, so a station shared by two airports is
cleaned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions.timeparts import int_div, yyyymmdd_hour_timestamp
from lookback.functions.tokens import (
    VARIABLE_WIND_VALUE,
    parse_number,
    precip_value,
    sky_code,
    weather_type_clean,
    wind_speed_value,
)
from lookback.schemas import WEATHER_USED_COLUMNS

MEASURES = ("temp_c", "visibility", "wind_speed", "precip")
# Survivor order among readings filed for the same minute.
TIE_ORDER = ("temp_c", "visibility", "wind_speed", "precip", "sky", "weather_type")


def select_weather_columns(df: DataFrame) -> DataFrame:
    """The nine raw columns the cleaning uses."""
    return df.select(*WEATHER_USED_COLUMNS)


def filter_used_stations(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Readings of stations serving an airport in ``airports``; rows unchanged.

    A semi join: each reading is kept once even when its station serves two
    airports."""
    return weather.join(airports.select("wban"), "wban", "left_semi")


def attach_airport(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Give each station row its airport; a shared station's rows go to both."""
    return df.join(airports.select("wban", "airport_id"), "wban")


def clean_weather_tokens(df: DataFrame, *keep: str) -> DataFrame:
    """Split the time and turn the text measures into values.

    Output: wban, obs_date, hour, minute, temp_c, sky, visibility, wind_speed
    (int, -1 for variable), weather_type, precip, plus ``airport_id`` first when
    the input has it, and the columns named in ``keep``."""
    lead = ["airport_id"] if "airport_id" in df.columns else []
    return df.select(
        *lead,
        "wban",
        "obs_date",
        int_div("obs_time", 100).alias("hour"),
        (F.col("obs_time") % 100).alias("minute"),
        parse_number("dry_bulb_celsius").alias("temp_c"),
        sky_code("sky_condition").alias("sky"),
        parse_number("visibility").alias("visibility"),
        wind_speed_value("wind_speed").alias("wind_speed"),
        weather_type_clean("weather_type").alias("weather_type"),
        precip_value("hourly_precip").alias("precip"),
        *keep,
    )


def dedup_readings(df: DataFrame, key: str = "wban") -> DataFrame:
    """One reading per (key, obs_date, hour, minute): the least by temp_c,
    visibility, wind_speed, precip, sky, weather_type, ascending, nulls last."""
    w = Window.partitionBy(key, "obs_date", "hour", "minute").orderBy(
        *[F.col(c).asc_nulls_last() for c in TIE_ORDER]
    )
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def _complete(df: DataFrame):
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
    return cond & (F.col("wind_speed") != VARIABLE_WIND_VALUE)


def daily_means(df: DataFrame, key: str = "wban") -> DataFrame:
    """Mean of each measure per (key, obs_date) over readings with all four
    measures present and wind not variable; days without one are absent."""
    return (
        df.where(_complete(df))
        .groupBy(key, "obs_date")
        .agg(*[F.avg(m).alias(f"mean_{m}") for m in MEASURES])
    )


def impute_daily_means(df: DataFrame, key: str = "wban") -> DataFrame:
    """Fill each missing measure with its day mean; drop days without a mean.

    The means are window aggregates over the day, so the rows need no join back
    to a separate aggregate. Variable wind (-1) stays; imputed wind may be
    fractional, so wind becomes a double."""
    day = Window.partitionBy(key, "obs_date")
    complete = _complete(df)
    with_means = df.withColumns(
        {f"_mean_{m}": F.avg(F.when(complete, F.col(m))).over(day) for m in MEASURES}
    )
    filled = with_means.where(F.col("_mean_temp_c").isNotNull()).withColumns(
        {m: F.coalesce(F.col(m).cast("double"), F.col(f"_mean_{m}")) for m in MEASURES}
    )
    return filled.drop(*[f"_mean_{m}" for m in MEASURES])


def first_reading_per_hour(df: DataFrame, key: str = "wban") -> DataFrame:
    """The reading with the lowest minute of each (key, obs_date, hour)."""
    w = Window.partitionBy(key, "obs_date", "hour").orderBy("minute")
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def hourly_timestamp(df: DataFrame) -> DataFrame:
    """Stamp each reading on its hour (``obs_ts``); rows with an invalid date or
    hour drop. Keeps the reading fields plus any ``wban``."""
    stamped = df.withColumn("obs_ts", yyyymmdd_hour_timestamp("obs_date", "hour"))
    return stamped.where(F.col("obs_ts").isNotNull())


def hourly_from_raw(raw: DataFrame, key: str = "wban") -> DataFrame:
    """Raw readings (the nine used columns) to one imputed reading per
    (key, hour).

    Exact copies are collapsed first by a distinct whose map-side partial
    aggregation shrinks any group of copies, however large, before it moves;
    they cannot change the result, since one reading per minute survives. The
    remaining rows are shuffled once by (key, obs_date), and the token parsing
    runs spread over those partitions rather than inside the scan tasks."""
    by_day = raw.dropDuplicates().repartition(key, "obs_date")
    tokens = clean_weather_tokens(by_day)
    return hourly_timestamp(
        first_reading_per_hour(impute_daily_means(dedup_readings(tokens, key), key), key)
    )


def reading_columns(df: DataFrame) -> DataFrame:
    """The eight fields of an hourly reading, typed as the joined table needs."""
    return df.select(
        F.col("airport_id").cast("long").alias("airport_id"),
        "obs_ts",
        F.col("temp_c").cast("double").alias("temp_c"),
        "sky",
        F.col("visibility").cast("double").alias("visibility"),
        F.col("wind_speed").cast("double").alias("wind_speed"),
        "weather_type",
        F.col("precip").cast("double").alias("precip"),
    )

