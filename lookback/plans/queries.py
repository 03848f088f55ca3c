"""Named queries over a data folder holding ``flight_records``, ``weather_readings``
and ``airport_stations`` as Parquet.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
write (chunks, refreshes) write under the shared checkpoint folder and return
what they wrote, read back. Each function states what it returns; the work is
done by the operators and plans it calls.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lookback.operators import delay_summaries as ds
from lookback.operators import drift as dr
from lookback.operators import features as ft
from lookback.operators import flights as fl
from lookback.operators import latest as lt
from lookback.operators import quality as qa
from lookback.operators import reports as rp
from lookback.operators import sampling as sp
from lookback.operators import similar as sm
from lookback.operators import temporal as tp
from lookback.operators import weather as wx
from lookback.functions import tokens as tk
from lookback.functions.timeparts import add_seconds
from lookback.plans.preparation import Preparation
from lookback.plans.storage import checkpointed, run_folder
from lookback.schemas import BLANK_FLIGHT_COLUMN, FLIGHT_RECORD_TYPES
from lookback.sources.tables import flight_conversion_failures as conversion_failures_of
from lookback.sources.tables import read_weather_raw as read_weather_columns
from lookback.sources.tables import (
    AIRPORT_STATIONS,
    FLIGHT_RECORDS,
    WEATHER_READINGS,
    read_flight_records,
    read_stations,
    read_weather_records,
    table_path,
)

RAW_FLIGHT_COLUMNS = list(FLIGHT_RECORD_TYPES)


def _prep(spark: SparkSession, data_dir: str, **kwargs) -> Preparation:
    return Preparation.from_dir(spark, data_dir, **kwargs)


def _recent_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined table with only the hours that become features. A flight needs
    complete days all the same, so these are the same flights with the same
    readings, but the join moves a third of the weather."""
    hours = {"hours": ft.DEFAULT_ORIGIN_RANGE + 1, "dest_hours": ft.DEFAULT_DEST_RANGE + 1}
    return _prep(spark, data_dir, **hours).joined


def _raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flight_records(spark, table_path(data_dir, FLIGHT_RECORDS))


def _raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_columns(spark, table_path(data_dir, WEATHER_READINGS))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).stations


# -- reading ---------------------------------------------------------------


def read_flights_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flights bound by name to declared types; ``_c12`` as read."""
    return _raw_flights(spark, data_dir)


def read_weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine weather columns the cleaning uses, measures as stored text."""
    return _raw_weather(spark, data_dir)


# -- flight cleaning -------------------------------------------------------


def fill_missing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.fill_missing_delays(_raw_flights(spark, data_dir).select(*RAW_FLIGHT_COLUMNS))


def drop_missing_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.drop_missing_elapsed(_raw_flights(spark, data_dir).select(*RAW_FLIGHT_COLUMNS))


def filter_operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.filter_operated_flights(_raw_flights(spark, data_dir))


def dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).deduped


def join_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).with_stations


def departure_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_flights(spark, data_dir)
    return fl.departure_timestamp(raw).select("fl_date", "crs_dep_time", "dep_ts")


def arrival_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = _prep(spark, data_dir).timed
    return timed.select("fl_date", "crs_dep_time", "crs_elapsed_time", "tz_delta", "dep_ts", "arr_ts")


def build_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).flights


def build_airport_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).airports


# -- weather cleaning ------------------------------------------------------


def filter_used_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    records = read_weather_records(spark, table_path(data_dir, WEATHER_READINGS))
    cols = [
        "wban", "obs_date", "obs_time", "record_type", "dry_bulb_celsius", "sky_condition",
        "visibility", "wind_speed", "weather_type", "hourly_precip",
    ]
    return wx.filter_used_stations(records.select(*cols), prep.airports)


def clean_weather_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return wx.clean_weather_tokens(wx.attach_airport(prep.used_weather, prep.airports))


def _per_airport(prep: Preparation, station_rows: DataFrame, cols: list[str]) -> DataFrame:
    return wx.attach_airport(station_rows, prep.airports).select(*cols)


READING_STEP_COLUMNS = [
    "airport_id", "obs_date", "hour", "minute", "temp_c", "sky", "visibility", "wind_speed", "weather_type", "precip",
]


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return _per_airport(prep, wx.dedup_readings(prep.station_tokens), READING_STEP_COLUMNS)


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    means = wx.daily_means(wx.dedup_readings(prep.station_tokens))
    cols = ["airport_id", "obs_date", "mean_temp_c", "mean_visibility", "mean_wind_speed", "mean_precip"]
    return _per_airport(prep, means, cols)


def impute_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    imputed = wx.impute_daily_means(wx.dedup_readings(prep.station_tokens))
    return _per_airport(prep, imputed, READING_STEP_COLUMNS)


def first_reading_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    first = wx.first_reading_per_hour(wx.impute_daily_means(wx.dedup_readings(prep.station_tokens)))
    return _per_airport(prep, first, READING_STEP_COLUMNS)


def build_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).weather


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_weather(spark, data_dir)
    return raw.select(
        "wban",
        "obs_date",
        "obs_time",
        tk.parse_number("dry_bulb_celsius").alias("temp_c"),
        tk.parse_number("visibility").alias("visibility_mi"),
    )


def _token_map(raw: DataFrame, column: str, mapped, name: str) -> DataFrame:
    counts = raw.groupBy(column).agg(F.count("*").alias("readings"))
    return counts.select(column, mapped(F.col(column)).alias(name), "readings")


def sky_condition_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_map(_raw_weather(spark, data_dir), "sky_condition", tk.sky_code, "sky")


def wind_speed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_map(_raw_weather(spark, data_dir), "wind_speed", tk.wind_speed_value, "wind")


def precipitation_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_map(_raw_weather(spark, data_dir), "hourly_precip", tk.precip_value, "precip")


def weather_type_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_map(_raw_weather(spark, data_dir), "weather_type", tk.weather_type_clean, "weather_type_clean")


# -- lookback join ---------------------------------------------------------


def flight_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).day_keys.select("origin_id", "dest_id", "dep_ts", "arr_ts", "dep_date", "arr_date")


def day_history_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).buckets.select("airport_id", "bucket_date", "readings", "first_ts", "last_ts")


def complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.complete_days(_prep(spark, data_dir).buckets).select("airport_id", "bucket_date")


def origin_lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).with_origin.select(
        "origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min", "origin_history"
    )


def destination_lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).with_destination.select(
        "origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min", "origin_history", "dest_history"
    )


def build_flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).joined


def lookback_join_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir, coverage=tp.COVERAGE_WINDOW).joined


def flight_weather_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.flight_weather_long(_prep(spark, data_dir).joined)


def origin_late_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.origin_late_visibility(_prep(spark, data_dir).with_origin)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return rp.weather_coverage_gaps(prep.airports, prep.weather, tp.complete_days(prep.buckets))


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.fill_weather_gaps(_prep(spark, data_dir).weather)


def fill_outages_from_similar_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures of missing hours, estimated from the most similar airport."""
    prep = _prep(spark, data_dir)
    weather = checkpointed(spark, prep.weather, "hourly-weather")
    missing = rp.fill_weather_gaps(weather).where("age_hours > 0")
    return sm.fill_from_similar(weather, missing, sm.similar_airports(weather, prep.stations))


def weather_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    scheduled = fl.dedup_flights(fl.fill_missing_delays(prep.flights_raw).drop(BLANK_FLIGHT_COLUMN))
    return rp.weather_disruption_spells(prep.weather, fl.departure_timestamp(scheduled))


def weather_known_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with what both its airports had last reported by its departure."""
    prep = _prep(spark, data_dir)
    readings = lt.minute_timestamp(_per_airport(prep, wx.dedup_readings(prep.station_tokens), READING_STEP_COLUMNS))
    dest_now = add_seconds("dep_ts", F.col("tz_delta") * 3600).alias("dest_now")
    flights = fl.project_flights(prep.timed, dest_now)
    return lt.weather_known_at_departure(flights, readings)


def flights_dropped_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return rp.flights_dropped_by_join(prep.flights, tp.complete_days(prep.buckets))


# -- stored joined table ---------------------------------------------------


# -- features and model ----------------------------------------------------


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.delay_label(_prep(spark, data_dir).joined)


def flight_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.flight_calendar_features(_prep(spark, data_dir).joined)


def weather_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_weather(spark, data_dir)
    distinct = raw.select(tk.weather_type_clean("weather_type").alias("weather_type")).distinct()
    return distinct.select("weather_type", *ft.weather_type_flag_columns("weather_type"))


def weather_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.weather_calendar_features(_prep(spark, data_dir).weather)


def select_hour_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.select_hour_slots(_recent_weather(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.feature_table(_recent_weather(spark, data_dir))


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, checkpointed: the encoders make several passes."""
    return checkpointed(spark, ft.feature_table(_recent_weather(spark, data_dir)))


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rule_predictions(_prep(spark, data_dir).joined)


# -- reports ---------------------------------------------------------------


def delay_rate_by_origin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.delay_rate_by_origin_hour(_prep(spark, data_dir).flights)


def delay_rate_by_sky_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.delay_rate_by_sky_condition(_prep(spark, data_dir).joined)


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_delayed_routes(_prep(spark, data_dir).flights)


def airport_daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.airport_daily_weather_summary(_prep(spark, data_dir).weather)


def carrier_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.carrier_delay_summary(_prep(spark, data_dir).deduped)


def weather_delay_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.weather_delay_share_by_origin(_prep(spark, data_dir).with_stations)


def hub_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hub_hourly_traffic(_prep(spark, data_dir).flights)


def rolling_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme delays per airport over the last seven days, from
    stored daily summaries."""
    path = run_folder(spark, "delay-summaries")
    ds.store_summaries(_prep(spark, data_dir).flights, path)
    return ds.rolling_quantiles(ds.read_summaries(spark, path))


def storm_delay_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.storm_delay_lift(_prep(spark, data_dir).joined)


def approx_delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_delay_quantiles_by_origin(_prep(spark, data_dir).flights)


def approx_distinct_routes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_distinct_routes_by_day(_prep(spark, data_dir).flights)


def approx_late_share_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_late_share_sampled(_prep(spark, data_dir).joined)


# -- data quality ----------------------------------------------------------


def validate_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.validate_raw_flights(_raw_flights(spark, data_dir), _stations(spark, data_dir))


def quarantine_bad_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.quarantine_bad_flights(_raw_flights(spark, data_dir), _stations(spark, data_dir))


def validate_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.validate_raw_weather(_raw_weather(spark, data_dir))


def station_reporting_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.station_reporting_quality(read_weather_records(spark, table_path(data_dir, WEATHER_READINGS)))


def conflicting_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.conflicting_weather_readings(read_weather_records(spark, table_path(data_dir, WEATHER_READINGS)))


def flight_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight column, stored values that did not convert to its type."""
    return conversion_failures_of(spark, table_path(data_dir, FLIGHT_RECORDS))


def read_station_lookup(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Which weather station and UTC offset each airport has."""
    return read_stations(spark, table_path(data_dir, AIRPORT_STATIONS, fmt), fmt)
