"""Flight cleaning steps.

Raw flight files have no key. The cleaning fills missing delays with zero,
drops flights without a scheduled duration and flights that did not operate,
removes exact repeats, keeps flights whose airports are both in the station
lookup, and computes local departure and arrival times.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.functions.timeparts import add_seconds, hhmm_timestamp
from lookback.schemas import BLANK_FLIGHT_COLUMN, FLIGHT_DELAY_COLUMNS, FLIGHT_FLAG_COLUMNS


def fill_missing_delays(df: DataFrame, columns: Iterable[str] = FLIGHT_DELAY_COLUMNS) -> DataFrame:
    """Null or NaN delay minutes become 0.0; other values are unchanged."""
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c)) for c in columns}
    )


def drop_missing_elapsed(df: DataFrame, column: str = "crs_elapsed_time") -> DataFrame:
    """Drop flights whose scheduled duration is null or NaN."""
    return df.where(F.col(column).isNotNull() & ~F.isnan(column))


def filter_operated_flights(df: DataFrame) -> DataFrame:
    """Keep flights neither cancelled nor diverted, then drop both flags and the
    blank column. A null flag removes the flight."""
    cond = F.lit(True)
    for flag in FLIGHT_FLAG_COLUMNS:
        cond = cond & F.col(flag).isNotNull() & (F.col(flag) != 1)
    drop = [c for c in (*FLIGHT_FLAG_COLUMNS, BLANK_FLIGHT_COLUMN) if c in df.columns]
    return df.where(cond).drop(*drop)


def dedup_flights(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column.

    Runs after the zero fill, so rows that differed only as null versus 0 in a
    delay column collapse; rows differing in carrier or flight number stay."""
    return df.dropDuplicates()


def clean_flight_rows(raw: DataFrame) -> DataFrame:
    """Zero fill, duration and operated filters: the row-local cleaning."""
    return filter_operated_flights(drop_missing_elapsed(fill_missing_delays(raw)))


def _station_side(stations: DataFrame, side: str) -> DataFrame:
    return stations.select(
        F.col("airport_id").alias(f"{side}_airport_id"),
        F.col("wban").alias(f"{side}_wban"),
        F.col("time_zone").alias(f"{side}_time_zone"),
    )


def join_station_lookup(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Flights whose origin and destination are both in the lookup, with
    ``origin_wban``, ``dest_wban`` and ``tz_delta`` (destination minus origin
    offset, hours). Flights naming an unknown airport drop out.

    ``stations`` is used as given; the caller decides whether to broadcast it."""
    cols = df.columns
    joined = df.join(_station_side(stations, "origin"), "origin_airport_id").join(
        _station_side(stations, "dest"), "dest_airport_id"
    )
    return joined.select(
        *cols,
        "origin_wban",
        "dest_wban",
        (F.col("dest_time_zone") - F.col("origin_time_zone")).cast("int").alias("tz_delta"),
    )


def departure_timestamp(df: DataFrame) -> DataFrame:
    """Add ``dep_ts``: the flight date at ``crs_dep_time`` read as HHmm."""
    return df.withColumn("dep_ts", hhmm_timestamp("fl_date", "crs_dep_time"))


def arrival_timestamp(df: DataFrame) -> DataFrame:
    """Add ``arr_ts`` in destination local time: departure plus the scheduled
    minutes (truncated to whole seconds) plus the offset difference."""
    seconds = (F.col("crs_elapsed_time") * 60).try_cast("long") + F.col("tz_delta").cast("long") * 3600
    return df.withColumn("arr_ts", add_seconds("dep_ts", seconds))


def project_flights(df: DataFrame, *more: Column) -> DataFrame:
    """The five flight fields used downstream, and ``more``."""
    return df.select(
        F.col("origin_airport_id").cast("long").alias("origin_id"),
        F.col("dest_airport_id").cast("long").alias("dest_id"),
        "dep_ts",
        "arr_ts",
        F.col("arr_delay_new").cast("double").alias("delay_min"),
        *more,
    )


def airport_list(cleaned: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (airport_id, wban) of every airport that is the origin or the
    destination of a flight surviving the cleaning and the lookup join.

    De-duplication never removes the last copy of a flight, so the airport set
    does not depend on it: the distinct routes of the row-cleaned flights are
    enough. They collapse in the map-side partial aggregation, so only a few
    rows per task reach the shuffle."""
    routes = cleaned.select("origin_airport_id", "dest_airport_id").distinct()
    known = join_station_lookup(routes, stations)
    pairs = F.array(
        F.struct(F.col("origin_airport_id").alias("airport_id"), F.col("origin_wban").alias("wban")),
        F.struct(F.col("dest_airport_id").alias("airport_id"), F.col("dest_wban").alias("wban")),
    )
    return known.select(F.inline(pairs)).distinct()
