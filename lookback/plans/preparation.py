"""The preparation job: raw flights, weather and station lookup in, joined
flight-weather table out.

``Preparation`` binds the three inputs once and exposes every intermediate
table lazily, so a caller asking for several of them gets one consistent plan
(Spark reuses identical exchanges inside a query).

Plan at a glance:

1. flights: row-local cleaning, one distinct (the only flight shuffle before
   the join), then the station lookup as a broadcast join when the lookup's
   row count is within the broadcast bound;
2. airport list: from the distinct routes of the cleaned rows; it never has
   more rows than the lookup, so the same bound lets it be broadcast;
3. weather: a broadcast semi join keeps used stations, tokens are parsed in
   place, one shuffle by (station, date) feeds the de-duplication, day means,
   imputation and hourly pick, then stations become airports;
4. the lookback join of ``lookback.operators.temporal``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.operators import flights as fl
from lookback.operators import temporal as tp
from lookback.operators import weather as wx
from lookback.operators.joins import HOT_KEY_ROWS, hot_keys
from lookback.plans.storage import BROADCAST_ROW_LIMIT, broadcast_if_bounded
from lookback.schemas import LOOKBACK_HOURS
from lookback.sources.tables import read_inputs


@dataclass
class Preparation:
    """Lazy intermediate tables of the preparation job.

    ``stations_small`` tells whether the lookup (and therefore the airport list,
    which is a subset of it) may be broadcast; ``hot_rows`` is the number of
    flights from which an (airport, date) key is joined by broadcast.
    ``dest_hours`` is the destination's part of the lookback where it differs
    from ``hours``. ``dates_together`` suits joined rows that are written in chunks."""

    flights_raw: DataFrame
    weather_raw: DataFrame
    stations: DataFrame
    stations_small: bool = True
    hours: int = LOOKBACK_HOURS
    coverage: str = tp.COVERAGE_BUCKET
    hot_rows: int | None = HOT_KEY_ROWS
    dest_hours: int | None = None
    dates_together: bool = False

    @classmethod
    def from_dir(
        cls,
        spark: SparkSession,
        data_dir: str,
        broadcast_rows: int = BROADCAST_ROW_LIMIT,
        fmt: str = "parquet",
        **kwargs,
    ) -> Preparation:
        """Bind the raw tables of ``data_dir`` (``fmt``: parquet or csv) and
        size the station lookup."""
        flights_raw, weather_raw, stations = read_inputs(spark, data_dir, fmt)
        return cls.from_tables(flights_raw, weather_raw, stations, broadcast_rows, **kwargs)

    @classmethod
    def from_tables(
        cls,
        flights_raw: DataFrame,
        weather_raw: DataFrame,
        stations: DataFrame,
        broadcast_rows: int = BROADCAST_ROW_LIMIT,
        **kwargs,
    ) -> Preparation:
        hinted, small = broadcast_if_bounded(stations, broadcast_rows)
        return cls(flights_raw, weather_raw, hinted, small, **kwargs)

    def _small(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.stations_small else df

    # -- flights -----------------------------------------------------------
    @cached_property
    def cleaned_rows(self) -> DataFrame:
        """Zero-filled, with a duration, operated; flags and blank column gone."""
        return fl.clean_flight_rows(self.flights_raw)

    @cached_property
    def deduped(self) -> DataFrame:
        return fl.dedup_flights(self.cleaned_rows)

    @cached_property
    def with_stations(self) -> DataFrame:
        return fl.join_station_lookup(self.deduped, self.stations)

    @cached_property
    def timed(self) -> DataFrame:
        """Cleaned flights with stations, offsets and both local times."""
        return fl.arrival_timestamp(fl.departure_timestamp(self.with_stations))

    @cached_property
    def flights(self) -> DataFrame:
        """origin_id, dest_id, dep_ts, arr_ts, delay_min; rows may repeat."""
        return fl.project_flights(self.timed)

    @cached_property
    def airports(self) -> DataFrame:
        """(airport_id, wban) of every airport a surviving flight uses."""
        return self._small(fl.airport_list(self.cleaned_rows, self.stations))

    # -- weather -----------------------------------------------------------
    @cached_property
    def used_weather(self) -> DataFrame:
        """Raw readings (nine columns) of stations in the airport list."""
        return wx.filter_used_stations(wx.select_weather_columns(self.weather_raw), self.airports)

    @cached_property
    def station_tokens(self) -> DataFrame:
        """Cleaned tokens per station reading (no airport yet)."""
        return wx.clean_weather_tokens(self.used_weather)

    @cached_property
    def station_hourly(self) -> DataFrame:
        return wx.hourly_from_raw(self.used_weather, "wban")

    @cached_property
    def weather(self) -> DataFrame:
        """One imputed reading per (airport_id, obs_ts)."""
        return wx.reading_columns(wx.attach_airport(self.station_hourly, self.airports))

    # -- lookback join -----------------------------------------------------
    @cached_property
    def buckets(self) -> DataFrame:
        return tp.day_history_buckets(self.weather)

    @cached_property
    def day_keys(self) -> DataFrame:
        return tp.flight_day_keys(self.flights)

    def _busy_days(self, airport: str, keys: list[str]) -> DataFrame | None:
        """Airports' busiest scheduled dates, counted on two raw columns. Where
        a flight's own date differs (past midnight), its join is only spread
        less evenly."""
        if self.hot_rows is None:
            return None
        return hot_keys(self.flights_raw.select(F.col(airport).alias(keys[0]), F.col("fl_date").alias(keys[1])), keys, self.hot_rows)

    @cached_property
    def with_origin(self) -> DataFrame:
        hot = self._busy_days("origin_airport_id", ["origin_id", "dep_date"])
        return tp.origin_lookback_join(self.day_keys, self.buckets, self.hours, self.coverage, hot)

    @cached_property
    def with_destination(self) -> DataFrame:
        hot = self._busy_days("dest_airport_id", ["dest_id", "arr_date"])
        hours = self.dest_hours or self.hours
        return tp.destination_lookback_join(self.with_origin, self.buckets, hours, self.coverage, hot, self.dates_together)

    @cached_property
    def joined(self) -> DataFrame:
        """The 29-column flight-weather table."""
        return tp.widen_hour_slots(self.with_destination, self.hours, self.dest_hours)
