"""Readers bind columns by name, whatever their order or letter case."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from lookback.plans.storage import run_folder
from lookback.sources.tables import conversion_failures, read_flight_records, read_stations, read_weather_raw, table_path
from lookback.schemas import FLIGHT_RECORD_TYPES


def test_csv_with_shuffled_upper_case_columns(spark, data_root):
    path = table_path(os.path.join(data_root, "sf0.001"), "flight_records")
    parquet = read_flight_records(spark, path)
    shuffled = list(reversed(parquet.columns))
    out = run_folder(spark, "csv-test")
    (
        parquet.select(*[F.col(c).cast("string").alias(c.upper()) for c in shuffled])
        .write.option("header", True)
        .option("ignoreTrailingWhiteSpace", False)
        .option("ignoreLeadingWhiteSpace", False)
        .csv(out)
    )
    from_csv = read_flight_records(spark, out, "csv")
    assert from_csv.columns[: len(FLIGHT_RECORD_TYPES)] == list(FLIGHT_RECORD_TYPES)
    assert from_csv.drop("_c12").exceptAll(parquet.drop("_c12")).count() == 0
    assert from_csv.count() == parquet.count()


def test_conversion_failures_are_counted(spark):
    # Made-up raw text with two values that are not numbers.
    raw = spark.createDataFrame([("905", "60.5"), ("9x5", "abc"), (None, "1")], "CRS_DEP_TIME string, crs_elapsed_time string")
    got = {r.column_name: r.failures for r in conversion_failures(raw, FLIGHT_RECORD_TYPES).collect()}
    assert got["crs_dep_time"] == 1 and got["crs_elapsed_time"] == 1 and got["fl_date"] == 0


def test_original_headers_are_found_and_missing_columns_named(spark):
    # Made-up readings; the quoted field holds a comma, quotes and a line end.
    folder = run_folder(spark, "headers")
    weather = [(3, 20240201, 53, "5.0", 'a "b", c\nd', "10", "VR", " ", "  T")]
    names = "WBAN Date Time DryBulbCelsius SkyCondition Visibility WindSpeed WeatherType HourlyPrecip".split()
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    spark.createDataFrame(weather, names).write.options(**options).csv(folder)
    row = read_weather_raw(spark, folder, "csv").first()
    assert tuple(row) == (3, 20240201, 53, "5.0", 'a "b", c\nd', "10", "VR", " ", "  T")
    stations = run_folder(spark, "stations")
    spark.createDataFrame([(1, 2, -5)], "TimeZone2 int, AirportID int, WBAN int").write.option("header", True).csv(stations)
    with pytest.raises(ValueError, match="time_zone"):
        read_stations(spark, stations, "csv")
