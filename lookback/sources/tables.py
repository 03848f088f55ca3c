"""Readers for the three raw inputs.

Columns are bound by name, case-insensitively, never by position: raw exports
differ in column order and letter case. Each declared column is converted with
``try_cast`` so a value that does not convert becomes null instead of failing
the whole scan; ``conversion_failures`` reports how many values that happened to.
Parquet and CSV inputs are both accepted. CSV is read as text (no schema
inference pass over the data) and then converted by the same rules.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback.schemas import (
    BLANK_FLIGHT_COLUMN,
    FLIGHT_RECORD_TYPES,
    STATION_TYPES,
    WEATHER_ID_TYPES,
    WEATHER_MEASURE_COLUMNS,
)

FLIGHT_RECORDS = "flight_records"
WEATHER_READINGS = "weather_readings"
AIRPORT_STATIONS = "airport_stations"


# Raw headers that differ from the column names by more than case and underscores.
OTHER_HEADERS = {"obsdate": "date", "obstime": "time"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.<fmt>``)."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_any(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a Parquet folder or a CSV folder with a header line, as stored."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Quotes are doubled inside quoted fields, which may hold line ends.
        options = {"header": True, "mode": "PERMISSIVE", "multiLine": True, "quote": '"', "escape": '"'}
        return spark.read.options(**options).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _resolve(df: DataFrame, name: str) -> str | None:
    """The input column called ``name``, whatever its case and underscores."""
    plain = lambda text: text.lower().replace("_", "")
    for wanted in (plain(name), OTHER_HEADERS.get(plain(name))):
        for c in df.columns:
            if plain(c) == wanted:
                return c
    return None


def _required(df: DataFrame, name: str) -> str:
    found = _resolve(df, name)
    if found is None:
        raise ValueError(f"required column {name!r} is missing; the input has {', '.join(df.columns)}")
    return found


def bind_by_name(
    df: DataFrame,
    types: Mapping[str, T.DataType],
    text_columns: tuple[str, ...] = (),
    keep_extra: bool = False,
) -> DataFrame:
    """Select declared columns by case-insensitive name, converting each.

    ``types`` columns are converted with ``try_cast``; ``text_columns`` are kept
    as text exactly as stored. A missing column raises an error that names it,
    except the blank last column of flight files, which becomes null.
    With ``keep_extra`` the remaining input columns follow, unchanged."""
    out: list[Column] = []
    used: set[str] = set()
    for name, dtype in types.items():
        src = _required(df, name)
        used.add(src)
        out.append(_quoted(src).try_cast(dtype).alias(name))
    for name in text_columns:
        src = _resolve(df, name) if name == BLANK_FLIGHT_COLUMN else _required(df, name)
        if src is None:
            out.append(F.lit(None).cast("string").alias(name))
        else:
            used.add(src)
            out.append(_quoted(src).cast("string").alias(name))
    if keep_extra:
        out.extend(_quoted(c) for c in df.columns if c not in used)
    return df.select(*out)


def conversion_failures(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """One row per declared column: values present in the input that did not
    convert to the declared type (``column_name``, ``failures``)."""
    counts = []
    for name, dtype in types.items():
        src = _resolve(df, name)
        if src is None:
            counts.append(F.lit(0).cast("long").alias(name))
        else:
            raw = _quoted(src)
            failed = raw.isNotNull() & raw.try_cast(dtype).isNull()
            counts.append(F.count_if(failed).alias(name))
    per_column = df.agg(*counts)
    stack = ", ".join(f"'{n}', `{n}`" for n in types)
    return per_column.selectExpr(f"stack({len(types)}, {stack}) AS (column_name, failures)")


def read_flight_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw flights with the twelve named columns typed, ``_c12`` carried as read
    and any unknown extra columns kept after them. Repeats are kept."""
    raw = read_any(spark, path, fmt)
    return bind_by_name(raw, FLIGHT_RECORD_TYPES, (BLANK_FLIGHT_COLUMN,), keep_extra=True)


def flight_conversion_failures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Per flight column, how many stored values failed conversion."""
    return conversion_failures(read_any(spark, path, fmt), FLIGHT_RECORD_TYPES)


def read_weather_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The nine weather columns the cleaning uses: ids typed, measures as
    untrimmed text. Other columns are ignored."""
    raw = read_any(spark, path, fmt)
    return bind_by_name(raw, WEATHER_ID_TYPES, WEATHER_MEASURE_COLUMNS)


def read_weather_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every weather column: ids typed, everything else as stored."""
    raw = read_any(spark, path, fmt)
    return bind_by_name(raw, WEATHER_ID_TYPES, (), keep_extra=True)


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Airport to weather station and whole-hour UTC offset."""
    return bind_by_name(read_any(spark, path, fmt), STATION_TYPES)


def read_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw inputs of a data folder: flights, weather, stations."""
    return (
        read_flight_records(spark, table_path(data_dir, FLIGHT_RECORDS, fmt), fmt),
        read_weather_raw(spark, table_path(data_dir, WEATHER_READINGS, fmt), fmt),
        read_stations(spark, table_path(data_dir, AIRPORT_STATIONS, fmt), fmt),
    )
