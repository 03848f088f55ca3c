"""Turning Spark and DuckDB results into comparable lists of plain rows.

Rows are compared as multisets: both sides are sorted by a coarse key (fractional
numbers to four significant digits) and then matched pairwise, floats within a relative
tolerance, so sums accumulated in a different order still match."""

from __future__ import annotations

import math

import duckdb

TABLES = ("flight_records", "weather_readings", "airport_stations")
REL_TOL = 1e-9
ABS_TOL = 1e-9


def plain(value):
    """An engine-neutral form of one value (numbers as float, structs and
    lists as tuples, NaN as the string ``nan``)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        x = float(value)
        return "nan" if math.isnan(x) else x
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(plain(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    return value


def _coarse(value):
    if isinstance(value, float) and not value.is_integer():
        return float(f"{value:.4g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _key(row) -> str:
    return repr(_coarse(row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return list(df.columns), [tuple(plain(v) for v in row.values()) for row in table.to_pylist()]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.execute(sql).to_arrow_table()
    return list(table.column_names), [tuple(plain(v) for v in row.values()) for row in table.to_pylist()]


def mismatch(got: list[tuple], want: list[tuple], limit: int = 3) -> str | None:
    """None when the two row lists are equal as multisets, else a description."""
    if len(got) != len(want):
        return f"row counts differ: {len(got)} != {len(want)}"
    a = sorted(got, key=_key)
    b = sorted(want, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g. " + "; ".join(f"{x} vs {y}" for x, y in bad[:limit])
