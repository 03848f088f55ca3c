"""Data-quality checks on the raw inputs: why rows are removed, and how clean
each weather measure and station is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.functions.timeparts import hhmm_timestamp, int_div
from lookback.functions.tokens import (
    MISSING_TOKEN,
    VARIABLE_WIND_TOKEN,
    ZERO_PRECIP_TOKENS,
    SKY_CODE_FALLBACK,
    parse_number,
    sky_code,
)
from lookback.operators.flights import fill_missing_delays
from lookback.operators.joins import hot_from_counts, salted_join
from lookback.schemas import BLANK_FLIGHT_COLUMN, FLIGHT_FLAG_COLUMNS, FLIGHT_RECORD_TYPES

# Cleaning rules in the order they are applied; every raw row falls under the
# first that removes it, or under "kept".
FLIGHT_REASONS = (
    "null_elapsed",
    "flag_null",
    "cancelled",
    "diverted",
    "duplicate",
    "unknown_airport",
    "bad_time",
    "kept",
)
# Columns compared when looking for repeated flights: all raw columns except
# the blank one and the two flags, after the zero fill.
FLIGHT_COMPARED_COLUMNS = tuple(c for c in FLIGHT_RECORD_TYPES if c not in FLIGHT_FLAG_COLUMNS)


def row_rule(df: DataFrame) -> Column:
    """The first row-local rule removing a raw flight, or null."""
    el = F.col("crs_elapsed_time")
    c, d = F.col("cancelled"), F.col("diverted")
    return (
        F.when(el.isNull() | F.isnan(el), F.lit("null_elapsed"))
        .when(c.isNull() | d.isNull(), F.lit("flag_null"))
        .when(c == 1, F.lit("cancelled"))
        .when(d == 1, F.lit("diverted"))
    )


def _known(stations: DataFrame, side: str) -> DataFrame:
    return stations.select(F.col("airport_id").alias(f"{side}_airport_id"), F.lit(True).alias(f"_{side}_known"))


def _lookup_and_time_rule(df: DataFrame) -> Column:
    dep = hhmm_timestamp("fl_date", "crs_dep_time")
    return (
        F.when(F.col("_origin_known").isNull() | F.col("_dest_known").isNull(), F.lit("unknown_airport"))
        .when(dep.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("kept"))
    )


def _with_lookup(df: DataFrame, stations: DataFrame) -> DataFrame:
    return df.join(_known(stations, "origin"), "origin_airport_id", "left").join(
        _known(stations, "dest"), "dest_airport_id", "left"
    )


def row_reasons(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Every raw flight row with the ``reason`` it is removed for on its own, or
    ``kept``; repeats are judged like their first copy."""
    looked = _with_lookup(raw, stations)
    return looked.select(*raw.columns, F.coalesce(row_rule(looked), _lookup_and_time_rule(looked)).alias("reason"))


def _stack_counts(counts: DataFrame, names: tuple[str, ...], key: str) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) AS ({key}, rows)")


def validate_raw_flights(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw flight rows per removing rule (``reason``, ``rows``), all eight rules
    listed, summing to the input count.

    Repeats are counted per group of equal rows (a hash aggregation with a
    map-side combine) rather than ranked row by row; the first copy of a group
    then meets the lookup and time rules on behalf of the group."""
    filled = fill_missing_delays(raw).withColumn("_rule", row_rule(raw))
    early = filled.where(F.col("_rule").isNotNull()).select(
        F.col("_rule").alias("reason"), F.lit(1).cast("long").alias("n")
    )
    groups = (
        filled.where(F.col("_rule").isNull())
        .groupBy(*FLIGHT_COMPARED_COLUMNS)
        .agg(F.count("*").alias("_copies"))
    )
    looked = _with_lookup(groups, stations)
    late = looked.select(
        F.inline(
            F.array(
                F.struct(_lookup_and_time_rule(looked).alias("reason"), F.lit(1).cast("long").alias("n")),
                F.struct(F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).cast("long").alias("n")),
            )
        )
    )
    counts = early.unionByName(late).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("n"))), F.lit(0)).cast("long").alias(r)
            for r in FLIGHT_REASONS
        ]
    )
    return _stack_counts(counts, FLIGHT_REASONS, "reason")


def flight_reasons(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Every raw flight row, unchanged, with the ``reason`` it is removed for
    (or ``kept``). Of a group of repeated rows the first one read is not a
    duplicate; the read position is taken at the scan, before any shuffle, so
    a recomputed task assigns the same positions.

    The first position of each group is found by aggregation (copies collapse
    map-side) and joined back with hot groups salted, so a group of copies
    holding much of the table is never ranked inside one task. The group key
    is a struct of the compared values, which matches nulls as equal, as
    grouping does."""
    delays = ("arr_delay_new", "weather_delay", "nas_delay")
    positioned = raw.withColumn("_pos", F.monotonically_increasing_id())
    # Keep the stored delay values for output; compare the filled ones.
    with_stored = positioned.select(*positioned.columns, *[F.col(c).alias(f"_raw_{c}") for c in delays])
    filled = fill_missing_delays(with_stored).withColumns(
        {"_rule": row_rule(with_stored), "_group": F.struct(*FLIGHT_COMPARED_COLUMNS)}
    )
    candidates = filled.where(F.col("_rule").isNull())
    groups = candidates.groupBy("_group").agg(F.min("_pos").alias("_first"), F.count("*").alias("_copies"))
    hot = hot_from_counts(groups, ["_group"], "_copies")
    ranked = salted_join(candidates, groups.drop("_copies"), ["_group"], hot, salt_cols=["_pos"]).withColumn("_copy", F.col("_pos") != F.col("_first"))
    removed = filled.where(F.col("_rule").isNotNull()).withColumn("_copy", F.lit(False))
    tagged = ranked.select(*removed.columns).unionByName(removed.select(*removed.columns))
    looked = _with_lookup(tagged, stations)
    reason = (
        F.when(F.col("_rule").isNotNull(), F.col("_rule"))
        .when(F.col("_copy"), F.lit("duplicate"))
        .otherwise(_lookup_and_time_rule(looked))
    )
    raw_cols = [c for c in raw.columns if c != BLANK_FLIGHT_COLUMN]
    restored = [F.col(f"_raw_{c}").alias(c) if c in delays else F.col(c) for c in raw_cols]
    return looked.select(*restored, reason.alias("reason"))


def quarantine_bad_flights(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw flight rows the cleaning removes, with their reason."""
    return flight_reasons(raw, stations).where(F.col("reason") != "kept")


def _measure_outcome(column: str) -> Column:
    c = F.col(column)
    rule = F.when(c.isNull(), F.lit("null")).when(c == MISSING_TOKEN, F.lit("missing"))
    if column == "wind_speed":
        rule = rule.when(c == VARIABLE_WIND_TOKEN, F.lit("token"))
    if column == "hourly_precip":
        rule = rule.when(c.isin(*ZERO_PRECIP_TOKENS), F.lit("token"))
    if column == "sky_condition":
        parsed = sky_code(c) != SKY_CODE_FALLBACK
    elif column == "weather_type":
        parsed = F.lit(True)
    else:
        parsed = parse_number(c).isNotNull()
    return rule.when(parsed, F.lit("parsed")).otherwise(F.lit("junk"))


PROFILED_WEATHER_COLUMNS = (
    "dry_bulb_celsius",
    "visibility",
    "wind_speed",
    "hourly_precip",
    "sky_condition",
    "weather_type",
)
WEATHER_OUTCOMES = ("null", "missing", "token", "parsed", "junk")


def validate_raw_weather(raw: DataFrame) -> DataFrame:
    """Per measure column and outcome, the number of raw rows; one scan and a
    single global aggregate, zero pairs omitted."""
    outcomes = raw.select(*[_measure_outcome(c).alias(c) for c in PROFILED_WEATHER_COLUMNS])
    names = []
    aggs = []
    for c in PROFILED_WEATHER_COLUMNS:
        for o in WEATHER_OUTCOMES:
            names.append((c, o))
            aggs.append(F.count_if(F.col(c) == o).alias(f"{c}__{o}"))
    counts = outcomes.agg(*aggs)
    stack = ", ".join(f"'{c}', '{o}', `{c}__{o}`" for c, o in names)
    stacked = counts.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, outcome, rows)")
    return stacked.where(F.col("rows") > 0)


def _repeat_groups(raw: DataFrame) -> DataFrame:
    """Distinct raw weather rows with their copy count. The map-side partial
    aggregation collapses copies before the shuffle, so even a group of
    copies holding much of the table moves as a few rows."""
    return raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))


def station_reporting_quality(raw: DataFrame) -> DataFrame:
    """Per station: readings, specials, exact repeats, unparsable temperatures
    and distinct hours reported."""
    groups = _repeat_groups(raw)
    hour = int_div("obs_time", 100)
    per_hour = groups.groupBy("wban", "obs_date", hour.alias("_hour")).agg(
        F.sum("_copies").alias("readings"),
        F.sum(F.when(F.col("record_type") == "SP", F.col("_copies")).otherwise(0)).alias("specials"),
        F.sum(F.col("_copies") - 1).alias("exact_repeats"),
        F.sum(F.when(parse_number("dry_bulb_celsius").isNull(), F.col("_copies")).otherwise(0)).alias("missing_temp"),
    )
    return per_hour.groupBy("wban").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.sum("specials").cast("long").alias("specials"),
        F.sum("exact_repeats").cast("long").alias("exact_repeats"),
        F.sum("missing_temp").cast("long").alias("missing_temp"),
        F.count("*").cast("long").alias("hours_reported"),
    )


def conflicting_weather_readings(raw: DataFrame) -> DataFrame:
    """(wban, obs_date, obs_time) filed with at least two different rows:
    versions, total rows filed, and the distinct temperature texts."""
    groups = _repeat_groups(raw)
    per_minute = groups.groupBy("wban", "obs_date", "obs_time").agg(
        F.count("*").alias("versions"),
        F.sum("_copies").cast("long").alias("filed"),
        F.sort_array(F.collect_set("dry_bulb_celsius")).alias("temps"),
    )
    return per_minute.where(F.col("versions") >= 2)
