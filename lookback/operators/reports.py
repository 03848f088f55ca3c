"""Analytical summaries over the prepared tables.

Each report is a single aggregation (map-side partial aggregation, one shuffle
on the report key) over a prepared table; none collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions.timeparts import floor_hour
from lookback.operators.features import DEFAULT_THRESHOLD, label_expr
from lookback.operators.sampling import DEFAULT_SEED, bernoulli_sample

LATE_MINUTES = DEFAULT_THRESHOLD
# Present-weather codes counted as precipitation or freezing conditions.
PRECIP_CODES = ("RA", "SN", "FZ")
# Origin conditions that count as bad weather for the delay-lift report.
BAD_SKY_CODES = ("VV", "CB", "OVC")
BAD_WEATHER_CODES = ("RA", "SN", "FZ", "TS")
BAD_VISIBILITY_MILES = 3.0


def _late(delay: str = "delay_min") -> Column:
    return label_expr(delay, LATE_MINUTES) == 1


def contains_any(text: Column, codes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for code in codes:
        cond = cond | text.contains(code)
    return F.coalesce(cond, F.lit(False))


def _share(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def delay_rate_by_origin_hour(flights: DataFrame) -> DataFrame:
    """Per origin and scheduled departure hour: flights, late flights, late
    share and mean delay."""
    timed = flights.where(F.col("dep_ts").isNotNull())
    agg = timed.groupBy("origin_id", F.hour("dep_ts").alias("dep_hour")).agg(
        F.count("*").alias("flights"),
        F.count_if(_late()).alias("late_flights"),
        F.avg("delay_min").alias("mean_delay"),
    )
    return agg.select(
        "origin_id", "dep_hour", "flights", "late_flights", _share("late_flights", "flights").alias("late_share"), "mean_delay"
    )


def delay_rate_by_sky_condition(joined: DataFrame) -> DataFrame:
    """Late share by the origin's sky code and precipitation codes at the
    departure hour."""
    anchor = F.col("wo_00h")
    agg = joined.groupBy(
        anchor["sky"].alias("sky"),
        contains_any(anchor["weather_type"], PRECIP_CODES).alias("has_precip_code"),
    ).agg(F.count("*").alias("flights"), F.count_if(_late()).alias("late_flights"))
    return agg.withColumn("late_share", _share("late_flights", "flights"))


def top_delayed_routes(flights: DataFrame, min_flights: int = 50, top: int = 20) -> DataFrame:
    """Routes with at least ``min_flights`` rows, ranked by mean delay
    (descending; ties by origin then destination), ranks 1 to ``top``.

    ``orderBy().limit()`` plans as a per-partition top-k with a final merge, so
    only ``top`` rows per task leave the executors; ranks are then numbered on
    those few rows."""
    routes = flights.groupBy("origin_id", "dest_id").agg(
        F.count("*").alias("flights"), F.avg("delay_min").alias("mean_delay")
    )
    order = [F.col("mean_delay").desc(), F.col("origin_id").asc(), F.col("dest_id").asc()]
    best = routes.where(F.col("flights") >= min_flights).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "origin_id", "dest_id", "flights", "mean_delay")


def airport_daily_weather_summary(weather: DataFrame) -> DataFrame:
    """Per airport and day: hours reported, temperature range and mean, lowest
    visibility, total precipitation and highest wind (variable as -1)."""
    return weather.groupBy("airport_id", F.to_date("obs_ts").alias("obs_day")).agg(
        F.count("*").alias("hours"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("mean_temp_c"),
        F.min("visibility").alias("min_visibility"),
        F.sum("precip").alias("total_precip"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def carrier_delay_summary(deduped: DataFrame) -> DataFrame:
    """Per carrier: operated flights, late share, weather and airspace minutes."""
    agg = deduped.groupBy("op_carrier").agg(
        F.count("*").alias("flights"),
        F.count_if(_late("arr_delay_new")).alias("late_flights"),
        F.sum("weather_delay").alias("weather_minutes"),
        F.sum("nas_delay").alias("nas_minutes"),
    )
    return agg.select(
        "op_carrier",
        "flights",
        "late_flights",
        _share("late_flights", "flights").alias("late_share"),
        "weather_minutes",
        "nas_minutes",
    )


def weather_delay_share_by_origin(with_stations: DataFrame) -> DataFrame:
    """Per origin airport, arrival-delay minutes and the share blamed on weather."""
    agg = with_stations.groupBy("origin_airport_id").agg(
        F.sum("arr_delay_new").alias("delay_minutes"), F.sum("weather_delay").alias("weather_minutes")
    )
    return agg.withColumn(
        "weather_share", F.when(F.col("delay_minutes") != 0, F.col("weather_minutes") / F.col("delay_minutes"))
    )


def hub_hourly_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and local hour. Each flight emits one
    departure and one arrival event, aggregated in a single pass."""
    timed = flights.where(F.col("dep_ts").isNotNull() & F.col("arr_ts").isNotNull())
    events = F.array(
        F.struct(
            F.col("origin_id").alias("airport_id"),
            floor_hour("dep_ts").alias("hour_ts"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.col("dest_id").alias("airport_id"),
            floor_hour("arr_ts").alias("hour_ts"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    return (
        timed.select(F.inline(events))
        .groupBy("airport_id", "hour_ts")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )


def bad_origin_weather(joined: DataFrame) -> Column:
    anchor = F.col("wo_00h")
    return F.coalesce(
        (anchor["visibility"] < BAD_VISIBILITY_MILES)
        | anchor["sky"].isin(*BAD_SKY_CODES)
        | contains_any(anchor["weather_type"], BAD_WEATHER_CODES),
        F.lit(False),
    )


def rule_predictions(joined: DataFrame) -> DataFrame:
    """Joined flights scored by a fixed rule, for checking the metric
    operators exactly: low visibility or precipitation codes at the origin's
    departure hour predict a late arrival."""
    anchor = F.col("wo_00h")
    rule = (anchor["visibility"] < BAD_VISIBILITY_MILES) | contains_any(anchor["weather_type"], PRECIP_CODES)
    return joined.select(
        "origin_id",
        "dep_ts",
        label_expr("delay_min", LATE_MINUTES).alias("label"),
        F.when(F.coalesce(rule, F.lit(False)), 1.0).otherwise(0.0).alias("prediction"),
    )


def storm_delay_lift(joined: DataFrame) -> DataFrame:
    """Per origin: flights and late flights in bad and in normal origin weather,
    and the ratio of their late shares."""
    bad = bad_origin_weather(joined)
    late = _late()
    agg = joined.groupBy("origin_id").agg(
        F.count_if(bad).alias("flights_bad"),
        F.count_if(bad & late).alias("late_bad"),
        F.count_if(~bad).alias("flights_ok"),
        F.count_if(~bad & late).alias("late_ok"),
    )
    denominators = (F.col("flights_bad") > 0) & (F.col("flights_ok") > 0) & (F.col("late_ok") > 0)
    lift = (F.col("late_bad") / F.col("flights_bad")) / (F.col("late_ok") / F.col("flights_ok"))
    return agg.withColumn("lift", F.when(denominators, lift))


def approx_delay_quantiles_by_origin(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin: flights and approximate 50th, 90th and 99th percentile delay.
    Each value is an observed delay whose rank is within n/accuracy of exact."""
    q = F.percentile_approx("delay_min", [0.5, 0.9, 0.99], accuracy)
    agg = flights.groupBy("origin_id").agg(F.count("*").alias("flights"), q.alias("_q"))
    return agg.select("origin_id", "flights", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_routes_by_day(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per departure date, a HyperLogLog++ estimate of distinct routes."""
    timed = flights.where(F.col("dep_ts").isNotNull())
    route = F.xxhash64("origin_id", "dest_id")
    return timed.groupBy(F.to_date("dep_ts").alias("dep_date")).agg(
        F.approx_count_distinct(route, rsd).cast("long").alias("routes")
    )


def approx_late_share_sampled(joined: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Late share per origin estimated from a seeded Bernoulli sample."""
    flights = joined.select("origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min")
    sample = bernoulli_sample(flights, fraction, seed, salt="late_share")
    agg = sample.groupBy("origin_id").agg(F.count("*").alias("sampled"), F.count_if(_late()).alias("_late"))
    return agg.select("origin_id", "sampled", (F.col("_late") / F.col("sampled")).alias("late_share"))


def origin_late_visibility(with_origin: DataFrame) -> DataFrame:
    """Per origin: flights, late flights and mean visibility over every reading
    of the 12 hours before departure (each flight row weighs equally)."""
    vis = F.transform("origin_history", lambda r: r["visibility"])
    present = F.filter(vis, lambda v: v.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v)
    agg = with_origin.groupBy("origin_id").agg(
        F.count("*").alias("flights"),
        F.count_if(_late()).alias("late_flights"),
        F.sum(total).alias("_vis_sum"),
        F.sum(F.size(present)).alias("_vis_n"),
    )
    return agg.select(
        "origin_id", "flights", "late_flights", F.when(F.col("_vis_n") > 0, F.col("_vis_sum") / F.col("_vis_n")).alias("mean_visibility")
    )


def weather_coverage_gaps(airports: DataFrame, weather: DataFrame, complete: DataFrame) -> DataFrame:
    """Per airport of the list: first and last reading, hours present, whole
    hours missing in between, and complete day buckets. Airports without
    weather appear with null times and zero counts.

    Both aggregates have at most one row per airport, as does the list."""
    spans = weather.groupBy("airport_id").agg(
        F.min("obs_ts").alias("first_ts"), F.max("obs_ts").alias("last_ts"), F.count("*").alias("hours_present")
    )
    days = complete.groupBy("airport_id").agg(F.count("*").alias("complete_days"))
    joined = airports.select("airport_id").join(spans, "airport_id", "left").join(days, "airport_id", "left")
    span_hours = F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1
    return joined.select(
        "airport_id",
        "first_ts",
        "last_ts",
        F.coalesce(F.col("hours_present"), F.lit(0)).cast("long").alias("hours_present"),
        F.coalesce(span_hours - F.col("hours_present"), F.lit(0)).cast("long").alias("hours_missing"),
        F.coalesce(F.col("complete_days"), F.lit(0)).cast("long").alias("complete_days"),
    )


DROP_REASONS = ("bad_time", "origin_incomplete", "dest_incomplete", "joined")


def flights_dropped_by_join(flights: DataFrame, complete: DataFrame) -> DataFrame:
    """Cleaned flights per reason they miss the joined table (checked in the
    order bad time, origin day incomplete, destination day incomplete), plus
    the number joined.

    Flights are first counted per route and pair of dates, so the joins move one
    row per combination, however many flights a busy airport-day has."""
    origin_ok = complete.select(
        F.col("airport_id").alias("origin_id"), F.col("bucket_date").alias("_dep_date"), F.lit(True).alias("_origin_ok")
    )
    dest_ok = complete.select(
        F.col("airport_id").alias("dest_id"), F.col("bucket_date").alias("_arr_date"), F.lit(True).alias("_dest_ok")
    )
    dates = [F.to_date("dep_ts").alias("_dep_date"), F.to_date("arr_ts").alias("_arr_date")]
    routes = flights.groupBy("origin_id", "dest_id", *dates).agg(F.count("*").alias("_flights"))
    checked = routes.join(origin_ok, ["origin_id", "_dep_date"], "left").join(dest_ok, ["dest_id", "_arr_date"], "left")
    reason = (
        F.when(F.col("_dep_date").isNull(), F.lit("bad_time"))
        .when(F.col("_origin_ok").isNull(), F.lit("origin_incomplete"))
        .when(F.col("_dest_ok").isNull(), F.lit("dest_incomplete"))
        .otherwise(F.lit("joined"))
    )
    counts = checked.select(reason.alias("_reason"), "_flights").agg(
        *[F.coalesce(F.sum(F.when(F.col("_reason") == r, F.col("_flights"))), F.lit(0)).alias(r) for r in DROP_REASONS]
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in DROP_REASONS)
    return counts.selectExpr(f"stack({len(DROP_REASONS)}, {stack}) AS (reason, rows)")


def fill_weather_gaps(weather: DataFrame) -> DataFrame:
    """Every whole hour from an airport's first to its last reading. A missing
    hour repeats the latest earlier reading, nulls included; ``age_hours`` tells
    how old it is (0 for a reading of that hour)."""
    in_order = Window.partitionBy("airport_id").orderBy("obs_ts")
    until_next = F.timestamp_diff("HOUR", F.col("obs_ts"), F.lead("obs_ts").over(in_order))
    ages = F.sequence(F.lit(0), F.coalesce(until_next - 1, F.lit(0)).cast("int"))
    measures = [c for c in weather.columns if c not in ("airport_id", "obs_ts")]
    hours = weather.select("airport_id", "obs_ts", *measures, ages.alias("_ages")).withColumn("age_hours", F.explode("_ages"))
    return hours.select(
        "airport_id", F.timestamp_add("HOUR", F.col("age_hours"), F.col("obs_ts")).alias("obs_ts"), *measures, "age_hours"
    )


def weather_disruption_spells(weather: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Runs of consecutive hours with low visibility or precipitation codes at an
    airport, with the flights due to leave in them and how many were cancelled,
    diverted or late.

    ``scheduled`` has every distinct flight with ``dep_ts``. Flights are counted
    per airport and hour first, so a busy hour joins as one row."""
    bad = (F.col("visibility") < BAD_VISIBILITY_MILES) | contains_any(F.col("weather_type"), PRECIP_CODES)
    # Within a run, the hour less its number among the bad hours stays the same.
    place = F.row_number().over(Window.partitionBy("airport_id").orderBy("obs_ts"))
    hours = weather.where(bad).select("airport_id", "obs_ts", F.timestamp_add("HOUR", -place, F.col("obs_ts")).alias("_run"))
    late = _late("arr_delay_new") & ~F.isnan("arr_delay_new")
    counts = scheduled.groupBy(
        F.col("origin_airport_id").cast("long").alias("airport_id"), floor_hour("dep_ts").alias("obs_ts")
    ).agg(
        F.count("*").alias("scheduled"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("diverted") == 1).alias("diverted"),
        F.count_if(late).alias("late"),
    )
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("scheduled", "cancelled", "diverted", "late")]
    return (
        hours.join(counts, ["airport_id", "obs_ts"], "left")
        .groupBy("airport_id", "_run")
        .agg(F.min("obs_ts").alias("start_ts"), F.max("obs_ts").alias("end_ts"), F.count("*").alias("hours"), *totals)
        .drop("_run")
    )
