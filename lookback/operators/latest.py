"""The latest reading known at a moment, to the minute.

Spark has no as-of join. Here the moments that flights ask about are reduced to
distinct (airport, minute) pairs, mixed with the readings in time order, and each
takes the last reading before it. One day of an airport has at most 1,440 minutes,
so no task grows with the number of flights at a hub; the flights then fetch their
answers by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions.timeparts import int_div

READING_MEASURES = ("temp_c", "sky", "visibility", "wind_speed", "weather_type", "precip")
MAX_AGE_MINUTES = 120


def minute_timestamp(readings: DataFrame) -> DataFrame:
    """Readings with ``obs_ts`` from ``obs_date``, ``hour`` and ``minute``; those
    with an impossible one drop."""
    d = F.col("obs_date")
    ts = F.try_make_timestamp_ntz(int_div(d, 10000), int_div(d, 100) % 100, d % 100, F.col("hour"), F.col("minute"), F.lit(0))
    return readings.withColumn("obs_ts", ts).where("obs_ts IS NOT NULL")


def latest_readings(moments: DataFrame, readings: DataFrame, max_age: int = MAX_AGE_MINUTES) -> DataFrame:
    """``airport_id, at, reading`` for each distinct (``airport_id``, ``at``) of
    ``moments`` with a reading at most ``max_age`` minutes old: the latest one at
    or before ``at``, as a struct of ``obs_ts`` and the measures.

    ``readings`` holds one row per airport and minute (``obs_ts``). ``max_age``
    must be less than a day."""
    if not 0 <= max_age < 24 * 60:
        raise ValueError(f"max_age must be less than a day, got {max_age} minutes")
    reading = F.struct("obs_ts", *READING_MEASURES)
    last_use = F.to_date(F.timestamp_add("MINUTE", F.lit(max_age), F.col("obs_ts")))
    known = readings.select(
        "airport_id",
        # A reading near midnight serves the next day too.
        F.explode(F.array_distinct(F.array(F.to_date("obs_ts"), last_use))).alias("date"),
        F.col("obs_ts").alias("at"),
        reading.alias("reading"),
    )
    asked = moments.select("airport_id", F.to_date("at").alias("date"), "at").where("at IS NOT NULL").distinct()
    asked = asked.withColumn("reading", F.lit(None).cast(known.schema["reading"].dataType))
    # At the same minute the reading comes first.
    in_time = Window.partitionBy("airport_id", "date").orderBy("at", F.col("reading").isNull())
    latest = F.last("reading", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    found = known.union(asked).select("airport_id", "at", F.col("reading").isNull().alias("asked"), latest.alias("reading"))
    fresh = F.timestamp_add("MINUTE", F.lit(max_age), F.col("reading.obs_ts")) >= F.col("at")
    return found.where(F.col("asked") & fresh).drop("asked")


def weather_known_at_departure(flights: DataFrame, readings: DataFrame, max_age: int = MAX_AGE_MINUTES) -> DataFrame:
    """Each of ``flights`` with the latest readings of both its airports at its
    departure, in ``origin_*`` and ``dest_*`` columns, null where there is none.

    ``dest_now`` is the destination's local time at departure. Measures that the
    latest reading lacks stay null."""
    flights = flights.where("dep_ts IS NOT NULL AND arr_ts IS NOT NULL")
    sides = {"origin": "dep_ts", "dest": "dest_now"}
    pairs = [F.struct(F.col(f"{side}_id").alias("airport_id"), F.col(now).alias("at")) for side, now in sides.items()]
    known = latest_readings(flights.select(F.inline(F.array(*pairs))), readings, max_age)
    columns = ["origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min"]
    for side, now in sides.items():
        answer = known.select(F.col("airport_id").alias(f"{side}_id"), F.col("at").alias(now), F.col("reading").alias(f"{side}_reading"))
        flights = flights.join(answer, [f"{side}_id", now], "left")
        columns += [F.col(f"{side}_reading.{c}").alias(f"{side}_{c}") for c in ("obs_ts", *READING_MEASURES)]
    return flights.select(*columns)
