"""The lookback join: each flight receives the hourly readings that precede it.

A flight departing at ``t`` takes the origin readings stamped in ``(t - 12 h, t]``
and, from its arrival time, the destination readings likewise. Spark has no
interval join, so the plan turns it into equi-joins on day buckets:

* every hourly reading belongs to the bucket of its own date and, from 12:00 on,
  also to the next date's bucket, so bucket ``D`` holds the 36 hours from 12:00
  of ``D - 1`` to 23:00 of ``D``: every 12-hour window ending on ``D`` fits;
* readings are grouped per (airport, bucket date) into a time-ordered list of at
  most 36 structs; a bucket is complete when it holds all 36;
* flights join the buckets on (airport, date of the anchor time) and cut their
  12 readings out of the list by position.

Both joins shuffle flights and buckets on (airport, date) and a salt. The lists
are bounded (36 per bucket). A hub's
flights spread over its days; should one airport-day still hold a large share
of all flights, ``operators.joins.salted_join`` spreads it by copying
its single bucket row into salts instead of sending all its flights to one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.operators.joins import hot_keys, salted_join
from lookback.schemas import LOOKBACK_HOURS, READING_FIELDS, slot_name

BUCKET_HOURS = 36
# Readings at or after this hour also open the next day's bucket.
BUCKET_SPLIT_HOUR = 12

COVERAGE_BUCKET = "bucket"
COVERAGE_WINDOW = "window"


def flight_day_keys(flights: DataFrame) -> DataFrame:
    """Flights with both times known, plus their departure and arrival dates."""
    return flights.where(F.col("dep_ts").isNotNull() & F.col("arr_ts").isNotNull()).withColumns(
        {"dep_date": F.to_date("dep_ts"), "arr_date": F.to_date("arr_ts")}
    )


def bucket_dates(ts: Column | str) -> Column:
    """The one or two day buckets a reading at ``ts`` belongs to."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.to_date(t)
    return F.when(F.hour(t) >= BUCKET_SPLIT_HOUR, F.array(d, F.date_add(d, 1))).otherwise(F.array(d))


def day_history_buckets(hourly: DataFrame) -> DataFrame:
    """Per (airport_id, bucket_date): ``readings`` (count), ``first_ts``,
    ``last_ts`` and ``history``, the bucket's readings as structs in time order."""
    reading = F.struct(*[F.col(c) for c in READING_FIELDS]).alias("reading")
    exploded = hourly.select(
        "airport_id",
        F.explode(bucket_dates("obs_ts")).alias("bucket_date"),
        "obs_ts",
        reading,
    )
    return exploded.groupBy("airport_id", "bucket_date").agg(
        F.count("*").alias("readings"),
        F.min("obs_ts").alias("first_ts"),
        F.max("obs_ts").alias("last_ts"),
        # airport_id leads the struct and is constant in a bucket: sorted by time.
        F.sort_array(F.collect_list("reading")).alias("history"),
    )


def complete_days(buckets: DataFrame) -> DataFrame:
    """Buckets holding every hour from 12:00 of the previous date to 23:00."""
    return buckets.where(F.col("readings") == BUCKET_HOURS)


def _hours_present(history: Column, date: Column) -> Column:
    """The hours that a bucket holds as bits of a number, the lowest for 12:00 of
    the previous day."""

    def bit(reading: Column) -> Column:
        own_day = (F.to_date(reading["obs_ts"]) == date).cast("int")
        place = F.hour(reading["obs_ts"]) + own_day * 24 - BUCKET_SPLIT_HOUR
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return F.aggregate(history, F.lit(0).cast("long"), lambda bits, reading: bits.bitwiseOR(bit(reading)))


def _first_place(anchor: Column, hours: int) -> Column:
    """Where in a complete bucket the ``hours`` up to ``anchor`` begin: place 0 is
    12:00 of the previous day, so the hour ``h`` of the bucket date is at ``h + 12``."""
    return F.hour(anchor) + (BUCKET_HOURS - 24 - hours + 1)


def _all_present(present: Column, anchor: Column, hours: int) -> Column:
    """Whether a bucket holds every one of the ``hours`` up to ``anchor``."""
    wanted = F.lit((1 << hours) - 1).cast("long")
    return F.call_function("shiftright", present, _first_place(anchor, hours)).bitwiseAND(wanted) == wanted


def _cut(history: Column, present: Column | None, anchor: Column, hours: int) -> Column:
    """The readings of the ``hours`` up to ``anchor``, all of which the bucket holds.
    ``present`` is needed where other hours may be missing: those before the cut
    move it forward. A plain slice keeps the expression cheap."""
    place = _first_place(anchor, hours)
    if present is not None:
        earlier = F.call_function("shiftleft", F.lit(1).cast("long"), place) - 1
        place = F.bit_count(present.bitwiseAND(earlier))
    return F.slice(history, place + 1, F.lit(hours))


def _lookback(
    flights: DataFrame,
    buckets: DataFrame,
    airport_col: str,
    date_col: str,
    anchor_col: str,
    out_col: str,
    hours: int,
    coverage: str,
    hot: DataFrame | None,
    together: str | None = None,
) -> DataFrame:
    if coverage not in (COVERAGE_BUCKET, COVERAGE_WINDOW):
        raise ValueError(f"coverage must be {COVERAGE_BUCKET!r} or {COVERAGE_WINDOW!r}")
    if not 1 <= hours <= BUCKET_HOURS - 24:
        raise ValueError(f"hours must be between 1 and {BUCKET_HOURS - 24}, got {hours}")
    usable = complete_days(buckets) if coverage == COVERAGE_BUCKET else buckets
    present = None if coverage == COVERAGE_BUCKET else F.col("_present")
    side = usable.select(
        F.col("airport_id").alias(airport_col),
        F.col("bucket_date").alias(date_col),
        F.col("history").alias("_bucket_history"),
        *([] if present is None else [_hours_present(F.col("history"), F.col("bucket_date")).alias("_present")]),
    )
    cols = flights.columns
    scalars = [c for c in ("origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min") if c in cols]
    joined = salted_join(flights, side, [airport_col, date_col], hot, salt_cols=scalars, together=together)
    if present is not None:
        joined = joined.where(_all_present(present, F.col(anchor_col), hours))
    return joined.select(*cols, _cut(F.col("_bucket_history"), present, F.col(anchor_col), hours).alias(out_col))


def origin_lookback_join(
    flights: DataFrame,
    buckets: DataFrame,
    hours: int = LOOKBACK_HOURS,
    coverage: str = COVERAGE_BUCKET,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add ``origin_history``: the origin readings in ``(dep_ts - hours, dep_ts]``,
    oldest first. ``flights`` comes from ``flight_day_keys``.

    With ``coverage="bucket"`` a flight is kept only when its origin's day bucket
    is complete; with ``"window"`` only its own hours must all be present.
    ``hot`` names busy (origin_id, dep_date), as ``hot_keys`` returns them."""
    return _lookback(flights, buckets, "origin_id", "dep_date", "dep_ts", "origin_history", hours, coverage, hot)


def destination_lookback_join(
    flights: DataFrame,
    buckets: DataFrame,
    hours: int = LOOKBACK_HOURS,
    coverage: str = COVERAGE_BUCKET,
    hot: DataFrame | None = None,
    dates_together: bool = False,
) -> DataFrame:
    """Add ``dest_history``: the destination readings in ``(arr_ts - hours, arr_ts]``.
    ``hot`` names busy (dest_id, arr_date), as ``hot_keys`` returns them.

    Flights bring their origin's readings along. With ``dates_together`` those of one
    date stay side by side, so that equal readings compress; see ``operators.joins``."""
    together = "arr_date" if dates_together else None
    return _lookback(flights, buckets, "dest_id", "arr_date", "arr_ts", "dest_history", hours, coverage, hot, together)


def widen_hour_slots(df: DataFrame, hours: int = LOOKBACK_HOURS, dest_hours: int | None = None) -> DataFrame:
    """Histories to one struct column per hour: ``wo_11h`` (oldest) to ``wo_00h``
    (the departure hour), then the flight, then ``wd_11h`` to ``wd_00h``.
    ``dest_hours`` is the length of the destination's history where it differs."""
    dest_hours = dest_hours or hours
    origin = [
        F.get("origin_history", hours - 1 - s).alias(slot_name("origin", s)) for s in range(hours - 1, -1, -1)
    ]
    dest = [
        F.get("dest_history", dest_hours - 1 - s).alias(slot_name("destination", s))
        for s in range(dest_hours - 1, -1, -1)
    ]
    return df.select(*origin, "origin_id", "dest_id", "dep_ts", "arr_ts", *dest, "delay_min")


def lookback_join(
    flights: DataFrame, hourly: DataFrame, hours: int = LOOKBACK_HOURS, coverage: str = COVERAGE_BUCKET
) -> DataFrame:
    """Flights and hourly weather to the joined flight-weather table."""
    buckets = day_history_buckets(hourly)
    keyed = flight_day_keys(flights)
    hot = [hot_keys(keyed, keys) for keys in (["origin_id", "dep_date"], ["dest_id", "arr_date"])]
    with_origin = origin_lookback_join(keyed, buckets, hours, coverage, hot[0])
    with_dest = destination_lookback_join(with_origin, buckets, hours, coverage, hot[1])
    return widen_hour_slots(with_dest, hours)


def flight_weather_long(joined: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """One row per flight, side and slot (0 = the anchor hour) with the slot's
    reading fields, for analysis and comparison."""
    entries = []
    for side in ("origin", "destination"):
        for s in range(hours):
            r = F.col(slot_name(side, s))
            entries.append(
                F.struct(
                    F.lit(side).alias("side"),
                    F.lit(s).alias("slot"),
                    r["obs_ts"].alias("obs_ts"),
                    r["temp_c"].alias("temp_c"),
                    r["visibility"].alias("visibility"),
                    r["wind_speed"].alias("wind_speed"),
                    r["precip"].alias("precip"),
                    r["sky"].alias("sky"),
                    r["weather_type"].alias("weather_type"),
                )
            )
    return joined.select(
        "origin_id", "dest_id", "dep_ts", "arr_ts", "delay_min", F.inline(F.array(*entries))
    )
