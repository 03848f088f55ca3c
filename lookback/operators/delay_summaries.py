"""Delay quantiles over any range of days from small daily summaries.

A summary lists delays with weights. Up to a day's share of ``POINTS`` equal
slices of the day's ranks, neighbouring delays are counted as the highest of
them; a delay that fills a slice by itself stays exact. So a day's ranks shift by
less than one slice, and merging any days adds no error: quantiles over them are
off by less than 1 / ``POINTS`` of their flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POINTS = 400
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(flights: DataFrame, points: int = POINTS) -> DataFrame:
    """``origin_id, date, delay_min, flights`` per airport and departure date.

    Equal delays are counted before they are ranked, so a busy airport-day costs
    no more than its number of different delays."""
    timed = flights.where("dep_ts IS NOT NULL AND arr_ts IS NOT NULL AND delay_min IS NOT NULL")
    counts = timed.groupBy("origin_id", F.to_date("dep_ts").alias("date"), "delay_min").agg(F.count("*").alias("n"))
    day = Window.partitionBy("origin_id", "date")
    last_rank = F.sum("n").over(day.orderBy("delay_min"))
    slices = counts.withColumns({"last": last_rank, "all": F.sum("n").over(day)}).withColumns(
        {"slice": F.floor((F.col("last") - 1) * points / F.col("all")), "alone": F.when(F.col("n") * points >= F.col("all"), F.col("delay_min"))}
    )
    merged = slices.groupBy("origin_id", "date", "slice", "alone").agg(F.max("delay_min").alias("delay_min"), F.sum("n").alias("flights"))
    return merged.select("origin_id", "date", "delay_min", "flights")


def store_summaries(flights: DataFrame, path: str, points: int = POINTS) -> None:
    """Write the summaries of all dates in ``flights`` under ``path``, one folder
    per date; a rerun replaces its dates and leaves the others."""
    summaries = daily_summaries(flights, points).repartition("date")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """What ``store_summaries`` has written so far."""
    return spark.read.schema("origin_id bigint, delay_min double, flights bigint, date date").parquet(path)


def rolling_quantiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``origin_id, date, flights, p50, p90, p99`` per airport and date with
    flights, over the ``days`` up to that date."""
    present = summaries.select("origin_id", "date").distinct()
    dates = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    recent = summaries.select("origin_id", dates.alias("date"), "delay_min", "flights").join(present, ["origin_id", "date"], "left_semi")
    counts = recent.groupBy("origin_id", "date", "delay_min").agg(F.sum("flights").alias("n"))
    window = Window.partitionBy("origin_id", "date")
    ranked = counts.withColumns({"last": F.sum("n").over(window.orderBy("delay_min")), "all": F.sum("n").over(window)})
    quantiles = [
        F.min(F.when(F.col("last") >= F.ceil(F.col("all") * q), F.col("delay_min"))).alias(name) for name, q in QUANTILES.items()
    ]
    return ranked.groupBy("origin_id", "date").agg(F.sum("n").alias("flights"), *quantiles)
