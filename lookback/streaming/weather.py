"""Streaming weather jobs.

``exact_dedup`` drops exactly repeated readings with Spark's stateful
de-duplication; its file sink and checkpoint make the output exactly-once.

``hourly_weather`` keeps the hourly imputed table current while readings
arrive in any order. A reading can change its whole station-day (day means,
the hourly pick), and every step of the hourly build is local to a
(station, date), so each micro-batch

1. appends its readings of used stations to a raw store partitioned by
   ``obs_date`` (under its own batch id, so a replay replaces them), and
2. rebuilds every date the batch touched from the raw store (a partition-pruned
   read) and overwrites those dates in the hourly table.

Late and corrected readings thus update their day in place; nothing is lost or
counted twice, and after the last batch the table equals the batch build.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lookback.operators import weather as wx
from lookback.schemas import READING_FIELDS
from lookback.streaming.sources import write_batch

HOURLY_PARTITION = "obs_date"


def exact_dedup(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each distinct row of ``stream`` once to Parquet at ``out``.

    The state holds one key per distinct row; a state store on local disk with
    a durable changelog (for example the RocksDB provider) keeps it off-heap."""
    writer = (
        stream.dropDuplicates()
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)


def _rebuild_days(spark: SparkSession, raw_store: str, dates: list[int], airports: DataFrame) -> DataFrame:
    readings = spark.read.parquet(raw_store).where(F.col("obs_date").isin(dates))
    hourly = wx.hourly_from_raw(readings.select(*wx.WEATHER_USED_COLUMNS), "wban")
    return wx.reading_columns(wx.attach_airport(hourly, airports)).withColumn(
        HOURLY_PARTITION, F.date_format("obs_ts", "yyyyMMdd").cast("int")
    )


def hourly_weather(
    stream: DataFrame, airports: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the hourly table at ``out``/hourly from a stream of raw readings.

    ``airports`` is the static airport list, used as given: the caller knows its
    size and decides whether to broadcast it."""
    raw_store = os.path.join(out, "raw")
    hourly_out = os.path.join(out, "hourly")
    used = wx.filter_used_stations(stream.select(*wx.WEATHER_USED_COLUMNS), airports)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            # One row per calendar date touched: a short list.
            dates = [r[0] for r in batch.select("obs_date").distinct().collect() if r[0] is not None]
            if not dates:
                return
            write_batch(batch, raw_store, batch_id, partition_by=("obs_date",))
        finally:
            batch.unpersist()
        rebuilt = _rebuild_days(spark, raw_store, dates, airports)
        # A row without an airport per date touched, so that a date that a
        # correction has emptied is replaced as well.
        touched = spark.createDataFrame([(d,) for d in dates], f"{HOURLY_PARTITION} int")
        rebuilt = rebuilt.unionByName(touched, allowMissingColumns=True).hint("rebalance", HOURLY_PARTITION)
        (
            rebuilt.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(HOURLY_PARTITION)
            .parquet(hourly_out)
        )

    writer = used.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    """The maintained hourly table."""
    return spark.read.parquet(os.path.join(out, "hourly")).where("airport_id IS NOT NULL").select(*READING_FIELDS)
