"""Command line for the preparation, refresh and prediction jobs.

Run with ``spark-submit``, shipping the package (``zip -r lookback.zip
lookback``), or with ``python -m lookback.plans.cli`` for a local session::

    spark-submit --py-files lookback.zip lookback/plans/cli.py prepare /data/flights /shared/flight_weather
    spark-submit --py-files lookback.zip lookback/plans/cli.py refresh /data/flights /shared/by_date 2024-02-01 2024-02-07
    spark-submit --py-files lookback.zip lookback/plans/cli.py train /shared/flight_weather --chunks all

Shuffle sizing follows the input: unless the submitter set them, the initial
number of shuffle partitions is the input size over the target partition size
(adaptive execution then coalesces small partitions and splits skewed ones).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from lookback.plans.prediction import train_delay_model
from lookback.plans.preparation import Preparation
from lookback.plans.refresh import refresh_flight_weather
from lookback.sources import chunks as ch

TARGET_PARTITION_BYTES = 128 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def input_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def size_shuffles(spark: SparkSession, total_bytes: int, partition_bytes: int = TARGET_PARTITION_BYTES) -> None:
    """Set shuffle sizing for ``total_bytes`` of input where not set already."""
    conf = spark.sparkContext.getConf()
    if not conf.contains("spark.sql.shuffle.partitions"):
        wanted = -(-total_bytes // partition_bytes)
        spark.conf.set(
            "spark.sql.shuffle.partitions", str(max(MIN_SHUFFLE_PARTITIONS, wanted))
        )
    if not conf.contains("spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lookback")
    parser.add_argument("--partition-mb", type=int, default=128, help="size of a shuffle partition")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("prepare", help="raw tables to the joined table, written in 20 chunks")
    p.add_argument("data_dir")
    p.add_argument("out")
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="form of the raw tables")
    p.add_argument("--seed", type=int, default=ch.DEFAULT_SEED)
    r = sub.add_parser("refresh", help="rebuild a range of departure dates of the joined table")
    r.add_argument("data_dir")
    r.add_argument("out")
    r.add_argument("first", type=_date)
    r.add_argument("last", type=_date)
    t = sub.add_parser("train", help="chunked joined table to a forest and hold-out metrics")
    t.add_argument("chunks_dir")
    t.add_argument("--chunks", default="all", help="'all' or a comma-separated list of chunk numbers")
    t.add_argument("--threshold", type=float, default=15)
    t.add_argument("--origin-range", type=int, default=2)
    t.add_argument("--dest-range", type=int, default=5)
    t.add_argument("--trees", type=int, default=60)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lookback-{args.job}").getOrCreate()
    source = args.data_dir if args.job in ("prepare", "refresh") else args.chunks_dir
    size_shuffles(spark, input_bytes(spark, source), args.partition_mb << 20)
    if args.job == "prepare":
        ch.write_random_chunks(Preparation.from_dir(spark, args.data_dir, fmt=args.format, dates_together=True).joined, args.out, seed=args.seed)
    elif args.job == "refresh":
        refresh_flight_weather(spark, args.data_dir, args.out, args.first, args.last)
    else:
        chosen = None if args.chunks == "all" else [int(c) for c in args.chunks.split(",")]
        joined = ch.read_chunks(spark, args.chunks_dir, chosen).drop(ch.CHUNK_COLUMN)
        result = train_delay_model(
            spark, joined, args.threshold, args.origin_range, args.dest_range, num_trees=args.trees
        )
        print(json.dumps(result.metrics.first().asDict()))


if __name__ == "__main__":
    main()
