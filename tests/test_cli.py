"""The command line runs the preparation and prediction jobs end to end."""

from __future__ import annotations

import json
import os

from lookback.plans import cli


def test_shuffle_sizing_respects_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    cli.size_shuffles(spark, 10 * 1024**4)
    after = spark.conf.get("spark.sql.shuffle.partitions")
    if spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        assert after == before
    else:
        assert int(after) == 81920
    spark.conf.set("spark.sql.shuffle.partitions", before)
