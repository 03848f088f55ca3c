"""Property tests: token parsers agree with a plain-Python statement of their
rules on generated text, and prepared tables do not depend on how the input
is partitioned."""

from __future__ import annotations

import math
import os
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lookback.functions import tokens as tk
from lookback.plans.preparation import Preparation
from lookback.sources.tables import read_inputs

from rows import mismatch, spark_rows

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
SKY = re.compile(r"([A-Za-z]+)[0-9]*$")
# Generated text mixes digits, signs, letters used by the reports and spaces.
ALPHABET = "0123456789.+-eMVTRBKNOC /" + " \xa0"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=9)), min_size=1, max_size=60)


def number(text):
    if text is None:
        return None
    t = text.strip(string.whitespace)
    return float(t) if NUMBER.fullmatch(t) else None


def sky(text):
    m = SKY.search((text or "").strip(string.whitespace))
    return m.group(1) if m else "OTHER"


def wind(text):
    if text == "VR":
        return -1
    x = number(text)
    return None if x is None or not math.isfinite(x) or abs(x) >= 2**31 else int(x)


def precip(text):
    return 0.0 if text in ("T", " ") else number(text)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=12, deadline=None)
@given(texts)
def test_token_parsers_follow_their_rules(spark, values):
    assert _apply(spark, values, tk.parse_number) == [number(v) for v in values]
    assert _apply(spark, values, tk.sky_code) == [sky(v) for v in values]
    assert _apply(spark, values, tk.wind_speed_value) == [wind(v) for v in values]
    assert _apply(spark, values, tk.precip_value) == [precip(v) for v in values]


def test_prepared_tables_ignore_input_partitioning(spark, data_root):
    flights, weather, stations = read_inputs(spark, os.path.join(data_root, "odd"))
    plain = Preparation.from_tables(flights, weather, stations)
    shuffled = Preparation.from_tables(
        flights.repartition(7), weather.repartition(5).sortWithinPartitions("obs_time"), stations.repartition(3)
    )
    for name in ("flights", "weather", "joined"):
        a = spark_rows(getattr(plain, name))[1]
        b = spark_rows(getattr(shuffled, name))[1]
        assert a and mismatch(a, b) is None, name
