"""Weather text tokens: exact-match tokens, padded numbers, sky codes.

The token values below are made up for the test in the shapes raw reports use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lookback.functions import tokens as tk

SKY = [
    ("CLR", "CLR"),
    ("FEW018 BKN040 OVC100", "OVC"),
    ("VV002", "VV"),
    ("BKN020CB", "CB"),
    ("SCT010s", "s"),
    ("M", "M"),
    (" OVC008", "OVC"),
    ("CLR ", "CLR"),
    ("FEW015TCU BKN030", "BKN"),
    (None, "OTHER"),
    ("", "OTHER"),
    ("   ", "OTHER"),
    ("123", "OTHER"),
    ("FEW010 ///", "OTHER"),
]
WIND = [("VR", -1), (" 5", 5), ("12.7", 12), ("-3.5", -3), ("M", None), ("VR ", None), ("", None), (None, None)]
PRECIP = [("T", 0.0), (" ", 0.0), ("0.25", 0.25), ("  T", None), ("0.01s", None), ("M", None), ("", None), (None, None)]
NUMBERS = [(" 10", 10.0), ("10 ", 10.0), ("\u00a01.00", None), ("1\u2003", None), ("\t1.00\r\n", 1.0), ("10.00V", None), ("*", None), ("1d", None), ("NaN", None), ("+5", 5.0), (".5", 0.5), ("1e2", 100.0)]
WTYPE = [("M", ""), (None, None), ("-RA BR", "-RA BR"), (" ", " ")]


def _map(spark, pairs, fn, in_type="string"):
    df = spark.createDataFrame([(a,) for a, _ in pairs], f"v {in_type}")
    got = [r[0] for r in df.select(fn(F.col("v"))).collect()]
    return got, [b for _, b in pairs]


@pytest.mark.parametrize(
    "pairs,fn",
    [(SKY, tk.sky_code), (WIND, tk.wind_speed_value), (PRECIP, tk.precip_value), (NUMBERS, tk.parse_number), (WTYPE, tk.weather_type_clean)],
)
def test_token_rules(spark, pairs, fn):
    got, want = _map(spark, pairs, fn)
    assert got == want
