"""How far the distribution of each feature has moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookback.operators.features import feature_roles


def feature_drift(table: DataFrame, recent: str) -> DataFrame:
    """``column_name, distance`` per feature of ``table``, from 0 (equal shares) to
    1 (nothing in common), between the rows for which the boolean column
    ``recent`` holds and the others.

    For text half the summed differences of the values' shares, for numbers the
    largest difference of the shares at or below a value. Nulls and NaN are no
    values; without any in one of the groups the distance is null. Values are
    counted once for all columns, then compared per column."""
    text, numeric = feature_roles(table)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in text]
    entries += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in numeric]
    known = F.col("text").isNotNull() | (F.col("number").isNotNull() & ~F.isnan("number"))
    values = table.select(F.col(recent).alias("_recent"), F.inline(F.array(*entries)))
    counts = values.groupBy("column_name", "text", "number").agg(
        F.count_if(known & F.col("_recent")).alias("now"), F.count_if(known & ~F.col("_recent")).alias("before")
    )
    column = Window.partitionBy("column_name")
    shares = counts.withColumns({c: F.try_divide(c, F.sum(c).over(column)) for c in ("now", "before")})
    apart = F.col("now") - F.col("before")
    below = F.sum(apart).over(column.orderBy("number"))
    distances = shares.select("column_name", "text", F.abs(apart).alias("apart"), F.abs(below).alias("below"))
    of_text = F.col("column_name").isin(text)
    distance = F.when(F.first(of_text), F.sum("apart") / 2).otherwise(F.max("below"))
    return distances.groupBy("column_name").agg(distance.alias("distance"))
