"""Keys that tell the rows of a corpus apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.plans.storage import broadcast_if_bounded, checkpointed


def row_key() -> F.Column:
    """A 128-bit hash of ``doc_id`` and ``text``. A null id differs from every
    other; a null text equals an empty one."""
    doc_id = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit(""))
    return F.unhex(F.md5(F.concat_ws("\0", doc_id, F.coalesce("text", F.lit("")))))


def smallest_id() -> F.Column:
    """The row of a group with the smallest ``doc_id``, null ids last, as a
    struct with ``doc_id`` and ``row_key``."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key"))


def keep_one_row_each(spark: SparkSession, docs: DataFrame, rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``row_key`` in ``chosen``, columns unchanged.
    ``rows`` holds the ``row_key`` of every row of ``docs``."""
    repeated = rows.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key")
    repeated = checkpointed(spark, repeated.join(chosen, "row_key", "left_semi"), "repeated-rows")
    keyed = docs.withColumn("row_key", row_key())
    if repeated.isEmpty():
        return keyed.join(chosen, "row_key", "left_semi").select(docs.columns)
    once = keyed.join(chosen.join(repeated, "row_key", "left_anti"), "row_key", "left_semi").select(docs.columns)
    # Rows loaded several times collapse within each task before they are shuffled.
    again = keyed.join(broadcast_if_bounded(repeated)[0], "row_key", "left_semi")
    firsts = again.groupBy("row_key").agg(F.first(F.struct(*docs.columns)).alias("row"))
    return once.union(firsts.select("row.*"))
