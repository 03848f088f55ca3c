"""Exact de-duplication of documents by content.

Texts are equal when they agree after white space is deleted. One pass over the
documents keeps the hashes of the normalised texts; rows are grouped by the
128-bit hash. Where a group has several rows, their texts are compared byte by
byte: equal texts collapse within each task before they are shuffled, and a
hash found to stand for two different texts is split by a longer hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.row_keys import keep_one_row_each, row_key
from lookback.plans.storage import broadcast_if_bounded, checkpointed

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised_text(text: F.Column) -> F.Column:
    """``text`` without its ASCII white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c)), WHITE_SPACE, F.coalesce(text, F.lit("")))


def collided_hashes(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``hash`` values in ``rows`` (``doc_id, hash``) that stand for more
    than one normalised text of ``docs``, found by comparing the texts."""
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    suspects, _ = broadcast_if_bounded(rows.join(repeated, "hash", "left_semi").select("doc_id"))
    same_id = F.expr("d.doc_id <=> s.doc_id")
    texts = docs.alias("d").join(suspects.alias("s"), same_id, "left_semi").select(normalised_text(F.col("text")).alias("body"))
    distinct = texts.select(F.unhex(F.md5("body")).alias("hash"), "body").distinct()
    return distinct.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def _rows_and_groups(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` with a number of its own (``row``) and its text's
    hashes, and the groups of equal texts with the ``first`` row, which stays."""
    body = normalised_text(F.col("text"))
    rows = checkpointed(
        spark,
        docs.select("doc_id", F.char_length("text").alias("length"), row_key().alias("row_key"), body.alias("body")).select(
            "doc_id",
            F.coalesce("length", F.lit(0)).alias("length"),
            "row_key",
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.md5("body")).alias("hash"),
            F.unhex(F.sha2("body", 256)).alias("sha"),
        ),
        "text-hashes",
    )
    collided = checkpointed(spark, collided_hashes(docs, rows.select("doc_id", "hash")), "collided-hashes")
    collided, _ = broadcast_if_bounded(collided.withColumn("collided", F.lit(True)))
    keyed = rows.join(collided, "hash", "left").withColumn("part", F.when(F.col("collided"), F.col("sha")))
    order = F.struct((-F.col("length")).alias("size"), F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key", "row")
    groups = keyed.groupBy("hash", "part").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    # Stored first, so that both join sides come from a plain shuffle and the
    # rows of a very large group can be split over several tasks.
    return keyed, checkpointed(spark, groups, "text-groups")


def duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the longest original stays, then the smallest ``doc_id``, null
    ids last. A null text equals an empty one; an empty table gives an empty
    result; other columns are ignored. Rows that repeat a ``doc_id`` each count
    and each come back; ``kept`` is true for exactly one row of a group.
    """
    rows, groups = _rows_and_groups(spark, docs)
    members = rows.alias("m").join(
        groups.alias("g"), F.expr("m.hash = g.hash AND m.part <=> g.part")
    )
    return members.select(
        "m.doc_id",
        F.col("g.first.doc_id").alias("keep_id"),
        "g.group_size",
        F.expr("m.row = g.first.row").alias("kept"),
        F.lower(F.hex("m.sha")).alias("text_sha256"),
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with its columns unchanged."""
    rows, groups = _rows_and_groups(spark, docs)
    return keep_one_row_each(spark, docs, rows, groups.select(F.col("first.row_key").alias("row_key")))
