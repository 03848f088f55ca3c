"""Mixing the sources of a corpus to target weights.

Sizes are summed per source, and each source is given a share of the whole by
its weight, up to a limit of repetition; what a small source cannot take goes to
the others by weight. Share over size is the source's repetition rate: every
document is taken floor(rate) times, and once more with the rest as probability,
drawn from a hash of the document, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookback.functions.draws import uniform_draw
from lookback.plans.storage import broadcast_if_bounded, checkpointed

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 42


def word_count(text: str) -> F.Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _numbered(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``, 0 for the first by code point, null last. Each
    task numbers its own sorted range; only the counts of the ranges meet."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")
    )
    stored = checkpointed(spark, ordered, "mixture-sources")
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored.groupBy("range").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    starts = starts.select("range", "first", F.coalesce(before, F.lit(0)).alias("start"))
    return stored.join(starts, "range").withColumn("place", F.col("row") - F.col("first") + F.col("start")).drop("range", "row", "first", "start")


def source_targets(
    spark: SparkSession, sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    The sources in code-point order, null last, have the ``weights`` in turn.
    Targets sum to the size of the corpus and stay within ``max_repeats`` times
    their source's size; a source without words has target 0."""
    if max_repeats < 1:
        raise ValueError("max_repeats below 1 cannot fill the mix")
    sources = _numbered(spark, sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = checkpointed(spark, sources.select("source", "source_size", weight.alias("weight")), "mixture-weights")
    limit = F.col("source_size") * float(max_repeats)
    # What one unit of weight takes: it rises as sources reach their limit, and
    # stands still once none is above.
    unit, before = 0.0, -1.0
    while unit > before:
        full = F.col("weight") * unit > limit
        row = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        before = unit
        if row["all"] and row["open"]:
            unit = max(unit, (row["all"] - (row["taken"] or 0.0)) / row["open"])
    return sources.select("source", "source_size", F.least(F.col("weight") * unit, limit).alias("target"))


def _with_copies(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``rows`` (with ``doc_id, source, text_hash``) joined to their source's
    targets, and ``copies``, how often each is taken."""
    targets, _ = broadcast_if_bounded(targets.withColumnRenamed("source", "of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    more = uniform_draw(seed, "mixture", "doc_id", "text_hash") < rate - F.floor(rate)
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("copies", F.floor(rate) + more.cast("bigint"))


def repetitions(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` per row of ``docs`` (``doc_id,
    source, text``): how often the mix takes it.

    Null and empty texts have size 0. Null sources are one source. Rows equal in
    id and text draw alike; an empty table gives an empty result; other columns
    are ignored."""
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"))
    sizes = checkpointed(spark, sizes, "mixture-sizes")
    found = _with_copies(sizes, source_targets(spark, sizes, weights, max_repeats), seed)
    return found.select("doc_id", "size", "source_size", "target", "copies")


def mixed(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as
    ``repetitions`` says."""
    targets = source_targets(spark, docs.select("source", word_count("text").alias("size")), weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    repeated = _with_copies(rows, targets, seed).where("copies > 0")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
