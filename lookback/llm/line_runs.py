"""Removal of runs of lines that occur earlier in the corpus.

Runs of lines are ranked by prefix doubling: the rank of a run of 2n lines is made
of the ranks of its two halves, so equal ranks are an interval of the suffix array
whose common prefix has at least that many lines. A run of any length is known by
the ranks of the two runs, a power of two long, that cover it.

A repeated run goes if it is too long to recur by chance, counted in letters and
digits over all its lines. Every such run consists of shortest ones of sufficient
size, and each line begins and ends one of these; so two runs per line are looked
up, and those that stand earlier too are merged into maximal runs. The first copy
stays, by document id. Blank lines are passed over: they neither end a run nor
make two runs differ.

Ranks are 128-bit hashes instead of places in a global order: intervals only need
equality, and no task ever has to sort the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookback.plans.storage import checkpointed

# Runs with fewer bytes of letters and digits recur by chance and are kept.
LEAST_SIZE = 50


def _filled(line: F.Column) -> F.Column:
    """Whether a line holds more than white space."""
    return F.btrim(line, F.lit(" \t\r")) != ""


def _repeated(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``doc_id, row, line, rank``) whose rank occurs again, with
    ``later``: whether an equal run stands before, by id (nulls last), row, line."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "line")
    ranks = rows.groupBy("rank").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    # Both sides of the join are stored, so that Spark can split a very common rank.
    ranks = checkpointed(spark, ranks.select("rank", F.col("first.row").alias("first_row"), F.col("first.line").alias("first_line")), "run-ranks")
    later = (F.col("row") != F.col("first_row")) | (F.col("line") != F.col("first_line"))
    return checkpointed(spark, rows.join(ranks, "rank").select(*rows.columns, later.alias("later")), "line-runs")


def shortest_runs(lines: DataFrame, least: int) -> DataFrame:
    """``row, line, length`` of the shortest runs with a summed ``size`` of at
    least ``least`` that begin or end at each line of ``lines``."""
    until = F.sum("size").over(Window.partitionBy("row").orderBy("line"))
    summed = lines.select("row", "line", (until - F.col("size")).alias("before"), until.alias("until"))

    def closest(answer: str, asked: F.Column, falling: bool) -> F.Column:
        """Lines mixed with the sums they ask for: the last line passed answers."""
        rows = summed.select(
            "row",
            F.inline(F.array(
                F.struct(F.col(answer).alias("sum"), F.col("line").alias("found"), F.lit(None).cast("int").alias("line")),
                F.struct(asked.alias("sum"), F.lit(None).cast("int").alias("found"), F.col("line").alias("line")),
            )),
        )
        sort = (lambda c: F.col(c).desc()) if falling else (lambda c: F.col(c).asc())
        order = Window.partitionBy("row").orderBy(sort("sum"), F.col("found").isNull(), sort("found"))
        passed = F.last("found", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("found", passed).where("line IS NOT NULL AND found IS NOT NULL")

    ends = closest("until", F.col("before") + least, falling=True).select("row", "line", (F.col("found") - F.col("line") + 1).alias("length"))
    begins = closest("before", F.col("until") - least, falling=False).select("row", F.col("found").alias("line"), (F.col("line") - F.col("found") + 1).alias("length"))
    return ends.union(begins).distinct()


def repeated_runs(spark: SparkSession, docs: DataFrame, least: int = LEAST_SIZE) -> DataFrame:
    """``row, start, stop`` of the maximal runs of lines that consist of earlier
    ones, for ``docs`` with ``row`` (unique), ``doc_id`` and ``text``. Lines are
    counted without the blank ones."""
    lines = docs.select("doc_id", "row", F.posexplode(F.filter(F.split("text", "\n"), _filled)).alias("line", "text"))
    size = F.octet_length(F.regexp_replace("text", r"[^\p{L}\p{N}]+", "")).cast("bigint").alias("size")
    lines = checkpointed(spark, lines.select("doc_id", "row", "line", F.unhex(F.md5("text")).alias("rank"), size), "lines")
    current = _repeated(spark, lines.drop("size"))
    # Runs can only repeat where all their lines do.
    wanted = checkpointed(spark, shortest_runs(lines, least), "shortest-runs")
    longest = wanted.agg(F.max("length")).first()[0] or 0
    found, length = [], 1
    while length <= longest and not current.isEmpty():
        here = wanted.where(F.col("length").between(length, 2 * length - 1)).withColumn("second", F.col("line") + F.col("length") - length)
        ranked = here.join(current.drop("later"), ["row", "line"])
        if length > 1:
            ends = current.select("row", F.col("line").alias("second"), F.col("rank").alias("end"))
            ranked = ranked.join(ends, ["row", "second"]).withColumn("rank", F.unhex(F.md5(F.concat("rank", "end", F.col("length").cast("string").cast("binary")))))
        runs = _repeated(spark, ranked.select("doc_id", "row", "line", "length", "rank")) if length > 1 else ranked.join(current.select("row", "line", "later"), ["row", "line"])
        found.append(runs.where("later").select("row", F.col("line").alias("start"), (F.col("line") + F.col("length")).alias("stop")))
        following = Window.partitionBy("row").orderBy("line").rangeBetween(length, length)
        doubled = current.withColumn("next", F.first("rank").over(following)).where("next IS NOT NULL")
        length *= 2
        if length <= longest:
            current = _repeated(spark, doubled.select("doc_id", "row", "line", F.unhex(F.md5(F.concat("rank", "next"))).alias("rank")))
    if not found:
        return spark.createDataFrame([], "row bigint, start int, stop int")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    in_order = Window.partitionBy("row").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = every.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def remove_repeated_runs(spark: SparkSession, docs: DataFrame, least: int = LEAST_SIZE) -> DataFrame:
    """``doc_id, n_lines, n_removed, longest_run, kept`` per row of ``docs``.

    Runs with at least ``least`` bytes of letters and digits go where they stand
    earlier too, also within one text. Rows that repeat an id are documents of
    their own; null ids come last. Null counts as an empty text, which has one
    empty line; blank lines between lines that go do so too, others stay;
    an empty table gives an empty result; other columns are ignored."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    docs = checkpointed(spark, docs, "numbered-texts")
    runs = repeated_runs(spark, docs, least).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("runs"))
    joined = docs.select("row", "doc_id", F.split("text", "\n").alias("lines")).join(runs, "row", "left")
    # From places among the filled lines to places among all.
    numbers = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: _filled(F.get("lines", i)))
    placed = joined.withColumn("filled", F.when(F.col("runs").isNotNull(), numbers))
    bounds = lambda run: F.struct(F.get("filled", run["start"]).alias("start"), (F.get("filled", run["stop"] - 1) + 1).alias("stop"))
    placed = placed.select("doc_id", "lines", F.size("lines").alias("n"), F.transform("runs", bounds).alias("gone"))
    sizes = F.transform("gone", lambda g: (g["stop"] - g["start"]).cast("bigint"))
    # What stays lies between the runs: before the first, between two, after the last.
    none = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop")))
    end = F.array(F.struct(F.col("n").alias("start"), F.col("n").alias("stop")))
    between = F.zip_with(F.concat(none, "gone"), F.concat("gone", end), lambda a, b: F.slice("lines", a["stop"] + 1, b["start"] - a["stop"]))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.flatten(between))
    return placed.select(
        "doc_id",
        F.col("n").cast("bigint").alias("n_lines"),
        F.coalesce(F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, n: a + n), F.lit(0)).alias("n_removed"),
        F.coalesce(F.array_max(sizes), F.lit(0)).alias("longest_run"),
        F.array_join(kept, "\n").alias("kept"),
    )
