"""Class balancing, splitting and sampling with seeded, content-addressed draws.

Draws come from ``lookback.functions.draws``: the same row draws the same number
on any partitioning, so a retried task after a lost executor neither drops nor
duplicates rows. Each operator uses its own salt so draws are independent. Equal
rows are numbered first, so that each of them draws for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions.draws import uniform_draw

DEFAULT_SEED = 42
TEST_FRACTION = 0.3


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label and ``ratio`` = smallest count / largest count (1 for a
    single class). The aggregate has one row per label, so the ratio's
    unpartitioned window runs over a handful of rows."""
    counts = df.groupBy(label).agg(F.count("*").alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label),
        "rows",
        (F.min("rows").over(everything) / F.max("rows").over(everything)).alias("ratio"),
    )


def number_copies(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that numbers equal rows 0, 1, 2 and so on.
    Copies are counted, not ranked: however many there are, they collapse before
    they are shuffled, and any partitioning gives the same rows."""
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias(name))


def _with_draws(df: DataFrame, seed: int, salt: str, key: str | None = None) -> DataFrame:
    """``df`` with ``_draw``, from ``key`` or else from the row and its copy number."""
    if key:
        return df.withColumn("_draw", uniform_draw(seed, salt, F.col(key)))
    numbered = number_copies(df, "_copy")
    return numbered.withColumn("_draw", uniform_draw(seed, salt, *numbered.columns)).drop("_copy")


def balance_classes(
    df: DataFrame,
    label: str = "label",
    seed: int = DEFAULT_SEED,
    counts: dict | None = None,
    key: str | None = None,
) -> DataFrame:
    """Keep every row of the smaller class and each row of the larger class with
    probability smaller/larger. Equal counts keep everything; empty stays empty.

    ``counts`` (label -> rows) may be passed to skip the counting job. ``key``
    may name a column that differs from row to row, which spares the counting of
    equal rows."""
    if counts is None:
        counts = {r[label]: r["rows"] for r in class_counts(df, label).collect()}
    if len(counts) < 2:
        return df
    majority = max(counts, key=lambda k: (counts[k], k))
    ratio = min(counts.values()) / counts[majority]
    if ratio >= 1.0:
        return df
    drawn = _with_draws(df, seed, "balance", key)
    return drawn.where((F.col(label) != F.lit(majority)) | (F.col("_draw") < F.lit(ratio))).drop("_draw")


def train_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED, key: str | None = None
) -> DataFrame:
    """Add ``split`` = test with probability ``test_fraction``, else train.
    ``key`` may name a column that differs from row to row, as in ``balance_classes``."""
    split = F.when(F.col("_draw") < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))
    return _with_draws(df, seed, "split", key).withColumn("split", split).drop("_draw")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, salt: str = "sample") -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return _with_draws(df, seed, salt).where(F.col("_draw") < F.lit(fraction)).drop("_draw")
