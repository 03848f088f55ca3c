"""Joins that stay balanced when a few keys hold a large share of the rows.

A flight table can be dominated by one hub airport on one day. A shuffled join
sends all rows of a key to one task; adaptive execution can only split such a
partition when both join inputs come straight from a shuffle, and here the
right-hand sides (day buckets, complete days) come out of an aggregation with
at most one row per key. So hot keys are salted explicitly:

* keys with at least ``HOT_KEY_ROWS`` rows are found with one partially
  aggregated count, on the left side or on a cheaper table with similar counts.
  Only the ``MAX_HOT_KEYS`` fullest are listed, so the list stays small enough
  for Spark to broadcast; any other key holds less than that fraction of all rows;
* each hot key gets ``ceil(rows / HOT_KEY_ROWS)`` salts: its left rows spread over
  them by a hash of their content, and its single right-hand row is copied
  once per salt;
* the join runs on (keys, salt); cold keys have the single salt 0.

Each input is read once, so nothing upstream of the join is computed twice.

Left rows that already carry long lists can be kept ``together`` by one key, such
as the date. Neighbours with the same lists then reach the same task side by side,
and the compression of the shuffle stores such a list once instead of per row.
Spark keeps to this where ``requireAllClusterKeysForCoPartition`` is off, as while
chunks are written; otherwise it deals the rows out by all keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it has about a partition's worth of rows.
HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 10_000

# Groups that the rows of one value of ``together`` are dealt to.
GROUPS = 8

SALT = "_salt"
GROUP = "_group"
SALTS = "_salts"


def hot_from_counts(counts: DataFrame, keys: Sequence[str], count_col: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """From per-key row counts, the fullest keys with at least ``min_rows`` rows
    and ``_salts`` = ceil(rows / min_rows)."""
    hot = counts.where(F.col(count_col) >= min_rows).orderBy(F.col(count_col).desc()).limit(MAX_HOT_KEYS)
    return hot.select(*keys, F.ceil(F.col(count_col) / min_rows).cast("int").alias(SALTS))


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The hot keys of ``df`` and their salt counts; see ``hot_from_counts``."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return hot_from_counts(counts, keys, "_rows", min_rows)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
    salt_cols: Sequence[str] | None = None,
    together: str | None = None,
) -> DataFrame:
    """``left.join(right, keys, how)`` for a ``right`` with at most one row per
    key, the keys in ``hot`` (as ``hot_keys`` returns them) salted; without
    ``hot`` a plain join. ``salt_cols`` (default all scalar left columns) feed
    the salt hash. ``together`` may name the key by which left rows stay side by
    side. Output columns: the keys, then the other left and right columns."""
    keys = list(keys)
    if hot is None:
        return _join(left, right, keys, how, together)
    if salt_cols is None:
        salt_cols = [f.name for f in left.schema.fields if f.dataType.typeName() not in ("array", "map", "struct")]
    salts = F.coalesce(F.col(SALTS), F.lit(1))
    salted_left = (
        left.join(hot, keys, "left")
        .withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), salts.cast("long")).cast("int"))
        .drop(SALTS)
    )
    salted_right = (
        right.join(hot, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop(SALTS)
    )
    return _join(salted_left, salted_right, [*keys, SALT], how, together).drop(SALT)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str, together: str | None) -> DataFrame:
    """The join on ``keys``. With ``together``, both sides are dealt out by it and a
    group of the other keys, and the long left rows are not sorted."""
    if together is None:
        return left.join(right, keys, how)
    group = F.pmod(F.xxhash64(*[F.col(k) for k in keys if k != together]), F.lit(GROUPS)).cast("int")
    left, right = (side.withColumn(GROUP, group).repartition(together, GROUP) for side in (left, right))
    return left.join(right.hint("shuffle_hash"), [*keys, GROUP], how).drop(GROUP)
