"""Grouping of spelling variants: words one edit apart, and the common form that
rare ones stand for.

Two words one edit apart agree in their first half or in their last half, so words
are filed by both halves and by length. The words of a file are laid out as
matrices of code points, and blocks of rows are compared with each other: where
the common beginning and the common end of two words together reach the longer
length minus one, a single edit turns one into the other. Files of any size are
compared whole; large ones are spread over many pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.plans.storage import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 7, 2
# A variant stands for a form at least this many times as frequent.
FORM_RATIO = 10
# Words in a block, fewer where they are long; small files share a tile of this many.
BLOCK, TILE = 2048, 256
BLOCK_LETTERS = 1 << 20


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters, A to Z in lower case."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def code_points(words: np.ndarray) -> np.ndarray:
    """One row per word, padded with zeros, in the smallest type that fits."""
    points = words.view(np.uint32).reshape(len(words), -1)
    return points.astype(np.min_scalar_type(int(points.max(initial=0))))


def common_starts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points each row of ``a`` shares with the start of each of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    lengths = np.zeros(same.shape, np.min_scalar_type(a.shape[1]))
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y
        if not same.any():
            break
        lengths += same
    return lengths


def neighbours(words: np.ndarray, first: np.ndarray | None, shorter: int, by_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words one edit apart, each pair once. Words have ``shorter``
    or one more code points; at least one of a pair has ``shorter``. ``first``
    marks the words of the first of two blocks, of which only pairs across count.
    Pairs that agree in their first half are left to the files by first half
    (``by_end`` false)."""
    sizes = np.char.str_len(words)
    width = shorter + 1
    forwards = words.astype(f"U{width}")
    backwards = np.array([w[::-1] for w in words.tolist()], f"U{width}")
    rows = np.arange(len(words)) if first is None else np.flatnonzero(first)
    columns = rows if first is None else np.flatnonzero(~first)
    starts, ends = code_points(forwards), code_points(backwards)
    start = common_starts(starts[rows], starts[columns])
    end = common_starts(ends[rows], ends[columns])
    longer = np.maximum(sizes[rows][:, None], sizes[columns])
    half = shorter // 2
    near = start.astype(np.int64) + end >= longer - 1
    near &= (sizes[rows][:, None] == shorter) | (sizes[columns] == shorter)
    near &= ((start < half) & (end >= half)) if by_end else start >= half
    if first is None:
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    return rows[a], columns[b]


def _filed(words: DataFrame, min_length: int) -> DataFrame:
    """Words under both halves, for partners of their own length or longer and
    for shorter ones: ``word, n, shorter, by_end, half``, and the two blocks that
    are to be compared (``low``, ``high``) with the word's own (``block``)."""
    length = F.char_length("word")
    by_length = words.withColumn("shorter", F.explode(F.filter(F.array(length, length - 1), lambda c: c >= min_length)))
    filed = by_length.selectExpr(
        "*", "inline(array(struct(false AS by_end, left(word, shorter div 2) AS half), struct(true AS by_end, right(word, shorter div 2) AS half)))"
    )
    keys = ["shorter", "by_end", "half"]
    room = F.least(F.lit(BLOCK), F.greatest(F.lit(1), F.floor(F.lit(BLOCK_LETTERS) / F.col("shorter"))))
    large = filed.groupBy(*keys).agg(F.count("*").alias("size")).where(F.col("size") > room)
    large = large.select(*keys, F.ceil(F.col("size") / room).alias("blocks"))
    placed = filed.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return others.select("word", "n", *keys, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows of ``_filed`` cut into tiles. A pair of blocks has one of its
    own; small files of one length and kind share one, since words of different
    files never pass the test on their halves."""
    kind, pair = ["shorter", "by_end"], ["shorter", "by_end", "half", "low", "high"]
    rest = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True)
        files = (rows[pair] != rows[pair].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(files)
        changes = (rows[kind] != rows[kind].shift()).any(axis=1).to_numpy() | (rows["high"] > 0).to_numpy()
        changes[1:] |= (rows["high"] > 0).to_numpy()[:-1]
        begin = 0
        for start in starts[1:]:
            if changes[start] or start - begin >= TILE:
                yield rows.iloc[begin:start]
                begin = start
        rest = rows.iloc[begin:]
    if len(rest):
        yield rest


def near_words(spark: SparkSession, words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n_near, form, form_n`` for the words of ``words`` (``word, n``, no
    word twice) that have others one edit away: how many, and the most frequent
    of them, the first by code point among equals."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _tiles(batches):
            names = tile["word"].to_numpy(str)
            one = tile.iloc[0]
            first = (tile["block"] == one["low"]).to_numpy() if one["low"] < one["high"] else None
            a, b = neighbours(names, first, int(one["shorter"]), bool(one["by_end"]))
            if len(a):
                n = tile["n"].to_numpy()
                a, b = np.concatenate((a, b)), np.concatenate((b, a))
                places = np.unique(names, return_inverse=True)[1]
                order = np.lexsort((places[b], -n[b], a))
                own, at, counts = np.unique(a[order], return_index=True, return_counts=True)
                best = b[order][at]
                yield pd.DataFrame({"word": names[own], "n_near": counts, "form": names[best], "form_n": n[best]})

    keys = ["shorter", "by_end", "half", "low", "high"]
    # The work grows with the pairs, not with the bytes, so the number of tasks is fixed.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filed = _filed(words, min_length).repartition(tasks, *keys).sortWithinPartitions(*keys)
    found = filed.mapInPandas(compared, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last form that the forms lead to.
    Each step leads to a far more frequent word, so chains are short; every round
    doubles the steps taken."""
    links = checkpointed(spark, forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return links
        links = checkpointed(spark, joined.select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def variants(
    spark: SparkSession,
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = FORM_RATIO,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every different ``word`` of
    ``words`` with enough code points and occurrences.

    ``form`` is the most frequent word one edit away (of equals the first by code
    point) if it is at least ``ratio`` times as frequent, else null; ``root`` is
    where the forms lead. Null words are ignored; an empty table gives an empty
    result; other columns are ignored."""
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = checkpointed(spark, counts.where(F.col("n") >= min_count), "word-counts")
    found = counts.join(near_words(spark, counts, min_length), "word", "left")
    stands = F.col("form_n") >= F.col("n") * ratio
    named = found.select(
        "word",
        F.when(stands, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(stands, F.col("form_n")).alias("form_n"),
    )
    named = checkpointed(spark, named, "word-forms")
    roots = _roots(spark, named.where("form IS NOT NULL").select("word", "form"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
