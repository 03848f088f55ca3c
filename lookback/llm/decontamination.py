"""Finding benchmark passages in training documents with a positional index.

The index is split by documents. Each segment holds, for a block of documents,
every word occurrence sorted by (word hash, position): the postings list of a
word is one run of positions. A search takes the windows of a test item,
starts from the postings of the window's rarest word and keeps the positions
whose other words stand at their offsets, next rarest first. Segments are
searched independently, so no posting is ever shuffled; test windows are handed
to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.words import hashed_words
from lookback.plans.storage import checkpointed

WINDOW_WORDS = 10
# Characters of text that one segment indexes at least (one longer document may exceed it).
SEGMENT_CHARS = 8_000_000
# Characters of test items per search pass; a task holds ten hashes per word of them.
BLOCK_CHARS = 4_000_000
# Candidate positions examined at a time.
CANDIDATES = 4_000_000

SEGMENT_SCHEMA = "doc_ids binary, counts binary, words binary, starts binary, positions binary"


def build_segment(doc_ids: np.ndarray, texts: list[str | None]) -> dict[str, bytes]:
    """The postings of a block of documents. Positions count words through the
    block, with a gap of one after each document, so no match crosses texts."""
    hashes, counts = hashed_words(texts)
    positions = np.arange(len(hashes), dtype=np.int64) + np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else order
    return {
        "doc_ids": doc_ids.astype(np.int64).tobytes(),
        "counts": counts.astype(np.int32).tobytes(),
        "words": ordered[starts].tobytes(),
        "starts": starts.astype(np.int32).tobytes(),
        "positions": positions[order].astype(np.int32).tobytes(),
    }


def build_index(docs: DataFrame) -> DataFrame:
    """One row per segment; see ``build_segment``. ``doc_id`` must be an integer."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        texts: list[str | None] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= SEGMENT_CHARS:
                    yield pd.DataFrame([build_segment(np.array(ids), texts)])
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame([build_segment(np.array(ids), texts)])

    return docs.select("doc_id", "text").mapInPandas(segments, SEGMENT_SCHEMA)


class Segment:
    """Postings lists of one block of documents."""

    def __init__(self, row: dict[str, bytes]):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.counts = np.frombuffer(row["counts"], np.int32)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.positions = np.frombuffer(row["positions"], np.int32)
        starts = np.frombuffer(row["starts"], np.int32).astype(np.int64)
        self.starts = np.append(starts, len(self.positions))
        # (word number, position) in one sorted integer, to look up pairs.
        number = np.repeat(np.arange(len(self.words), dtype=np.int64), np.diff(self.starts))
        self.keys = (number << 32) | self.positions

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in this segment, -1 if it does not occur."""
        if not len(self.words):
            return np.full(words.shape, -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def has(self, number: np.ndarray, position: np.ndarray) -> np.ndarray:
        keys = (number << 32) | np.maximum(position, 0)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return (self.keys[at] == keys) & (position >= 0)

    def phrases(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases occur: row numbers of ``windows`` (one phrase of
        word hashes per row) and the positions of their first words."""
        numbers = self.numbers(windows)
        alive = np.flatnonzero((numbers >= 0).all(axis=1))
        numbers = numbers[alive]
        sizes = np.diff(self.starts)[numbers] if len(alive) else numbers
        rarest_first = np.argsort(sizes, axis=1, kind="stable")
        found_rows, found_at = [], []
        first = rarest_first[:, 0] if len(alive) else alive
        each = sizes[np.arange(len(alive)), first]
        for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(np.cumsum(each) // CANDIDATES)) + 1):
            if not len(part):
                continue
            row = np.repeat(part, each[part])
            within = np.arange(len(row)) - np.repeat(np.cumsum(each[part]) - each[part], each[part])
            at = self.positions[self.starts[numbers[row, first[row]]] + within] - first[row]
            for k in range(1, windows.shape[1]):
                offset = rarest_first[row, k]
                stays = self.has(numbers[row, offset], at + offset)
                row, at = row[stays], at[stays]
            found_rows.append(alive[row])
            found_at.append(at)
        none = np.empty(0, np.int64)
        return np.concatenate([none, *found_rows]), np.concatenate([none, *found_at])

    def near(self, phrase: np.ndarray, slack: int) -> np.ndarray:
        """Positions of the phrase's rarest word around which all its words
        occur in order of any kind within ``slack`` words of their offsets."""
        numbers = self.numbers(phrase)
        if not len(phrase) or (numbers < 0).any():
            return np.empty(0, np.int64)
        sizes = np.diff(self.starts)[numbers]
        rarest = int(np.argmin(sizes))
        at = self.positions[self.starts[numbers[rarest]] : self.starts[numbers[rarest] + 1]].astype(np.int64)
        for k in np.argsort(sizes, kind="stable"):
            low = (numbers[k] << 32) | np.maximum(at + k - rarest - slack, 0)
            high = (numbers[k] << 32) | np.maximum(at + k - rarest + slack, 0)
            at = at[np.searchsorted(self.keys, high, "right") > np.searchsorted(self.keys, low)]
        return at

    def documents(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document (row in this segment) of each position, and the word's
        place in it."""
        begins = np.cumsum(self.counts + 1) - (self.counts + 1)
        row = np.searchsorted(begins, positions, "right") - 1
        # Documents without words share their begin with none: each has a gap.
        return row, positions - begins[row]


def item_windows(texts: list[str | None], size: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By phrase length: the item number and the word hashes of every run of
    ``size`` words; an item of fewer words is one phrase, one without has none."""
    hashes, counts = hashed_words(texts)
    out: dict[int, tuple[list, list]] = {}
    for number, (end, count) in enumerate(zip(np.cumsum(counts), counts)):
        if count:
            length = int(min(size, count))
            phrases = np.lib.stride_tricks.sliding_window_view(hashes[end - count : end], length)
            owners, rows = out.setdefault(length, ([], []))
            owners.append(np.full(len(phrases), number))
            rows.append(phrases)
    return {n: (np.concatenate(a), np.concatenate(b)) for n, (a, b) in out.items()}


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Test items in blocks of about ``BLOCK_CHARS`` characters; the driver
    reads them one by one and holds one block at a time."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _runs(row: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The merged word ranges [start, end) that phrases of one length cover,
    as (document row, start, end)."""
    order = np.lexsort((first, row))
    row, first = row[order], first[order]
    begins = np.concatenate(([True], (row[1:] != row[:-1]) | (first[1:] > first[:-1] + length)))[: len(row)]
    ends = np.concatenate((begins[1:], [True]))[: len(row)]
    return row[begins], first[begins], first[ends] + length


def search(index: DataFrame, item_ids: list, texts: list[str | None], size: int, slack: int | None = None) -> DataFrame:
    """The documents in ``index`` that hold phrases of the given items: runs of
    ``size`` words, or the whole item if it is shorter.

    One row per document, item and merged range of words: ``segment, row,
    item_id, start, stop``. With ``slack``, each word of a phrase may stand up
    to that many words from its place (then ranges lie around the rarest word).
    """
    windows = item_windows(texts, size)
    names = np.array([str(i) for i in item_ids], object)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for record in batch.to_dict("records"):
                segment = Segment(record)
                for length, (owners, phrases) in windows.items():
                    if slack is None:
                        which, at = segment.phrases(phrases)
                    else:
                        hits = [segment.near(p, slack) for p in phrases]
                        which = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
                        at = np.concatenate([np.empty(0, np.int64), *hits])
                    row, first = segment.documents(at)
                    # One key per (item, document), so ranges merge within both.
                    key, start, stop = _runs(owners[which] * len(segment.doc_ids) + row, first, length)
                    yield pd.DataFrame(
                        {
                            "segment": record["segment"],
                            "row": key % max(1, len(segment.doc_ids)),
                            "item_id": names[key // max(1, len(segment.doc_ids))],
                            "start": start,
                            "stop": stop,
                        }
                    )

    return index.mapInPandas(find, "segment bigint, row bigint, item_id string, start bigint, stop bigint")


def indexed_documents(index: DataFrame) -> DataFrame:
    """``segment, row, doc_id, n_words`` of every document in the index."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for record in batch.to_dict("records"):
                ids = np.frombuffer(record["doc_ids"], np.int64)
                yield pd.DataFrame(
                    {
                        "segment": record["segment"],
                        "row": np.arange(len(ids)),
                        "doc_id": ids,
                        "n_words": np.frombuffer(record["counts"], np.int32),
                    }
                )

    return index.select("segment", "doc_ids", "counts").mapInPandas(
        unpack, "segment bigint, row bigint, doc_id bigint, n_words bigint"
    )


def _covered(ranges: F.Column) -> F.Column:
    """How many words a sorted array of (start, stop) covers."""
    zero = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("upto"))
    return F.aggregate(
        ranges,
        zero,
        lambda a, r: F.struct(
            (a["words"] + F.greatest(r["stop"] - F.greatest(r["start"], a["upto"]), F.lit(0))).alias("words"),
            F.greatest(a["upto"], r["stop"]).alias("upto"),
        ),
        lambda a: a["words"],
    )


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit`` (words inside any
    occurrence of a test phrase) and ``item_ids``, sorted as strings.

    Null and empty texts have no words and no hits; items without words match
    nothing; repeated items count once by id; an empty table on either side
    gives no hits. Other columns are ignored; rows that repeat a ``doc_id``
    are judged on their own texts and each come back."""
    index = checkpointed(
        spark, build_index(docs).withColumn("segment", F.monotonically_increasing_id()), "positional-index"
    )
    found = spark.range(0).selectExpr("id AS segment", "id AS row", "'' AS item_id", "id AS start", "id AS stop")
    for ids, texts in item_blocks(items):
        found = found.union(search(index, ids, texts, size))
    hits = found.groupBy("segment", "row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        _covered(F.sort_array(F.collect_list(F.struct("start", "stop")))).alias("n_hit"),
    )
    return (
        indexed_documents(index)
        .join(hits, ["segment", "row"], "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any test phrase, with their columns unchanged. Each
    row is judged on its own text, whether its id is null, repeated or neither."""
    key = F.xxhash64("doc_id", "text")
    found = contamination(spark, docs.select(key.alias("doc_id"), "text"), items, size).where("n_hit > 0")
    hit = found.select(F.col("doc_id").alias("row_key")).distinct()
    return docs.withColumn("row_key", key).join(hit, "row_key", "left_anti").select(docs.columns)
