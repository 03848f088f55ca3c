"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is
removed. Sorting the suffixes of a whole corpus is neither possible in one task
nor needed: each string is filed under the smallest hash among its short
substrings, so equal strings share a file. Files with one entry hold nothing
repeated; the others are sorted on their own, or counted if they are very large.

The suffixes of a block of files are sorted in two stages: only suffixes
smaller than their successor are compared with each other, the rest follow from
scanning the sorted ones bucket by bucket. Neighbours in this order that share
``length`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.words import byte_hashes
from lookback.plans.storage import checkpointed

LENGTH = 200
# Substrings of this many bytes are hashed to file the strings.
GRAM = 32
# The table of repeated hashes that every task gets has this many bits for each, within
# these limits (128 KB and 256 MB). Chance hits only add work, they never lose a repeat.
BITS_EACH = 32
FEWEST_BITS = 1 << 20
MOST_BITS = 1 << 31
# Bytes examined at a time, and bytes whose suffixes are sorted together.
CHUNK = 1 << 20
BLOCK = 1 << 20
MOST_STARTS = 512
# A file with more bytes than this is not sorted; its strings are counted by hash.
LARGE_FILE = 4 << 20


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def files_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings filed under the same hash: ``file, first,
    count`` (starts) and whether the hashed substring itself recurs there."""
    found = []
    for low in range(0, len(data) - length + 1, CHUNK):
        part = data[low : low + CHUNK + length - 1]
        hashes = byte_hashes(part, GRAM) & np.uint64(0x7FFFFFFFFFFFFF00)
        place = np.arange(len(hashes)).astype(np.uint8).astype(np.uint64)
        lowest = _window_min(hashes | place, length - GRAM + 1)
        highest = _window_min(hashes | (place ^ np.uint64(255)), length - GRAM + 1)
        twice = ((lowest ^ highest) & np.uint64(255)) != np.uint64(255)
        file = lowest >> np.uint64(8)
        cuts = np.flatnonzero(np.concatenate(([True], file[1:] != file[:-1])))
        sizes = np.diff(np.append(cuts, len(file)))
        # Long runs (periodic text) are cut; every start is in one piece.
        pieces = -(-sizes // MOST_STARTS)
        at = np.repeat(cuts, pieces) + MOST_STARTS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        counts = np.diff(np.append(at, len(file)))
        # A run of more starts than one substring can serve holds it again, even if
        # no single string does. This goes by the whole run, not by its pieces.
        recurs = np.logical_or.reduceat(twice, at) | np.repeat(sizes > length - GRAM + 1, pieces)
        found.append((file[at].astype(np.int64), at + low, counts, recurs))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*found))


def suffix_order(text: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` positions of ``text``, and few others, in the order of their
    suffixes, each suffix ending with its piece. A piece's last element must be
    0 and no other; ``ends`` are the positions after these."""
    count = len(text)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.full(count, count - 1)
    change[:-1][text[:-1] != text[1:]] = np.flatnonzero(text[:-1] != text[1:])
    change = np.minimum.accumulate(change[::-1])[::-1]
    rises = text[np.minimum(change + 1, count - 1)] > text[change]
    # The order of all others follows from the next of these, so only those that a
    # wanted position leads to are needed.
    known = np.flatnonzero(rises | (text == 0))
    known = known[np.diff(np.cumsum(wanted)[known], prepend=0) > 0]
    ending = text == 0
    small = known[~ending[known]]
    data = (text - (text > 0)).astype(np.uint8).tobytes()
    stop = ends[np.searchsorted(ends, small, "right")] - 1
    slices = [data[i:j] for i, j in zip(small.tolist(), stop.tolist())]
    small = small[sorted(range(len(small)), key=slices.__getitem__)]
    bounds = np.searchsorted(text[small], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]

    def scan(sorted_part: np.ndarray) -> None:
        """Files the larger predecessors of sorted suffixes under their byte."""
        before = sorted_part[sorted_part > 0] - 1
        before = before[~rises[before] & ~ending[before]]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            first = text[before]
            cuts = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), len(before)]
            for low, high in zip(cuts, cuts[1:]):
                waiting[first[low]].append(before[low:high])

    order = [known[ending[known]]]
    scan(order[0])
    for byte in range(1, 257):
        while waiting[byte]:
            order.append(np.concatenate(waiting[byte]))
            waiting[byte] = []
            scan(order[-1])
        order.append(small[bounds[byte] : bounds[byte + 1]])
        scan(order[-1])
    return np.concatenate(order)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Per piece, whether the string of ``length`` bytes at each of its starts
    also stands at another start of any piece."""
    if not pieces:
        return []
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    text = data.astype(np.int16) + 1
    text[ends - 1] = 0
    is_start = np.zeros(len(text), bool)
    counts = np.maximum(0, sizes - length)
    at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    is_start[at] = True
    order = suffix_order(text, ends, is_start)
    order = order[is_start[order]]
    repeated = np.zeros(len(text), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else data
    for low in range(0, len(order) - 1, 1 << 15):
        a, b = order[low : low + (1 << 15)], order[low + 1 : low + 1 + (1 << 15)]
        a = a[: len(b)]
        same = (windows[a] == windows[b]).all(axis=1)
        repeated[a[same]] = True
        repeated[b[same]] = True
    return [repeated[s : s + c] for s, c in zip(starts, counts)]


def _filed(docs: DataFrame, length: int, wanted: np.ndarray | None) -> DataFrame:
    """All file numbers with how often they were used (``wanted`` None), or the
    pieces of text in the files that ``wanted`` marks."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            files, uses = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch["text"]:
                file, _, _, twice = files_of(np.frombuffer((text or "").encode(), np.uint8), length)
                files.append(file)
                uses.append(1 + twice.astype(np.int64))
            yield pd.DataFrame({"file": np.concatenate(files), "n": np.concatenate(uses)})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "text_hash", "file", "first", "piece"]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                data = (text or "").encode()
                file, first, count, _ = files_of(np.frombuffer(data, np.uint8), length)
                bit = file % (8 * len(wanted))
                kept = np.flatnonzero(wanted[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                for f, at, n in zip(file[kept].tolist(), first[kept].tolist(), count[kept].tolist()):
                    rows.append((doc_id, text_hash, f, at, data[at : at + n + length - 1]))
                    size += n + length
                if size > 8 * BLOCK:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    if wanted is None:
        return docs.select("text").mapInPandas(numbers, "file bigint, n bigint")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInPandas(pieces, f"doc_id {kind}, text_hash bigint, file bigint, first bigint, piece binary")


def _filter(spark: SparkSession, used: DataFrame) -> np.ndarray:
    """A bit table of the files that are used more than once, sized by their number."""
    repeated = used.groupBy("file").agg(F.sum("n").alias("n")).where("n > 1").select("file")
    repeated = checkpointed(spark, repeated, "repeated-files")
    size, wanted = FEWEST_BITS, min(MOST_BITS, BITS_EACH * repeated.count())
    while size < wanted:
        size *= 2
    bit = F.col("file") % size + 1
    parts = repeated.groupBy(F.call_function("bitmap_bucket_number", bit).alias("bucket")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", bit)).alias("bits")
    )
    table = np.zeros(size // 8, np.uint8)
    for row in parts.toLocalIterator():
        low = (row["bucket"] - 1) * len(row["bits"])
        table[low : low + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def _spans(marks: np.ndarray, first: int, length: int) -> list[int]:
    """Bounds start, stop, start, ... of the bytes that marked starts cover."""
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
    return (edges + first + np.where(np.arange(len(edges)) % 2, length - 1, 0)).tolist()


def _counted(spark: SparkSession, distinct: DataFrame, length: int) -> DataFrame:
    """``file, digest, spans`` of the repeats in large files. Every string is
    counted by its own hash, so that one file is dealt out over many tasks."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Few pieces at a time: each makes up to MOST_STARTS rows.
            for low in range(0, len(batch), 256):
                part = batch.iloc[low : low + 256]
                rows = [
                    (file, digest, n, at, md5(piece[at : at + length]).digest())
                    for file, digest, n, piece in zip(part["file"], part["digest"], part["n"], part["piece"])
                    for at in range(len(piece) - length + 1)
                ]
                yield pd.DataFrame(rows, columns=["file", "digest", "n", "at", "string"])

    kind = "file bigint, digest binary, n bigint, at bigint, string binary"
    each = checkpointed(spark, distinct.mapInPandas(strings, kind), "counted-strings")
    repeated = each.groupBy("string").agg(F.sum("n").alias("uses")).where("uses > 1").select("string")
    # Stored first, so that the uses of a very common string can be split over tasks.
    repeated = checkpointed(spark, repeated, "repeated-strings")
    span = F.array("at", F.col("at") + length)
    return each.join(repeated, "string").groupBy("file", "digest").agg(F.flatten(F.collect_list(span)).alias("spans"))


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_hash, spans`` of documents with repeats: arrays of byte
    bounds (start, stop, start, ...), which may overlap."""
    pieces = checkpointed(spark, _filed(docs, length, _filter(spark, _filed(docs, length, None))), "filed-pieces")
    digest = F.unhex(F.md5("piece")).alias("digest")
    # Equal pieces are sorted once, however often they occur.
    distinct = pieces.groupBy("file", "piece").agg(F.count("*").alias("n"))
    large = pieces.groupBy("file").agg(F.sum(F.length("piece")).alias("size")).where(F.col("size") > LARGE_FILE)
    large = F.broadcast(checkpointed(spark, large.select("file"), "large-files"))

    def sorted_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def marked(rows: pd.DataFrame) -> pd.DataFrame:
            # A piece that occurs again repeats as a whole; its file only needs
            # sorting if it holds other pieces.
            alone = (rows["n"] > 1) & ~rows["file"].duplicated(keep=False)
            found = iter(repeated_starts(list(rows["piece"][~alone]), length))
            marks = [
                np.ones(len(piece) - length + 1, bool) if n > 1 and (one or next(found) is not None) else next(found)
                for piece, n, one in zip(rows["piece"], rows["n"], alone)
            ]
            spans = [_spans(m, 0, length) for m in marks]
            out = pd.DataFrame({"file": rows["file"], "digest": rows["digest"], "spans": spans})
            return out[[len(s) > 0 for s in spans]]

        size = 0
        for batch in batches:
            lengths = batch["piece"].map(len).to_numpy()
            files = batch["file"].to_numpy()
            low = 0
            for at in range(len(batch)):
                # A file's pieces stay in one block.
                if size >= BLOCK and files[at] != (files[at - 1] if at else waiting[-1]["file"].iloc[-1]):
                    yield marked(pd.concat([*waiting, batch.iloc[low:at]]))
                    waiting, low, size = [], at, 0
                size += lengths[at]
            if low < len(batch):
                waiting.append(batch.iloc[low:])
        if waiting:
            yield marked(pd.concat(waiting))

    marks = checkpointed(
        spark,
        distinct.join(large, "file", "left_anti")
        .select("file", "piece", "n", digest)
        .repartition("file")
        .sortWithinPartitions("file")
        .mapInPandas(sorted_blocks, "file bigint, digest binary, spans array<bigint>"),
        "repeated-pieces",
    )
    if not large.isEmpty():
        # Dealt out by piece, as all of a file's pieces may be too many for one task.
        several = pieces.join(large, "file", "left_semi").groupBy("piece", "file").agg(F.count("*").alias("n"))
        marks = marks.union(_counted(spark, several.select("file", "piece", "n", digest), length))
    shifted = F.transform("spans", lambda x: x + F.col("first"))
    return (
        pieces.select("doc_id", "text_hash", "file", "first", digest)
        .join(marks, ["file", "digest"])
        .groupBy("doc_id", "text_hash")
        # A set, since rows that repeat both id and text find the same.
        .agg(F.flatten(F.collect_set(shifted)).alias("spans"))
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per document: its size in
    UTF-8, the bytes and maximal runs removed, and what is left.

    Null counts as empty; texts shorter than ``length`` lose nothing; of equal
    texts all copies lose their repeats, and rows without an id theirs; an empty table gives an empty result;
    other columns are ignored; repeated rows each come back."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(spark, docs, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, bounds in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if bounds is not None:
                    np.add.at(depth, bounds[::2], 1)
                    np.add.at(depth, bounds[1::2], -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                rows.append((doc_id, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = keyed["doc_id"].eqNullSafe(spans["doc_id"]) & (keyed["text_hash"] == spans["text_hash"])
    return (
        keyed.join(spans, same, "left")
        .select(keyed["doc_id"], "text", "spans")
        .mapInPandas(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
