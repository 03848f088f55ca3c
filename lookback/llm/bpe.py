"""Byte-level BPE encoding and decoding.

A text is split into words by the tokenizer's pattern. Within a block of
documents each distinct word is encoded once, all words side by side: their
bytes are the first pieces, and each round joins, in every word, the
neighbouring pieces of the word's lowest rank, until no neighbours have a rank.
Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text whose distinct words are encoded together (one longer document may exceed it).
BLOCK_CHARS = 2_000_000
NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """Which two tokens join to which, for whole arrays of neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.size = max(ranks.values()) + 1
        pairs = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, ``NONE`` where they do not join."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of non-empty words, one after the other, and how many
        each word has."""
        raw = [w.encode() for w in words]
        pieces = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        sizes = np.array([len(b) for b in raw], np.int64)
        active = np.arange(len(raw))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ranks = self._ranks(pieces, sizes)
        while len(active):
            best = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            open_words = best < NONE
            if not open_words.all():
                stays = np.repeat(open_words, sizes)
                done.append((active[~open_words], sizes[~open_words], pieces[~stays]))
                pieces, ranks = pieces[stays], ranks[stays]
                active, sizes, best = active[open_words], sizes[open_words], best[open_words]
                if not len(active):
                    break
            joins = ranks == np.repeat(best, sizes)
            # Of overlapping joins (as in "aaa") the first, third, ... happen.
            at = np.flatnonzero(joins)
            begins = np.concatenate(([True], np.diff(at) > 1))
            run_start = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            pieces[at] = ranks[at]
            stays = np.ones(len(pieces), bool)
            stays[at + 1] = False
            word = np.repeat(np.arange(len(sizes)), sizes)
            sizes = sizes - np.bincount(word[at], minlength=len(sizes))
            pieces, ranks = pieces[stays], ranks[stays]
            # Only a joined piece has new neighbours: before it and after it.
            joined = at - np.arange(len(at))
            last = np.zeros(len(pieces), bool)
            last[np.cumsum(sizes) - 1] = True
            ranks[joined] = NONE
            changed = np.concatenate((joined, joined[joined > 0] - 1))
            changed = changed[~last[changed]]
            ranks[changed] = self.rank(pieces[changed], pieces[changed + 1])
        return self._in_order(len(raw), done)

    def _ranks(self, pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        ranks = np.full(len(pieces), NONE, np.int32)
        if len(pieces) > 1:
            ranks[:-1] = self.rank(pieces[:-1], pieces[1:])
        ranks[np.cumsum(sizes) - 1] = NONE
        return ranks

    @staticmethod
    def _in_order(count: int, done: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        if not count:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        words, sizes, pieces = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(words)
        begins = (np.cumsum(sizes) - sizes)[order]
        return spans(pieces, begins, sizes[order]).astype("<u4"), sizes[order]


def spans(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``begins``, one after the other."""
    shift = begins - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class Pieces:
    """The bytes of every token, to join a text's tokens again."""

    def __init__(self, ranks: dict[bytes, int]):
        pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            pieces[rank] = token
        self.sizes = np.array([len(p) for p in pieces])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        return spans(self.data, self.begins[tokens], self.sizes[tokens]).tobytes()


def token_ids(batches: Iterable[pd.DataFrame], merges: Merges, pattern: str) -> Iterator[pd.DataFrame]:
    """``doc_id, ids`` of batches of ``doc_id, text``, a block at a time."""
    find = regex.compile(pattern).findall

    def encoded(ids: list, codes: list[np.ndarray], known: dict[str, int]) -> pd.DataFrame:
        flat, sizes = merges.encode(list(known))
        begins = np.cumsum(sizes) - sizes
        return pd.DataFrame({"doc_id": ids, "ids": [spans(flat, begins[c], sizes[c]).tobytes() for c in codes]})

    ids, codes, known, size = [], [], {}, 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = find(text or "")
            codes.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
            ids.append(doc_id)
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield encoded(ids, codes, known)
                ids, codes, known, size = [], [], {}, 0
    if ids:
        yield encoded(ids, codes, known)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids`` per document: the token ids of the whole text, as
    little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens; an empty table gives an empty result;
    other columns are ignored; rows that repeat a ``doc_id`` each come back.
    Special tokens are never produced: their strings are ordinary text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    merges = Merges(ranks)
    return docs.select("doc_id", "text").mapInPandas(
        lambda batches: token_ids(batches, merges, pattern), f"doc_id {kind}, ids binary"
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    pieces = Pieces(ranks)

    @F.pandas_udf("binary")
    def concatenated(ids: pd.Series) -> pd.Series:
        return pd.Series([pieces.join(x) for x in ids], dtype=object)

    return encoded.withColumn("decoded", concatenated("ids"))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded``: ``encode`` and then ``decode``, both in the same
    Python worker, so that a task needs the memory of one worker, not of two."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    merges, pieces = Merges(ranks), Pieces(ranks)

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in token_ids(batches, merges, pattern):
            yield block.assign(decoded=[pieces.join(x) for x in block["ids"]])

    return docs.select("doc_id", "text").mapInPandas(both, f"doc_id {kind}, ids binary, decoded binary")
