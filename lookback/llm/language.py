"""Language of every word of a text, so that mixed texts are told apart.

A word's letters belong to a script, which narrows the languages it can be
written in. Each of those scores the word by its letter triples, as counted in
labelled documents. The best labelling of the whole text (Viterbi) weighs these
scores against a penalty for every change of language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Letter triples are hashed to this many features.
FEATURES = 1 << 16
# What a change of language between two words costs, in log-probability.
SWITCH = 8.0
# A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
# Characters of text that are scored together.
BLOCK_CHARS = 1_000_000
# First code point of each script's letters; a range ends where the next begins.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x0E80: "lao", 0x1000: "other", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other",
    0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
    0x20000: "han", 0x323B0: "other",
}
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))


@lru_cache(maxsize=1)
def _letter_scripts() -> np.ndarray:
    """For each code point, 1 + its script's number, or 0 if it is no letter."""
    points = np.arange(0x110000)
    starts = np.array(list(SCRIPTS))
    numbers = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()], np.uint8)
    letters = np.array([0xD800 > p or p > 0xDFFF for p in points]) & np.array([chr(p).isalpha() for p in points])
    return np.where(letters, numbers[np.searchsorted(starts, points, "right") - 1] + 1, 0).astype(np.uint8)


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words (runs of letters): the triple around each letter, the first
    letter of each word, its script, and how many words each text has."""
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    scripts = _letter_scripts()[points]
    inside = scripts > 0
    kept = np.where(inside, points, 0).astype(np.uint32)
    triples = kept * np.uint32(0x9E3779B1)
    triples[1:] += kept[:-1] * np.uint32(0x85EBCA77)
    triples[:-1] += kept[1:] * np.uint32(0xC2B2AE3D)
    first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    counts = np.diff(np.searchsorted(first, np.cumsum([len(t) + 1 for t in lowered])), prepend=0)
    begins = (np.cumsum(inside) - 1)[first]
    return (triples >> np.uint32(16))[inside], begins, scripts[first] - 1, counts


def pieces(text: str | None, size: int) -> Iterator[str]:
    """The text in pieces of at most ``size`` characters that end between words.
    Only a longer word is cut, and then counts as several."""
    text, begin = text or "", 0
    while len(text) - begin > size:
        cut = begin + size
        while cut > begin and text[cut - 1].isalpha() and text[cut].isalpha():
            cut -= 1
        cut = cut if cut > begin else begin + size
        yield text[begin:cut]
        begin = cut
    yield text[begin:]


def blocks(texts: Iterable[str | None], size: int) -> Iterator[list[str | None]]:
    """Successive texts in lists of about ``size`` characters."""
    block: list[str | None] = []
    chars = 0
    for text in texts:
        if block and chars + len(text or "") > size:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text or "")
    if block:
        yield block


@dataclass
class Model:
    """``languages``, the log-probability of each triple in each of them, and
    which scripts they use."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities, one row per word, and the words per text."""
        triples, begins, scripts, counts = _letters(texts)
        if not len(begins):
            return np.empty((0, len(self.languages)), np.float32), counts
        scores = np.add.reduceat(self.triples[triples], begins, axis=0)
        return scores + np.where(self.scripts[scripts], 0, -1000).astype(np.float32), counts

    def forward(self, texts: list[str | None], total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language before each word for every language of the word,
        the words per text, and the scores after the last words; ``total`` has
        the scores before the first. All texts advance together, a word at a time."""
        scores, counts = self.word_scores(texts)
        begins, order = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable")
        begins, lengths, total = begins[order], counts[order], total[order]
        came_from = np.empty(scores.shape, np.uint8)
        own = np.arange(len(self.languages), dtype=np.uint8)
        for step, n in enumerate(_active(lengths)):
            best = total[:n].argmax(axis=1)
            switched = total[np.arange(n), best][:, None] - SWITCH
            at = begins[:n] + step
            came_from[at] = np.where(switched > total[:n], best[:, None], own)
            total[:n] = np.maximum(total[:n], switched) + scores[at]
        after = np.empty_like(total)
        after[order] = total
        return came_from, counts, after

    def labels(self, texts: list[str | None], block: int = BLOCK_CHARS) -> Iterator[np.ndarray]:
        """The language number of every word, text by text. A text longer than a
        block is scored in pieces, each going on from the scores of the last."""
        for some in blocks(texts, block):
            total = np.zeros((len(some), len(self.languages)))
            if len(some) > 1 or len(some[0] or "") <= block:
                came_from, counts, total = self.forward(some, total)
                labels, _ = backward(came_from, counts, total.argmax(axis=1))
                yield from np.split(labels, np.cumsum(counts)[:-1])
                continue
            steps = []
            for piece in pieces(some[0], block):
                came_from, counts, total = self.forward([piece], total)
                steps.append((came_from, counts))
            state, found = total.argmax(axis=1), []
            for came_from, counts in reversed(steps):
                labels, state = backward(came_from, counts, state)
                found.append(labels)
            yield np.concatenate(found[::-1])


def _active(lengths: np.ndarray) -> np.ndarray:
    """How many texts, the longest first, have a first, second, ... word."""
    return np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")


def backward(came_from: np.ndarray, counts: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's language from that of each text's ``last`` word, and the
    language before each text."""
    begins, order = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable")
    begins, active = begins[order], _active(counts[order])
    labels = np.empty(len(came_from), np.uint8)
    current = last[order]
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        labels[at] = current[:n]
        current[:n] = came_from[at, current[:n]]
    before = np.empty_like(current)
    before[order] = current
    return labels, before


def train(docs: DataFrame, sample: int = 20_000) -> Model:
    """A model from ``text`` and non-null ``lang`` of at most ``sample``
    documents, chosen by a hash of their id."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                a, b = totals.setdefault(lang, (np.zeros(FEATURES, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)))
                for block in blocks((piece for text in texts for piece in pieces(text, BLOCK_CHARS)), BLOCK_CHARS):
                    triples, begins, scripts, _ = _letters(block)
                    letters = np.diff(np.append(begins, len(triples)))
                    a += np.bincount(triples, minlength=FEATURES)
                    b += np.bincount(scripts, letters, len(SCRIPT_NAMES)).astype(np.int64)
        for lang, (a, b) in totals.items():
            both = np.concatenate((a, b))
            at = np.flatnonzero(both)
            yield pd.DataFrame({"lang": lang, "feature": at, "n": both[at]})

    counts = (
        known.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), "doc_id", "left_semi")
        .mapInPandas(counted, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((FEATURES + len(SCRIPT_NAMES), len(languages)))
    table[counts["feature"].to_numpy(int), np.searchsorted(languages, counts["lang"])] = counts["n"]
    triples = table[:FEATURES] + 0.5
    used = table[FEATURES:] >= SCRIPT_SHARE * np.maximum(1, table[FEATURES:].sum(axis=0))
    # A script that no language uses narrows nothing.
    used[~used.any(axis=1)] = True
    return Model(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), used)


def spans(labels: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal labels as (first word, end, label)."""
    labels = labels.astype(int)
    bounds = np.flatnonzero(np.diff(labels, prepend=-1, append=-1)) if len(labels) else []
    return [(int(a), int(b), int(labels[a])) for a, b in zip(bounds, bounds[1:])]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` per document, from its whole text:
    the language of most words, its share of them, and every span of words
    (``start, stop, lang``).

    A text that is null or has no letter is ``und`` with score 0 and no spans,
    as is every text if nothing was learned; an empty table gives an empty
    result; other columns are ignored; repeated rows each come back."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = np.array([*model.languages, UNKNOWN], object)

    def identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            labels = model.labels(list(batch["text"])) if model.languages else [np.empty(0, int)] * len(batch)
            for doc_id, own in zip(batch["doc_id"], labels):
                shares = np.bincount(own, minlength=1) / max(1, len(own))
                best = int(shares.argmax()) if len(own) else len(names) - 1
                found = [{"start": a, "stop": b, "lang": names[c]} for a, b, c in spans(own)]
                rows.append((doc_id, names[best], float(shares.max()), found))
            yield pd.DataFrame(rows, columns=["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInPandas(
        identified, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:int,stop:int,lang:string>>"
    )
