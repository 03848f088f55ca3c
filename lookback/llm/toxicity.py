"""Toxicity scoring of sentences with a string-subsequence kernel.

Phrases of one to three neighbouring words are compared by the letters they share
in order, gaps allowed: every subsequence of three characters counts, weighted
down by the distance it spans, also across the border of two words. So an insult
still resembles itself with characters inserted or with another ending, and a
phrase of harmless words can be toxic as a whole. A support vector machine over
this kernel separates phrases that carry toxicity from the rest. It works on the
phrases' similarity to a set of landmark phrases (the Nyström method), which keeps
training small.

Training rows are whole texts with their document's label. In a toxic text only
some phrase must be toxic, so each training round takes the text's highest-scoring
phrases as the positive examples, and the highest-scoring phrases of clean texts,
with others drawn at random, as negative ones. The first round goes by how much
more often toxic texts hold a phrase than clean ones do. A phrase that some clean
text quotes thus weighs less, but is not ruled out.

The trained machine is a weighted sum of kernels with the landmarks, and the
kernel is a dot product over subsequences; the sum is folded into one weight per
subsequence. Every phrase of a text is then scored by adding up the weights at its
characters, in time proportional to the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of a subsequence per character that it skips, and the most it may span.
DECAY = 0.7
SPAN = 6
GAPS = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]
# Characters are numbered into classes; 0 is left out, 1 stands between words.
CLASSES = 48
# Most words in a phrase; a longer word counts as several words of this many characters.
WIDTH = 3
PIECE = 14
LANDMARKS = 128
ROUNDS = 5
HARDEST = 6000
# A phrase whose uses are this much likelier in toxic texts (as a logarithm) is an
# example of toxicity in the first round.
SURE = 15.0
# Characters scored at a time; longer texts are cut, and neighbouring parts overlap.
BLOCK = 1 << 19
OVERLAP = 256
SPACED_OUT = re.compile(r"\s\w(?:\s\w){2,}(?!\S)")


def _class_table() -> np.ndarray:
    """The class of each code point below 65,536: a-z apart, digits together,
    other letters spread over the rest, white space 1, anything else 0."""
    table = np.zeros(1 << 16, np.uint8)
    for point in range(1 << 16):
        char = chr(point)
        if "a" <= char <= "z":
            table[point] = point - ord("a") + 2
        elif char.isdigit():
            table[point] = 28
        elif char.isalpha():
            table[point] = 29 + point % (CLASSES - 29)
        elif char.isspace():
            table[point] = 1
    return table


_CLASS = _class_table()
# The size of a phrase of n characters, by which its similarities are divided.
_NORM = np.sqrt([max(1.0, sum(w * w * max(0, n - k) for _, k, w in GAPS)) for n in range(WIDTH * PIECE + 2)])
_NORM = _NORM.astype(np.float32)


@dataclass
class Words:
    """The words of several texts as character classes. Each begins at its place in
    ``starts`` with the border before it; a text's last one is only its end."""

    codes: np.ndarray
    starts: np.ndarray
    text: np.ndarray

    def sizes(self, width: int) -> np.ndarray:
        """Characters, borders included, of the phrase of ``width`` words that begins
        at each word; 0 where the text ends before."""
        size = np.zeros(len(self.starts), np.int64)
        if len(size) > width:
            inside = self.text[width:] == self.text[:-width]
            size[:-width] = (self.starts[width:] - self.starts[:-width] + 1) * inside
        return size


def words_of(texts: list[str]) -> Words:
    """Lower-case words without punctuation; letters that are spaced apart
    (``i d i o t``) make one word."""
    lower = [SPACED_OUT.sub(lambda m: " " + "".join(m[0].split()), f" {t.lower()} ") for t in texts]
    codes = _CLASS[np.minimum(np.frombuffer("".join(lower).encode("utf-32-le"), "<u4"), 0xFFFF)]
    begins = np.zeros(len(codes), bool)
    begins[np.cumsum([0, *map(len, lower[:-1])])] = True
    codes, begins = codes[codes > 0], begins[codes > 0]
    border = codes == 1
    keep = ~border | begins | ~np.concatenate(([False], border[:-1]))
    codes, begins, border = codes[keep], begins[keep], border[keep]
    place = np.arange(len(codes))
    starts = np.flatnonzero((place - np.maximum.accumulate(place * border)) % PIECE == 0)
    return Words(codes, starts, np.cumsum(begins)[starts] - 1)


def _subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.float32, np.ndarray]]:
    """For each way to skip characters: the number of the subsequence that begins at
    each place, its weight, and how many borders it crosses."""
    codes = codes.astype(np.int32)
    for j, k, weight in GAPS:
        n = max(0, len(codes) - k)
        feature = (codes[:n] * CLASSES + codes[j : j + n]) * CLASSES + codes[k : k + n]
        yield feature, np.float32(weight), word[k - 1 : k - 1 + n] - word[:n]


def phrase_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The sum of ``weights`` over each phrase, by its size; one row per number of
    words, one column per first word. Phrases that a text is too short for get -9."""
    word = np.zeros(len(words.codes), np.int32)
    word[words.starts[1:]] = 1
    word = np.cumsum(word, dtype=np.int32)
    inside, across = np.zeros((2, len(word)), np.float32)
    for feature, weight, borders in _subsequences(words.codes, word):
        value = weights[feature] * weight
        inside[: len(value)] += value * (borders == 0)
        across[: len(value)] += value * (borders == 1)
    inside, across = np.add.reduceat(inside, words.starts), np.add.reduceat(across, words.starts)
    scores = np.full((WIDTH, len(inside)), -9, np.float32)
    total = inside
    for width in range(1, WIDTH + 1):
        size = words.sizes(width)[: len(total)]
        scores[width - 1, : len(total)] = np.where(size > 0, total / _NORM[size], -9)
        total = total[:-1] + across[width - 1 : -1] + inside[width:]
    return scores


def _rows(phrases: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Subsequences of separate phrases: feature number, phrase number and weight."""
    codes = np.frombuffer(b"".join(phrases), np.uint8)
    sizes = np.array([len(p) for p in phrases])
    owner = np.repeat(np.arange(len(phrases)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    since = np.arange(len(codes)) - np.maximum.accumulate(np.arange(len(codes)) * ((codes == 1) | (place == 0)))
    word = np.cumsum(since % PIECE == 0)
    for feature, weight, borders in _subsequences(codes, word):
        n = len(feature)
        own = np.flatnonzero((borders <= 1) & (owner[:n] == owner[len(codes) - n :]))
        yield feature[own], owner[own], weight / _NORM[sizes[owner[own]]]


def _profile(phrases: list[bytes]) -> np.ndarray:
    """The subsequence features of each phrase, as columns."""
    table = np.zeros((CLASSES**3, len(phrases)), np.float32)
    for feature, owner, weight in _rows(phrases):
        np.add.at(table, (feature, owner), weight)
    return table


def similarities(phrases: list[bytes], table: np.ndarray) -> np.ndarray:
    """Dot products of the phrases' subsequences with each column of ``table``."""
    total = np.zeros((len(phrases), table.shape[1]), np.float32)
    for low in range(0, len(phrases), 1000):
        for feature, owner, weight in _rows(phrases[low : low + 1000]):
            if len(owner):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                total[low + owner[first]] += np.add.reduceat(table[feature] * weight[:, None], first)
    return total


def _support_vector_weights(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + np.eye(x.shape[1]), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class Model:
    """``weights`` per subsequence, ``bias``, and the coefficients that turn what
    ``summary`` finds in a text into a probability."""

    weights: np.ndarray
    bias: float
    slope: tuple[float, ...]

    def summary(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: its highest phrase score, the logarithms of its number of high
        scores and of its number of words, and 1."""
        rows: list[list[float]] = []
        for owner, parts in _blocks(texts):
            words = words_of(parts)
            best = phrase_scores(words, self.weights).max(axis=0) + self.bias
            first = np.flatnonzero(np.diff(words.text, prepend=-1))
            highest = np.maximum(np.maximum.reduceat(best, first), -1)
            high = np.add.reduceat((best > 0.5).astype(int), first)
            for text, *found in zip(owner, highest, high, np.bincount(words.text) - 1):
                if text == len(rows):
                    rows.append(found)
                else:
                    top, *counts = rows[text]
                    rows[text] = [max(top, found[0]), *np.add(counts, found[1:])]
        table = np.array(rows, float).reshape(-1, 3)
        return np.column_stack([table[:, 0], np.log1p(table[:, 1:]), np.ones(len(table))])

    def probabilities(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.summary(texts) @ np.array(self.slope), -50, 50)))


def _parts(text: str) -> Iterator[str]:
    """A text in parts of at most ``BLOCK`` characters, cut between words where
    there is a space. Parts overlap, so that every phrase is whole in one."""
    while len(text) > BLOCK:
        stop = text.rfind(" ", BLOCK - OVERLAP, BLOCK)
        stop = stop if stop > 0 else BLOCK
        yield text[:stop]
        again = text.find(" ", stop - OVERLAP, stop)
        text = text[again if again > 0 else stop - OVERLAP :]
    yield text


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of texts, about ``BLOCK`` characters at a time, with their text's number."""
    owner, parts, size = [], [], 0
    for number, text in enumerate(texts):
        for part in _parts(text or ""):
            owner.append(number)
            parts.append(part)
            size += len(part)
            if size >= BLOCK:
                yield owner, parts
                owner, parts, size = [], [], 0
    if parts:
        yield owner, parts


def _calibrate(x: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the label on the summaries of texts."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, x.T @ (toxic - p) - 0.05 * w), -5, 5)
    return tuple(w)


def _phrase_hashes(words: Words) -> np.ndarray:
    """A hash of every phrase, laid out like ``phrase_scores``."""
    place = np.arange(len(words.codes)) - np.repeat(words.starts, np.diff(words.starts, append=len(words.codes)))
    powers = np.multiply.accumulate(np.full(PIECE, 0x9E3779B97F4A7C15, np.uint64))
    own = np.add.reduceat((words.codes + np.uint64(977)) * powers[place], words.starts)
    hashes = np.zeros((WIDTH, len(own)), np.uint64)
    total = own
    for width in range(1, WIDTH + 1):
        hashes[width - 1, : len(total)] = total * (words.sizes(width)[: len(total)] > 0)
        total = total[:-1] * np.uint64(0xD6E8FEB86659FD93) + own[width:]
    return hashes


def _first_guess(blocks: list[Words], toxic: np.ndarray) -> list[np.ndarray]:
    """Scores of every phrase by how much more often toxic texts hold it."""
    hashes = [_phrase_hashes(words) for words in blocks]
    held = ([], [])
    for words, found in zip(blocks, hashes):
        text = np.broadcast_to(words.text, found.shape)[found > 0]
        found = found[found > 0]
        order = np.lexsort((text, found))
        text, found = text[order], found[order]
        once = np.concatenate(([True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])))[: len(found)]
        for label in (0, 1):
            held[label].append(found[once & (toxic[text] == label)])
    clean = np.sort(np.concatenate(held[0]))
    known, uses = np.unique(np.concatenate(held[1]), return_counts=True)
    quoted = np.searchsorted(clean, known, "right") - np.searchsorted(clean, known)
    share = (uses + 0.5) / toxic.sum() / ((quoted + 0.5) / (len(toxic) - toxic.sum()))
    lift = np.where((uses >= min(3, uses.max(initial=1))) & (share > 3), uses * np.log(share), -9)
    known, lift = np.append(known, np.uint64(0)), np.append(lift, -9)
    at = [np.searchsorted(known[:-1], found) for found in hashes]
    return [np.where(known[i] == found, lift[i], -9) for i, found in zip(at, hashes)]


def _peaks(words: Words, scores: np.ndarray, enough: float) -> Iterator[tuple[int, bytes]]:
    """Text number and characters of each text's best phrase, and of others that
    score ``enough`` and more than the phrases they overlap."""
    best = scores.max(axis=0)
    highest = np.maximum.reduceat(best, np.flatnonzero(np.diff(words.text, prepend=-1)))[words.text - words.text[0]]
    around = np.pad(best, WIDTH - 1, constant_values=-9)
    around = np.lib.stride_tricks.sliding_window_view(around, 2 * WIDTH - 1).max(axis=1)
    width = scores.argmax(axis=0)
    for first in np.flatnonzero((best > -9) & (best == around) & ((best == highest) | (best > enough))):
        low, high = words.starts[first], words.starts[first + width[first] + 1]
        yield int(words.text[first]), words.codes[low : high + 1].tobytes()


def _random_phrases(words: Words, wanted: np.ndarray, count: int, rng: np.random.Generator) -> Iterator[bytes]:
    """Phrases that begin at some of the ``wanted`` words."""
    for first, width in zip(rng.permutation(np.flatnonzero(wanted))[:count], rng.integers(1, WIDTH + 1, count)):
        if first + width < len(words.starts) and words.text[first] == words.text[first + width]:
            yield words.codes[words.starts[first] : words.starts[first + width] + 1].tobytes()


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Trains on labelled texts (``toxic`` 0 or 1).

    Two thirds of the texts train the machine, the others turn its scores into
    probabilities. With one class only, every score is that class's share."""
    toxic = np.asarray(toxic)
    if len(set(toxic.tolist())) < 2:
        always = 50.0 if len(toxic) and toxic[0] else -50.0
        return Model(np.zeros(CLASSES**3, np.float32), 0.0, (0.0, 0.0, 0.0, always))
    rng = np.random.default_rng(0)
    held = np.zeros(len(texts), bool)
    for label in (0, 1):
        held[np.flatnonzero(toxic == label)[2::3]] = True
    rest = np.flatnonzero(held) if len(set(toxic[held].tolist())) == 2 else np.arange(len(texts))
    blocks, labels = [], toxic[~held]
    numbers = np.cumsum(~held) - 1
    for owner, parts in _blocks(t if not h else "" for t, h in zip(texts, held)):
        used = [i for i, o in enumerate(owner) if not held[o]]
        if used:
            words = words_of([parts[i] for i in used])
            words.text = numbers[np.array(owner)[used]][words.text]
            blocks.append(words)
    scores, enough = _first_guess(blocks, labels), SURE
    per_block = -(-HARDEST // (2 * len(blocks)))
    for _ in range(ROUNDS):
        toxic_phrases, clean_phrases = Counter(), Counter()
        for words, found in zip(blocks, scores):
            for text, phrase in set(_peaks(words, found, enough)):
                (toxic_phrases if labels[text] else clean_phrases)[phrase] += 1
            clean_phrases.update(_random_phrases(words, labels[words.text] == 0, per_block, rng))
        positive = [p for p, _ in toxic_phrases.most_common(HARDEST)]
        negative = [p for p, _ in clean_phrases.most_common(HARDEST)]
        weight = np.array([toxic_phrases[p] for p in positive], float)
        against = np.array([clean_phrases[p] for p in negative], float)
        some = rng.permutation(len(negative))[: LANDMARKS - len(positive[: LANDMARKS // 2])]
        landmarks = positive[: LANDMARKS // 2] + [negative[i] for i in some]
        table = _profile(landmarks)
        values, vectors = np.linalg.eigh(similarities(landmarks, table).astype(float))
        useful = values > 1e-4 * values.max()
        whiten = vectors[:, useful] / np.sqrt(values[useful])
        x = np.column_stack([similarities(positive + negative, table) @ whiten, np.ones(len(positive) + len(negative))])
        y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        each = np.concatenate([weight / weight.sum(), against / max(1, against.sum())])
        w = _support_vector_weights(x, y, each * 2000)
        model = Model(table @ (whiten @ w[:-1]).astype(np.float32), float(w[-1]), (0.0,) * 4)
        scores, enough = [phrase_scores(words, model.weights) for words in blocks], 0.5 - model.bias
    model.slope = _calibrate(model.summary(texts[i] for i in rest), toxic[rest])
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 2500, longest: int = 30_000) -> Model:
    """A model from the labelled documents (``labels``: ``doc_id, toxic``; null
    labels are left out). At most ``sample`` documents of each class are used, chosen
    by a hash of their id, and of these the ones of at most ``longest`` characters."""
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("toxic", "text").toPandas().sort_values(["toxic", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(int))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` (0 to 1) for every document, from its whole text.

    Null and empty texts hold no words and score low; an empty table gives an
    empty result; other columns are ignored; rows that repeat a ``doc_id`` each
    come back."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.probabilities(batch["text"])})

    return docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {kind}, score double")


def keep_below(docs: DataFrame, model: Model, limit: float) -> DataFrame:
    """The documents that score below ``limit``, with their columns unchanged."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.probabilities(t.as_py() for t in batch.column("text")) < limit))

    return docs.mapInArrow(clean, docs.schema)
