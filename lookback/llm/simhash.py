"""SimHash near-duplicate detection.

Each document gets a 64-bit fingerprint: a bit is set if it is set in more
than half of the hashes of the document's word shingles. Fingerprints link when
they differ in few bits. To find the links, a fingerprint is cut into blocks;
two fingerprints with at most ``d`` differing bits agree in all but ``d``
blocks, so they meet in a join on some choice of the remaining blocks. The
joined blocks cover about two thirds of the bits, which keeps the number of
chance meetings small as the corpus grows.

Copies share a fingerprint and are one node of the graph, however many there
are; only distinct fingerprints are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.components import smallest_reachable
from lookback.llm.row_keys import keep_one_row_each, row_key, smallest_id
from lookback.plans.storage import checkpointed

HASH_SEED = 42
BITS = 64
# Hashes unpacked to bits at a time: 64 bytes each.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words.

    Words are split at ASCII white space, A-Z lower-cased; a text of fewer
    words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [
        b" ".join(words)
    ]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, CHUNK):
        part = hashes[start : start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, row_key, fp`` (the fingerprint as a signed 64-bit integer)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("row_key"), pa.array(np.array(prints, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    return keyed.mapInArrow(each, f"doc_id {kind}, row_key binary, fp bigint")


def block_masks(max_distance: int, extra_blocks: int = 4) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` bits agree
    under at least one: the bits are cut into ``max_distance + extra_blocks``
    blocks, each mask keeps ``extra_blocks`` of them."""
    n = max_distance + extra_blocks
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, extra_blocks)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of node ids whose ``fp`` differ in at most
    ``max_distance`` bits. ``nodes`` (``node, fp``) holds each ``fp`` once.

    A pair can meet under several masks; it is reported under the first."""
    masks = [F.lit(_signed(m)) for m in block_masks(max_distance)]
    keyed = nodes.select(
        "node", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(m) for m in masks])).alias("mask", "block")
    )
    other = keyed.select(F.col("node").alias("b"), F.col("fp").alias("fp_b"), "mask", "block")
    differing = F.col("fp").bitwiseXOR(F.col("fp_b"))
    first = F.array_position(F.array(*[differing.bitwiseAND(m) == 0 for m in masks]), True) - 1
    return (
        keyed.join(other, ["mask", "block"])
        .where((F.col("node") < F.col("b")) & (F.bit_count(differing) <= max_distance) & (F.col("mask") == first))
        .select(F.col("node").alias("a"), "b")
    )


def _prints_and_firsts(
    spark: SparkSession, docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """The ``fingerprints`` of all rows, and for each ``fp`` the ``first`` row of
    its component: the one with the smallest ``doc_id``."""
    prints = checkpointed(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fp").agg(smallest_id().alias("own")).withColumn("node", F.col("fp"))
    nodes = checkpointed(spark, nodes, "fingerprint-nodes")
    components = smallest_reachable(spark, linked_pairs(nodes.select("node", "fp"), max_distance))
    # Fingerprints without links are their own component.
    linked = nodes.join(components, "node")
    firsts = linked.groupBy("component").agg(F.min("own").alias("first"))
    linked = linked.join(firsts, "component").select("fp", "first")
    labelled = nodes.join(linked, "fp", "left").select("fp", F.coalesce("first", "own").alias("first"))
    # Stored first, so that the rows of a very common fingerprint can be split.
    return prints, checkpointed(spark, labelled, "fingerprint-components")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``doc_id, fp, component_id`` per document; the component is the smallest
    ``doc_id`` reachable over links, the document itself included.

    Null and empty texts have fingerprint 0 and link like any other. Null ids
    come last. An empty table gives an empty result; other columns are ignored;
    rows that repeat a ``doc_id`` each come back."""
    prints, firsts = _prints_and_firsts(spark, docs, shingle_words, max_distance)
    return prints.join(firsts, "fp").select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents that are the first of their component, columns unchanged."""
    prints, firsts = _prints_and_firsts(spark, docs, shingle_words, max_distance)
    chosen = firsts.select(F.col("first.row_key").alias("row_key")).distinct()
    return keep_one_row_each(spark, docs, prints, chosen)
