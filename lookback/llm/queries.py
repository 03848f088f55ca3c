"""The corpus operators applied to whole tables of a data folder.

Every function takes a session and the folder holding ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet, and returns one compact row per
document or page: ids, counts and digests of what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm import bpe, decontamination, exact_dedup, language, line_runs, mixture, personal_data, repeats, simhash, toxicity, webtext


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


# Documents in this one of four groups are never learned from.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"

# A document counts as toxic from this score on.
TOXIC_FROM = 0.3


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, white space aside."""
    return exact_dedup.duplicate_groups(spark, _table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(spark, _table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    found = decontamination.contamination(
        spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def byte_pair_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document encoded and decoded again.

    ``ranks_path`` defaults to the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return encoded_and_decoded(_table(spark, data_dir, "documents"), ranks_path)


def encoded_and_decoded(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``byte_pair_tokens`` for the given documents."""
    ranks = bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}"))
    return toxicity.score(docs, model).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = webtext.extract(spark, _table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document; a quarter of the ids is held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(f"NOT {HELD_OUT}"))
    return language.identify(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find(spark, _table(spark, data_dir, "documents"))

    def places(spans: F.Column, kind: str) -> F.Column:
        return F.transform(spans, lambda m: F.concat_ws(":", F.lit(kind), m["start"].cast("string"), m["stop"].cast("string")))

    def all_places(kind: str) -> F.Column:
        place = lambda m: F.struct(m["start"], m["stop"])
        spans = F.transform(F.filter("others", lambda m: m["kind"] == kind), place)
        if kind in personal_data.KINDS:
            spans = F.array_sort(F.concat(F.transform(kind, place), spans))
        return places(spans, kind)

    base = F.concat(*[places(F.col(kind), kind) for kind in personal_data.KINDS])
    everything = F.concat(*[all_places(kind) for kind in (*personal_data.KINDS, *personal_data.OTHER_KINDS)])
    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(everything, ",").alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when repeated 200-byte strings are removed."""
    left = repeats.remove_repeats(spark, _table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when later copies of line runs are deleted."""
    left = line_runs.remove_repeated_runs(spark, _table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", "longest_run", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    found = mixture.repetitions(spark, _table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return found.select("doc_id", "size", "source_size", "target", taken)
