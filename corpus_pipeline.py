"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes the documents that the one before it kept: toxic documents go,
of exact and of near copies one stays, documents with benchmark passages go, and
what is left is encoded. ``run`` writes every stage to the shared folder, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookback.llm import decontamination, exact_dedup, queries, simhash, toxicity
from lookback.plans.storage import checkpointed


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold. The model learns from
    all labelled documents of the data folder, whichever ones are given."""
    known = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(f"NOT {queries.HELD_OUT}")
    return toxicity.keep_below(docs, toxicity.train(known, labels), queries.TOXIC_FROM)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(spark, docs).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(spark, docs).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(spark, docs, items).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return queries.encoded_and_decoded(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
