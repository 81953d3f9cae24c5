"""A corpus of documents, from raw texts to packed training sequences.

Each stage takes what the one before kept, stored as Parquet in between, so
that a stage never repeats another's work and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafmill.llm import packing, passages, quality_rules, secrets, simhash
from leafmill.llm.queries import tokenizer_path
from leafmill.session import run_dir
from leafmill.sources.tables import load_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or are outliers of their language and source."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=3, most_bits=3)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too."""
    return passages.remove_repeats(docs, min_words=50, similarity=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Plan sequences of 4096 tokens: where each piece of each document lies."""
    return packing.pack(packing.cut_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = load_table(spark, data_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
