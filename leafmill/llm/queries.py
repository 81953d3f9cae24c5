"""The operators of this package over the tables of a data folder.

Every function takes ``(spark, data_dir)`` and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.llm import (
    licenses,
    manifest,
    packing,
    passages,
    quality_model,
    quality_rules,
    secrets,
    sharding,
    simhash,
    subwords,
    target_sampling,
    vector_search,
)
from leafmill.sources.tables import load_table


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return packing.pack(packing.cut_pieces(docs, tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=1), capacity=4096)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to eight shards by their ids alone; a ninth shard would only take rows."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    layout = sharding.regular_layout(8)
    placed = sharding.shard_documents(docs, layout, sharding.with_new_region(layout))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles within 3 bits."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return simhash.near_duplicates(docs, words=3, most_bits=3)


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return quality_rules.judge(docs).select("doc_id", "verdict.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents share, exactly or with few changes."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return passages.repeated_passages(docs, min_words=50, similarity=0.8)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id, by inner products of integers."""
    rows = load_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    rows = rows.select("vec_id", vector_search.to_integers("embedding", 1024).alias("vector"))
    return vector_search.nearest_vectors(rows, F.col("vec_id") % 100 == 0, k=10)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of each document, and whether they decode to its exact text."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return subwords.encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible credentials in all documents and the forest's verdict, without the codes themselves."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = secrets.find_secrets(docs)
    return found.select("doc_id", "start", F.col("length").cast("int").alias("length"), F.sha2("candidate", 256).alias("sha256"), "probability", "is_secret")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones.

    Good documents are those labelled as of high quality and not toxic.
    """
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    labels = load_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    return quality_model.score_documents(docs, labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("label")))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names: by fixed phrases alone, and by these and known notices."""
    found = licenses.find_licenses(load_table(spark, data_dir, "documents", ["doc_id", "text"]))
    named = F.filter("matches", lambda m: m["phrase"])
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(named, lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return target_sampling.resample(docs, load_table(spark, data_dir, "benchmark", ["text"]), percent=25, least_words=20)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's leaf and proof, and what a copy leads to.

    To show that the manifest notices changes, the copies of about a fifth of
    the documents have their texts in lower case.
    """
    docs = load_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    copy = F.when(changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    values = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    rows = manifest.prove_rows(docs.select("doc_id", "source", values(F.col("text")).alias("leaf"), values(copy).alias("copy")), "source", "doc_id")
    beside = F.array_join(F.transform("proof", lambda x: F.concat(x["before"], x["after"])), "")
    folded = rows.withColumns({"proof_sha256": F.sha2(beside, 256), "folded_root": manifest.fold(F.col("copy"), F.col("proof"))})
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
