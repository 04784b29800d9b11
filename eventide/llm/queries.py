"""The corpus jobs: each takes (spark, base_dir), applies one operator to a
whole table under ``base_dir`` and returns its full result.

Tokenizer files are read from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, line_dedup, mixture, near_text, near_vectors, quality, secrets, shards, token_counts, top_scores
from eventide.sources.tables import table_path

BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
#: Sources of ``documents`` that are crawl dumps.
CRAWLS = ("src0",)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count, and SHA-256 of
    the ids (little-endian unsigned 32-bit) and of the decoded bytes."""
    ranks = bpe.load_ranks(spark, tokenizer_file(BYTE_BPE, tokenizers))
    encoded = bpe.encode(read(spark, base_dir, "documents"), ranks, packed=True, decoded=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier ones."""
    return line_dedup.dedup_lines(read(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, copies together."""
    found = shards.balanced_shards(read(spark, base_dir, "documents"), 24)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each to keep."""
    return near_text.near_duplicates(read(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics, quality and verdict of every document."""
    return quality.quality_report(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.find_secrets(read(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, and which exceed 2,048 tokens."""
    definition = token_counts.load_tokenizer(spark, tokenizer_file(WORD_BPE, tokenizers))
    return token_counts.token_counts(read(spark, base_dir, "documents"), definition)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents selected to the target weights, a row per epoch."""
    return mixture.mix(read(spark, base_dir, "documents"), crawls=CRAWLS).select("doc_id", "lang", "source", "mix.*")


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and the one of each to keep."""
    return near_vectors.near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def highest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding."""
    return top_scores.top_scores(read(spark, base_dir, "embeddings"), "vec_id % 100 = 0")
